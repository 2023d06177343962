"""The quarterly trend of a market on hand-built surveys (all values made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from rentscope.plans.market_trends import market_trend

SURVEY = "sector string, metcode string, realid string, survdate date, avail double, avrent double, size double, ind_size double, tot_size double"


def survey(realid, date, avail, rent, size=100.0, sector="O", metro="NY"):
    return sector, metro, realid, dt.date.fromisoformat(date), avail, rent, size, None, None


def trend(spark, rows):
    found = market_trend(spark.createDataFrame(rows, SURVEY)).collect()
    return {(r.sector, r.metcode, f"{r.quarter:%Y-%m}"): (r.buildings, *(x if x is None else round(x, 6) for x in (r.vacancy, r.rent, r.rent_change))) for r in found}


def test_a_survey_counts_for_four_quarters_or_until_a_newer_value(spark):
    rows = [
        survey("O1", "2020-02-01", 10.0, 20.0),
        survey("O1", "2020-08-01", 30.0, -1.0),  # its rent is unknown, so the one of February stays
        survey("O2", "2022-02-01", -1.0, -1.0),  # without values, but it is the newest quarter
    ]
    assert trend(spark, rows + rows) == {
        ("O", "NY", "2020-01"): (1, 0.1, 20.0, None),
        ("O", "NY", "2020-04"): (1, 0.1, 20.0, None),
        ("O", "NY", "2020-07"): (1, 0.3, 20.0, None),
        ("O", "NY", "2020-10"): (1, 0.3, 20.0, None),
        ("O", "NY", "2021-01"): (1, 0.3, None, None),
        ("O", "NY", "2021-04"): (1, 0.3, None, None),
    }


def test_growth_compares_a_building_with_its_rent_in_the_row_a_year_earlier(spark):
    rows = [survey("O1", "2020-02-01", None, 20.0), survey("O1", "2021-05-01", None, 30.0), survey("O2", "2021-05-01", None, 90.0)]
    found = trend(spark, rows)
    assert found["O", "NY", "2020-10"] == (1, None, 20.0, None)
    assert ("O", "NY", "2021-01") not in found
    assert found["O", "NY", "2021-04"] == (2, None, 60.0, 0.5)  # the row of April 2020 has the rent of February


@pytest.mark.parametrize("realid,sector", [(None, "O"), ("O1", None)])
def test_rows_without_an_id_or_a_sector_count_but_show_no_growth(spark, realid, sector):
    rows = [survey(realid, "2020-02-01", 10.0, 20.0, 0.0, sector), survey(realid, "2021-02-01", 10.0, 30.0, 0.0, sector), survey("O2", "2021-02-01", 5.0, 10.0, metro=None)]
    found = trend(spark, rows)
    assert found[sector, "NY", "2021-01"] == (1, None, 30.0, None)
    assert {metro for _, metro, _ in found} == {"NY"}


def test_no_surveys_give_no_rows(spark):
    assert trend(spark, []) == {}


def test_buildings_are_shuffled_once_after_their_surveys_are_reduced(spark, small):
    history = spark.read.parquet(f"{small}/survey_history.parquet")
    plan = market_trend(history)._jdf.queryExecution().executedPlan().toString()
    # Surveys by quarter, quarters by building, and the sums of each market.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
