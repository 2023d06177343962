"""History-maintenance and entity-check operators on hand-built rows (all
values made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rentscope.operators import maintenance as M
from rentscope.operators import quality as Q
from rentscope.operators import sizing as Z
from rentscope.settings import Period

FEED = "space_id string, status string, available_size double, ask_min string"


def test_diff_periods_reports_new_removed_changed_and_leased_removed(spark):
    prev = spark.createDataFrame([("a", "leased", 100.0, None), ("b", "available", 50.0, "20"), ("c", "available", 10.0, None)], FEED)
    cur = spark.createDataFrame([("a", "available", 100.0, None), ("b", "available", 50.0, " 20 "), ("d", "available", 5.0, None)], FEED)
    out = {(r.space_id, r.change, r.field) for r in M.diff_periods(cur, prev, Period(2022, 7), ["available_size", "status", "ask_min"]).collect()}
    assert out == {("a", "changed", "status"), ("a", "leased_removed", "status"), ("c", "removed", None), ("d", "new", None)}


def test_detect_relinks_compares_property_sets(spark):
    prior = spark.createDataFrame([("e1", "p1"), ("e2", "p2"), ("e3", "p3")], "entity_id string, property_id string")
    current = spark.createDataFrame([("e1", "p1"), ("e2", "p9"), ("e2", "p2")], "entity_id string, property_id string")
    assert [(r.entity_id, r.old_property_id, r.new_property_id) for r in M.detect_relinks(current, prior).collect()] == [("e2", "p2", "p2")]


def test_survivorship_history_wins_year_feed_rewrites_name(spark):
    schema = "entity_id string, survdate date, propname string, size double, year double, metcode string, subid double"
    history = spark.createDataFrame(
        [("1", dt.date(2020, 1, 1), "Old", 500.0, 1990.0, "AA", 1.0), ("1", dt.date(2021, 1, 1), "Old", None, None, "AA", 1.0)], schema
    )
    new = spark.createDataFrame([("1", dt.date(2022, 7, 15), "New", None, 2001.0, "BB", 2.0), ("2", dt.date(2022, 7, 15), None, 9.0, 1.0, "CC", 3.0)], schema)
    new_out, hist_out = M.apply_survivorship(new, history)
    n = {r.entity_id: r for r in new_out.collect()}
    assert (n["1"].year, n["1"].metcode, n["1"].propname, n["1"].size) == (1990.0, "AA", "New", None)
    assert (n["2"].year, n["2"].metcode) == (1.0, "CC")
    assert {r.propname for r in hist_out.collect()} == {"New"} and hist_out.count() == 2


ENTITY = "letter string, entity_id string, realid string, size double, avail double, sublet double, ask_rent double, contract_rent double, expense double, tax double, a_avrent double, n_avrent double"


def test_cross_fields_cap_keeps_unknown_availability_unknown(spark):
    e = spark.createDataFrame(
        [("O", "1", None, 1000.0, 1500.0, None, 20.0, 25.0, 0.5, None, None, None), ("O", "2", None, 1000.0, None, None, None, None, None, None, None, None)], ENTITY
    )
    capped, findings = Q.check_cross_fields(e)
    got = {r.entity_id: r.avail for r in capped.collect()}
    assert got == {"1": 1000.0, "2": None}
    assert {r.rule for r in findings.collect()} == {"avail_above_size", "contract_above_asking", "expense_under_3pct_of_rent"}


def test_size_totals_drop_retail_parts_missing_total(spark):
    e = spark.createDataFrame([("R", "1", "R1", 100.0, 0.0, 0.0, 60.0, 30.0), ("R", "2", "R2", 100.0, 0.0, 0.0, 60.0, 30.0)], "letter string, entity_id string, realid string, size double, avail double, sublet double, a_size double, n_size double")
    newest = spark.createDataFrame([("R1", 100.0), ("R2", 120.0)], "realid string, h_size double")
    kept, findings = Q.check_size_totals(e, newest)
    assert [r.entity_id for r in kept.collect()] == ["1"]
    assert [r.rule for r in findings.collect()] == ["parts_miss_total"]


def test_retail_split_adopts_history_within_five_percent(spark):
    props = spark.createDataFrame(
        [("p1", "R1", 10200.0, None, True), ("p2", "R2", 20000.0, None, False), ("p3", None, 30000.0, None, True)],
        "property_id string, realid string, size double, park_size double, anchor boolean",
    )
    hist = spark.createDataFrame([("R1", 10000.0, 4000.0, 6000.0), ("R2", 10000.0, 4000.0, 6000.0)], "realid string, h_size double, h_a_size double, h_n_size double")
    got = {r.property_id: (r.size, r.a_size, r.n_size) for r in Z.split_retail_size(props, hist.withColumn("h_bldgs", F.lit(None).cast("double"))).collect()}
    assert got == {"p1": (10000.0, 4000.0, 6000.0), "p2": (20000.0, 0.0, 20000.0), "p3": (30000.0, 30000.0, 0.0)}
