"""The ledger of outcomes: the vote of the sectors, and its agreement with the single steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentscope.operators import eligibility as E
from rentscope.operators import linkage as L
from rentscope.plans import feed_linkage as FL
from rentscope.plans import outcome_ledger as OL
from rentscope.settings import SECTORS, Period
from rentscope.sources.tables import read_table


def test_vote_of_three_sectors(spark):
    votes = {
        "taken by one": [("no_link", None), (None, None), ("no_link", None)],
        "later failure": [("no_link", None), (None, "no_sector_space"), ("other_sector", None)],
        "same reason": [("no_link", None)] * 3,
        "other reasons": [("no_link", None), ("other_sector", None), ("no_link", None)],
    }
    rows = [(p, sector, *v) for p, three in votes.items() for sector, v in zip(("office", "industrial", "retail"), three)]
    found = OL.agree(spark.createDataFrame(rows, "property_id string, sector string, linked_failure string, later_failure string")).collect()
    assert {r.property_id: r.outcome for r in found} == {"taken by one": "kept", "later failure": "no_sector_space", "same reason": "no_link", "other reasons": "no_live_link"}
    assert {r.property_id: (r.office, r.industrial, r.retail) for r in found}["later failure"] == ("no_link", "no_sector_space", "other_sector")


def test_ledger_follows_the_steps_and_keeps_other_months(spark, small, tmp_path):
    folder = str(tmp_path / "ledger")
    found = {r.property_id: r for r in OL.property_outcome_ledger(spark, small, "2022-07", folder).collect()}
    rows = FL._month_rows(spark, small, "2022-07")
    reasons = {r.property_id: r.reason for r in E.competitive_reason(L.latest_per_property(rows), rows).collect()}
    assert set(found) == set(reasons)
    for letter, preset in SECTORS.items():
        links = {r.property_id: r.reason for r in FL.feed_link_decisions(spark, small, letter, "2022-07").collect()}
        emptied = {r.property_id: r.reason for r in E.filter_space_types(rows, preset)[1].collect()}
        for p, row in found.items():
            link = None if links[p] == "recent_construction" else links[p]
            assert row[preset.name] == (link or reasons[p] or emptied.get(p))

    OL.property_outcome_ledger(spark, small, "2022-06", folder)
    outcomes, findings = OL.ledger(spark, folder)
    assert outcomes.parts(1)["2022-07"] == outcomes.parts()["2022-07"]
    assert {r.finding for r in findings.read().select("finding").distinct().collect()} <= {"several_links", "linked_unfinished"}
    shares = OL.outcome_counts(outcomes.read()).groupBy("period").agg(F.sum("share").alias("s")).collect()
    assert len(shares) == 2 and all(abs(r.s - 1) < 1e-9 for r in shares)


def test_no_task_joins_for_all_sectors_at_once(spark, small):
    period = Period.parse("2022-07")
    failures, _ = OL.sector_failures(FL._month_rows(spark, small, period), read_table(spark, small, "survey_history"), period)
    assert "Join" not in failures._jdf.queryExecution().optimizedPlan().toString()
