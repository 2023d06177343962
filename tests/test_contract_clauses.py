"""Hand-made rows for single rules of the jobs, with the values they must give."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rentscope.contracts import HISTORY_CONTRACT, StopCondition
from rentscope.operators import apartments as A
from rentscope.operators import cleaning as C
from rentscope.operators import history as H
from rentscope.operators import linkage as L
from rentscope.operators import maintenance as M
from rentscope.operators import rollup as R
from rentscope.plans import history_checks as HC
from rentscope.plans import history_maintenance as HM
from rentscope.plans import history_versions as HV
from rentscope.settings import Period
from rentscope.sources import store
from rentscope.sources.versions import VersionedTable

JULY = Period.parse("2022-07")


def test_stale_terms_do_not_come_back_from_text(spark):
    feed = spark.createDataFrame(
        [("s1", "p", dt.date(2022, 7, 1), "5%", "3 years", 4.0), ("s2", "p", dt.date(2021, 1, 1), "5%", "3 years", 4.0), ("s3", "p", None, "5%", None, 4.0)],
        "space_id string, property_id string, original_date date, commission_text string, term_text string, cam double",
    )
    rows = {r.space_id: (r.commission_text, r.term_text, r.cam) for r in C.strip_stale_terms(feed, JULY).collect()}
    assert rows == {"s1": ("5%", "3 years", 4.0), "s2": (None, None, None), "s3": ("5%", None, 4.0)}


def test_retail_rents_have_fixed_bounds_without_history(spark):
    rows = spark.createDataFrame([("NY", "N", dt.date(2021, 6, 1), 20.0)], "metcode string, type2 string, survdate date, n_avrent double")
    ranges = H.learn_ranges(rows, "R", metrics={"n_avrent": ("1p99p", False)}).collect()
    assert [(r.lo, r.hi) for r in ranges] == [(0.02, 200.0)]


def test_outdated_listing_is_judged_by_its_delivered_date(spark):
    feed = spark.createDataFrame(
        [("old", dt.date(2022, 3, 1)), ("new", dt.date(2022, 7, 2))], "space_id string, original_date date"
    ).select("*", F.lit("O").alias("letter"), F.lit("1").alias("entity_id"), F.lit("O1").alias("realid"), F.lit(dt.date(2022, 7, 15)).alias("survey_date"))
    totals = spark.createDataFrame([("O1", dt.date(2022, 5, 1), 10.0)], "realid string, history_date date, history_total double")
    avail = spark.createDataFrame([("O", "1", 100.0, None)], "letter string, entity_id string, direct double, sublet double")
    found = R.check_outdated_listings(feed, totals, avail).collect()
    assert [(r.space_id, r.survey_date) for r in found] == [("old", dt.date(2022, 3, 1))]


def test_dead_ids_of_another_sector_are_not_live(spark):
    props = spark.createDataFrame(
        [("dead", "R9"), ("other", "R1"), ("none", "x")], "property_id string, link_ids string"
    ).select("*", F.lit("O").alias("letter"), F.lit(None).cast("string").alias("direct_id"), F.col("link_ids").alias("link_ids_raw"), F.lit(None).cast("string").alias("direct_id_raw"), F.lit(False).alias("direct_id_cleared"), F.lit(1990).alias("year_built"))
    links = props.select("property_id", F.lit(None).cast("string").alias("realid"))
    history = spark.createDataFrame([("R1", dt.date(2020, 1, 1))], "realid string, survdate date")
    found = {r.property_id: r.reason for r in L.diagnose_unlinked(props, links, history, 2022).collect()}
    assert found == {"dead": "link_not_live", "other": "other_sector", "none": "no_link"}


def test_unit_rows_without_a_property_keep_units_and_area(spark):
    units = spark.createDataFrame(
        [(None, "1b", dt.date(2022, 1, 1), 900.0, 1.0, 10, 500.0), (None, "1b", dt.date(2022, 1, 1), 1100.0, 2.0, 5, 700.0)],
        "property_id string, spacetype string, survey_date date, avg_rent double, vacant double, units bigint, sqftavg double",
    ).withColumn("source", F.lit("vendor"))
    assert [(r.units, r.sqftavg, r.avg_rent, r.vacant) for r in A.merge_duplicate_units(units).collect()] == [(15, 600.0, 1000.0, 3.0)] * 2


def test_counts_have_no_row_without_metro(spark):
    history = spark.createDataFrame([("NY", "legacy"), (None, "legacy")], "metcode string, source string")
    output = spark.createDataFrame([("NY", "legacy"), (None, "legacy")], "metro string, source string")
    assert [r.metcode for r in A.reconcile_counts(history, output).collect()] == ["NY"]


def test_units_are_judged_over_all_rows_of_a_property(spark):
    rows = spark.createDataFrame([("a", 0), ("a", 4), ("b", 0)], "property_id string, units int").select("*", F.lit(None).cast("string").alias("direct_id"), F.lit(None).cast("string").alias("link_ids"))
    history = spark.createDataFrame([("A1", dt.date(2020, 1, 1))], "id string, survdate date")
    assert [r.property_id for r in A.screen_new_apartments(rows, history, ["units"], by_unit_type=True).collect()] == ["b"]


def test_appending_to_history_twice_changes_nothing(spark):
    history = spark.createDataFrame([("A1", dt.date(2022, 1, 1), -1.0), ("A1", dt.date(2022, 7, 15), 5.0)], "id string, survdate date, ren0 double")
    new = spark.createDataFrame([("A1", dt.date(2022, 7, 15), 7.0), ("A2", dt.date(2022, 7, 15), None)], history.schema)
    once = A.append_to_history(history, new, ["id", "survdate"])
    twice = A.append_to_history(once, new, ["id", "survdate"])
    expected = [("A1", dt.date(2022, 1, 1), None), ("A1", dt.date(2022, 7, 15), 7.0), ("A2", dt.date(2022, 7, 15), None)]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == expected


def test_survivorship_does_not_depend_on_the_order_of_equal_dates(spark):
    day = dt.date(2021, 1, 1)
    schema = "entity_id string, survdate date, propname string, size double, year double, metcode string, subid double"
    history = [("1", day, "x", 1.0, 1990.0, "NY", 1.0), ("1", day, "x", 1.0, 1995.0, "LA", 2.0)]
    new = spark.createDataFrame([("1", dt.date(2022, 7, 15), None, None, None, None, None)], schema)
    found = [M.apply_survivorship(new, spark.createDataFrame(h, schema).coalesce(1))[0].first() for h in (history, history[::-1])]
    assert found[0] == found[1] and found[0].year == 1995.0


@pytest.fixture(scope="module")
def merged_inputs(spark):
    history = spark.createDataFrame(
        [("O1", "O", dt.date(2021, 5, 1), "old name", 100.0, 1990.0, "NY", 1.0, 5.0, 20.0)],
        "realid string, sector string, survdate date, propname string, size double, year double, metcode string, subid double, avail double, avrent double",
    )
    months = [(dt.date(2022, m, 1), e, dt.date(2022, m, 15), name) for m, e, name in ((6, "1", "june"), (7, "1", "july"), (7, "2", "fresh"), (8, "1", "august"))]
    snapshots = spark.createDataFrame(months, "period date, entity_id string, survdate date, propname string").select(
        "*", F.lit("O").alias("sector"), F.concat(F.lit("p"), F.col("entity_id")).alias("property_id"), F.lit(True).alias("linked"), F.lit("NY").alias("metcode"), F.lit(1.0).alias("subid"), F.lit(1990.0).alias("year"), F.lit(100.0).alias("size"), F.lit(1.0).alias("avail"), F.lit(2.0).alias("avrent")
    )
    return history, snapshots


def test_merged_history_takes_new_entities_and_no_later_months(merged_inputs):
    rows = HM.merge_sector(*merged_inputs, "O", JULY).collect()
    assert sorted((r.realid, r.survdate.month, r.origin) for r in rows) == [("O1", 5, "history"), ("O1", 6, "snapshot"), ("O1", 7, "current"), ("O2", 7, "current")]
    june = HM.merge_sector(*merged_inputs, "O", Period.parse("2022-06")).collect()
    assert sorted(r.survdate.month for r in june) == [5, 6]


def test_stored_snapshots_can_lose_rows_and_whole_partitions(spark, merged_inputs, tmp_path):
    _, snapshots = merged_inputs
    path = str(tmp_path / "snapshots")
    store.write_snapshot(snapshots, path)
    store.remove_snapshot_rows(spark, path, snapshots.where("entity_id = '2' or month(period) = 8").select("sector", "period", "entity_id"))
    assert sorted((r.period.month, r.entity_id) for r in store.read_snapshots(spark, path).collect()) == [(6, "1"), (7, "1")]


def test_metro_export_drops_metros_that_are_gone(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows = spark.createDataFrame([("NY", "O1"), ("LA", "O2")], "metcode string, realid string")
        store.write_by_metro(rows, str(tmp_path / "export"))
        store.write_by_metro(rows.where("metcode = 'NY'"), str(tmp_path / "export"))
        assert [p.name for p in (tmp_path / "export").glob("metcode=*")] == ["metcode=NY"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_varying_structurals_stop_the_job(spark, small):
    history = spark.read.parquet(f"{small}/survey_history.parquet")
    one_row_each = history.dropDuplicates(["realid"])
    HC.assert_constant_structurals(one_row_each)
    with pytest.raises(StopCondition):
        HC.assert_constant_structurals(one_row_each.unionByName(one_row_each.withColumn("propname", F.lit("another"))))


def test_merged_history_has_every_column_and_follows_the_column_contract(spark, merged_inputs):
    history, snapshots = merged_inputs
    history = history.withColumns({"address": F.lit("1 Old St"), "op_exp": F.lit(3.5), "renov": F.lit(2001.0)})
    snapshots = snapshots.withColumns({"address": F.when(F.month("period") == 7, "2 New St"), "op_exp": F.lit(4.5), "renov": F.lit(1980.0)})
    rows = {r.survdate.month: r for r in HM.merge_sector(history, snapshots.where("entity_id = '1'"), "O", JULY).collect()}
    assert set(HISTORY_CONTRACT) - {"sector"} <= set(rows[5].asDict())
    assert [rows[m].address for m in (5, 6, 7)] == ["2 New St"] * 3
    assert [rows[m].op_exp for m in (5, 6, 7)] == [3.5, 4.5, 4.5]
    assert rows[5].renov == 2001.0  # a renovation before the year built replaces nothing


def test_attributes_follow_the_winner_in_the_contract(spark, small):
    tables = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("survey_history", "snapshots", "properties")]
    changed = [replace(c, winner="history" if c.name == "city" else "feed" if c.name == "year" else c.winner) for c in HISTORY_CONTRACT.values()]
    key = ["realid", "survdate"]
    before, after = (M.refresh_attributes(*tables, contract).select(*key, "propname", "city", "year") for contract in (tuple(HISTORY_CONTRACT.values()), changed))
    delivered = tables[0].select(*key, "propname", "city", "year")
    count = lambda a, b, c: a.select(*key, c).exceptAll(b.select(*key, c)).count()
    assert count(before, delivered, "propname") > 0 and count(before, delivered, "year") == 0
    assert count(after, delivered, "city") == 0 and count(after, delivered, "year") > 0


def test_unknown_unit_types_leave_the_mix(spark):
    mix = spark.createDataFrame(
        [("p1", "A1", "vendor", "1BR", 5, 500.0), ("p1", "A1", None, "1BR", 5, 500.0), ("p1", "A1", "legacy", "Loft", 2, 900.0), ("p2", "A2", "vendor", "1BR", 5, 500.0), ("p2", "A2", None, "Loft", 1, 1.0)],
        "property_id string, direct_id string, source string, spacetype string, units int, sqftavg double",
    )
    history = spark.createDataFrame([("A1", "1br", dt.date(2020, 1, 1), 9.0, 450.0), ("A1", "1br", dt.date(2021, 1, 1), 8.0, -1.0), ("A2", "1br", dt.date(2021, 1, 1), 1.0, 1.0)], "propertyid string, spacetype string, surveydate date, units double, sqftavg double")
    vendors = spark.createDataFrame([("p2", True)], "id string, valid boolean")
    kept, log = A.keep_known_unit_types(mix, A.check_unit_types(mix, history, vendors))
    assert sorted((r.property_id, r.source or "", r.spacetype, r.units, r.sqftavg) for r in kept.collect()) == [
        ("p1", "", "1BR", 8, 500.0), ("p1", "vendor", "1BR", 5, 500.0), ("p2", "", "Loft", 1, 1.0), ("p2", "vendor", "1BR", 5, 500.0)
    ]
    assert [tuple(r) for r in log.collect()] == [("p1", "unknown_unit_type")]


def test_missing_submarket_of_history_stays_missing(spark):
    props = spark.createDataFrame([("p", None, None)], "property_id string, metro_options string, submarket_options string")
    links = spark.createDataFrame([("p", "O1")], "property_id string, realid string")
    history = spark.createDataFrame([("O1", dt.date(2021, 1, 1), "NY", -1.0)], "realid string, survdate date, metcode string, subid double")
    row = L.resolve_geography(props, links, history).first()
    assert (row.metro, row.submarket) == ("NY", None)


def test_months_recorded_one_by_one_give_the_same_new_codes(spark, odd, tmp_path):
    history = spark.read.parquet(f"{odd}/survey_history.parquet")
    months = VersionedTable(spark, str(tmp_path / "codes"), HV.CODES_SCHEMA)
    late = F.col("survdate") >= "2010-01-16"
    for part in (history.where(~late), history.where(late), history.where(late)):
        HV.record_codes(months, part)
    key = lambda df: sorted(map(str, df.collect()))
    assert key(HV.new_codes(months.read())) == key(HV.first_seen_codes(spark, odd))
