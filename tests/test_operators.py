"""Operator tests on small hand-built rows (all values made up for the test),
checked against the rules' stated examples and against brute-force versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rentscope.operators import eligibility as E
from rentscope.operators import linkage as L
from rentscope.operators import rollup as R
from rentscope.settings import SECTORS


def test_rollup_availability_nulls_placeholders_and_fills_missing_side(spark):
    rows = [("s1", "O", "e1", 1000.0, False), ("s2", "O", "e1", 2500.0, False), ("s3", "O", "e1", 1.0, None)]
    feed = spark.createDataFrame(rows, "space_id string, letter string, entity_id string, available double, is_sublease boolean")
    feed = feed.withColumn("space_anchor", F.lit(False))
    cleaned, findings = R.null_placeholder_sizes(feed)
    out = R.rollup_availability(cleaned).collect()
    assert [(r.direct, r.sublet) for r in out] == [(3500.0, 0.0)]
    assert findings.count() == 1


def test_rollup_availability_both_sides_missing_stays_null(spark):
    feed = spark.createDataFrame([("s1", "I", "e2", None, True)], "space_id string, letter string, entity_id string, available double, is_sublease boolean")
    out = R.rollup_availability(feed.withColumn("space_anchor", F.lit(False))).first()
    assert out.direct is None and out.sublet is None


@pytest.mark.parametrize(
    "n_avail,a_avail,expected",
    [(15000.0, 20000.0, (10000.0, 25000.0)), (10800.0, 20000.0, (10000.0, 20000.0)), (None, 20000.0, (None, 20000.0))],
)
def test_rebalance_retail_availability(spark, n_avail, a_avail, expected):
    df = spark.createDataFrame([("e", 10000.0, 30000.0, n_avail, a_avail)], "entity_id string, n_size double, a_size double, n_avail double, a_avail double")
    r = R.rebalance_retail_availability(df).first()
    assert (r.n_avail, r.a_avail) == expected


@pytest.mark.parametrize("last,kept", [(44.5, True), (30.0, False), (None, False)])
def test_screen_outliers_spares_values_close_to_last_observation(spark, last, kept):
    feed = spark.createDataFrame(
        [("s1", "O", "e1", "O1", "M1", None, False, 45.0, None, None, None, None)],
        "space_id string, letter string, entity_id string, realid string, metcode string, subtype string, space_anchor boolean, "
        "ask_rent double, expense double, tax double, commission double, free_months double",
    )
    ranges = spark.createDataFrame([("O", "M1", None, "avrent", 10.0, 40.0)], "letter string, metcode string, type2 string, metric string, lo double, hi double")
    latest = spark.createDataFrame([("O1", "avrent", last)], "realid string, metric string, value_num double")
    screened, findings = R.screen_outliers(feed, ranges, latest)
    assert (screened.first().ask_rent == 45.0) is kept
    assert findings.count() == (0 if kept else 1)


@pytest.mark.parametrize("letter,basis", [("O", "G"), ("I", "N"), ("R", "N")])
def test_vote_rent_basis_tie_rule(spark, letter, basis):
    feed = spark.createDataFrame([(letter, "e", "N", False), (letter, "e", "G", False)], "letter string, entity_id string, rent_basis string, is_sublease boolean")
    rents = spark.createDataFrame([(letter, "e", 20.0)], "letter string, entity_id string, ask_rent double")
    assert R.vote_rent_basis(feed, rents).first().basis == basis


def test_null_double_sublets(spark):
    rows = spark.createDataFrame(
        [("a", "p1", 8000.0, False, 10000.0), ("b", "p1", 8000.0, True, 10000.0), ("c", "p2", 8000.0, True, 10000.0)],
        "space_id string, property_id string, available_size double, is_sublease boolean, size double",
    )
    out = {r.space_id: (r.available, r.flagged) for r in E.null_double_sublets(rows, rows.dropDuplicates(["property_id"])).collect()}
    assert out == {"a": (None, True), "b": (None, True), "c": (8000.0, False)}


def test_industrial_space_types_count_office_only_in_flex(spark):
    rows = spark.createDataFrame(
        [("1", "office", "warehouse_flex"), ("2", "office", "warehouse_office"), ("3", None, None), ("4", " Flex R and D ", None)],
        "space_id string, space_type string, subcategory string",
    )
    keep = {r.space_id: r.keep for r in rows.withColumn("keep", E.in_sector_space(SECTORS["I"])).collect()}
    assert keep == {"1": True, "2": False, "3": True, "4": True}


# --- claim rounds against a brute-force version -------------------------------------------------


def claim_rounds(cands: dict[str, list[tuple[str, int]]]) -> dict[str, str]:
    """Plain-Python statement of the claim rounds for properties with several
    candidates: cands maps property -> [(id, tier)] in list order."""
    claimed: set[str] = set()
    result: dict[str, str] = {}
    open_ = {p: [(t, i, c) for i, (c, t) in enumerate(lst)] for p, lst in cands.items()}
    while open_:
        proposals = {}
        for p, lst in open_.items():
            free = [x for x in lst if x[2] not in claimed]
            if free:
                proposals[p] = min(free)
        if not proposals:
            break
        by_id: dict[str, list] = {}
        for p, (t, _, c) in proposals.items():
            by_id.setdefault(c, []).append((t, p))
        winners = {min(v)[1]: c for c, v in by_id.items()}
        for p, c in winners.items():
            result[p] = c
            claimed.add(c)
        open_ = {p: [x for x in lst if x[2] not in claimed] for p, lst in open_.items() if p not in winners}
        open_ = {p: lst for p, lst in open_.items() if lst}
    for p, lst in cands.items():
        result.setdefault(p, lst[0][0])
    return result


def test_resolve_links_matches_brute_force(spark):
    rng = random.Random(7)
    ids = [f"O{100 + i}" for i in range(6)]
    props, expected_cands = [], {}
    for k in range(40):
        pid = f"p{k:03d}"
        lst = rng.sample(ids, rng.randint(2, 4))
        props.append((pid, "O", ",".join(lst), None, f"{rng.randint(1, 3)} Main St"))
        expected_cands[pid] = lst
    history = spark.createDataFrame([(i, "2020-01-01", f"{n % 3 + 1} Main St") for n, i in enumerate(ids)], "realid string, survdate string, address string").withColumn(
        "survdate", F.to_date("survdate")
    )
    df = spark.createDataFrame(props, "property_id string, letter string, link_ids string, direct_id string, address string")
    got = {r.property_id: r.realid for r in L.resolve_links(df.repartition(5), history).collect()}
    house = {i: str(n % 3 + 1) for n, i in enumerate(ids)}
    tiers = {p: [(c, 1 if house[c] == a.split()[0] else 3) for c in lst] for (p, _, _, _, a), lst in zip(props, expected_cands.values())}
    assert got == claim_rounds(tiers)


def test_resolve_links_single_candidates_claim_first(spark):
    history = spark.createDataFrame([("O1", "O addr"), ("O2", "O addr")], "realid string, address string").withColumn("survdate", F.current_date())
    df = spark.createDataFrame(
        [("a", "O", "O1", None, "9 X St"), ("b", "O", "O1,O2", None, "9 X St"), ("c", "O", None, "O2", "9 X St"), ("d", "O", "I5", None, "1 Y")],
        "property_id string, letter string, link_ids string, direct_id string, address string",
    )
    got = {r.property_id: (r.realid, r.ambiguous) for r in L.resolve_links(df, history).collect()}
    # b finds both candidates claimed (O1 by a single candidate, O2 by a direct id) and takes its first.
    assert got == {"a": ("O1", False), "b": ("O1", True), "c": ("O2", False), "d": (None, False)}


def test_rows_without_direct_id_are_cleared_in_several_tasks(spark):
    rows = [(f"p{i}", None) for i in range(100)] + [("p1", "O1"), ("p2", "O1"), ("p3", "O2")]
    listings = spark.createDataFrame(rows, "property_id string, direct_id string")
    shared = spark.createDataFrame([("O1", True)], "direct_id string, cleared boolean")
    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in held}
    try:
        for k, v in held.items():
            spark.conf.set(k, v)
        out = L.clear_direct_ids(listings, shared).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(out) == len(rows)
    assert sorted(r.property_id for r in out if r.direct_id_cleared) == ["p1", "p2"]
    assert [r.property_id for r in out if r.direct_id] == ["p3"]
    assert len({r.task for r in out if not r.direct_id_cleared and r.direct_id is None}) > 4


def test_rows_without_history_id_are_joined_in_several_tasks(spark):
    rows = spark.createDataFrame([(f"p{i}", None) for i in range(100)] + [("p100", "O1"), ("p101", "O2")], "property_id string, realid string")
    facts = spark.createDataFrame([("O1", 5.0)], "realid string, phase double")
    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in held}
    history = facts.withColumn("survdate", F.current_date())
    links = rows.withColumns({"ambiguous": F.lit(False), "method": F.lit("single")})
    try:
        for k, v in held.items():
            spark.conf.set(k, v)
        out = L.assign_entity_keys(links, history).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(out) == 102
    assert {r.property_id: r.phase for r in out if r.linked} == {"p100": 5.0, "p101": 0.0}
    assert len({r.task for r in out if not r.linked}) > 4


def test_newest_surveys_stand_for_the_whole_history(spark):
    rows = [("O1", 1, "b"), (" O1", 3, "d"), ("O1 ", 3, "c"), ("O2", 2, None), ("O3", None, "x"), (None, 9, "y")]
    history = spark.createDataFrame(rows, "realid string, day int, address string").select("realid", F.date_add(F.lit("2022-01-01").cast("date"), F.col("day")).alias("survdate"), "address")
    newest = L.newest_surveys(history, ["address"])
    assert newest.count() == 4
    for of in (lambda h: L.newest_history_rows(h, ["address"]), L.history_ids):
        assert sorted(map(str, of(newest).collect())) == sorted(map(str, of(history).collect()))
