"""Steps of the commercial month on hand-made rows."""

from __future__ import annotations

from types import SimpleNamespace

from rentscope.operators import eligibility as E
from rentscope.plans import monthly_jobs as mj
from rentscope.settings import Period

SPACES = (
    "space_id string, property_id string, letter string, realid string, entity_id string, linked boolean, metcode string, subid double, subtype string, "
    "property_anchor boolean, survey_date date, space_type string, subcategory string, is_sublease boolean, available_size double, available double"
)
PROPERTIES = "property_id string, letter string, size double, category string, office_size double, industrial_size double, retail_size double"


def _space(number, prop, space_type, size, sublease=False):
    return (f"s{number}", prop, "O", f"O{prop}", prop, True, "NY", 1.0, "O", None, None, space_type, None, sublease, size, size)


def test_double_sublets(spark):
    """Only a property with both kinds of space and more of it than it has room for."""
    rows = spark.createDataFrame(
        [("over", True, 8.0), ("over", False, 8.0), ("fits", True, 4.0), ("fits", False, 6.0), ("direct", False, 30.0), ("direct", None, 1.0), ("unsized", True, 9.0), ("unsized", False, 9.0), (None, True, 9.0)],
        "property_id string, is_sublease boolean, available_size double",
    )
    props = spark.createDataFrame([("over", 10.0), ("fits", 10.0), ("direct", 10.0), ("unsized", None)], "property_id string, size double")
    assert [tuple(r) for r in E.double_sublets(rows, props).collect()] == [("over", 16.0)]
    found = {(r.property_id, r.available) for r in E.null_double_sublets(rows, props).collect()}
    assert {a for p, a in found if p == "over"} == {None} and ("fits", 4.0) in found and (None, 9.0) in found


def test_leased_spaces(spark):
    """A sole, linked office building that lists a shop counts as leased; each other property misses one condition."""
    cases = {"shop": ("retail", 40.0), "office": ("office", 40.0), "full": ("retail", 100.0), "rejected": ("retail", 40.0), "shared1": ("retail", 40.0), "shared2": ("retail", 40.0), "store": ("retail", 40.0), "mixed": ("retail", 40.0)}
    categories = {"store": "retail", "mixed": "mixed_use"}
    feed = SimpleNamespace(
        screened=spark.createDataFrame([_space(i, p, kind, size) for i, (p, (kind, size)) in enumerate(cases.items())], SPACES),
        linked=SimpleNamespace(
            props=spark.createDataFrame([(p, "O", 100.0, categories.get(p, "office"), 60.0 if p == "mixed" else None, None, None) for p in cases], PROPERTIES),
            links=spark.createDataFrame([(p, "Oshared" if p.startswith("shared") else f"O{p}", False) for p in cases], "property_id string, realid string, ambiguous boolean"),
        ),
    )
    rejects = spark.createDataFrame([("O", "rejected", "competitive", "land"), ("O", "shop", "space_type", "no_sector_space")], "letter string, property_id string, stage string, reason string")
    found = {r.property_id: r for r in mj.leased_spaces(feed, rejects).collect()}
    assert set(found) == {"shop", "mixed"}
    row = found["shop"]
    assert (row.space_id, row.entity_id, row.letter, row.available, row.leased_size, row.is_sublease, row.space_anchor) == ("shop-leased", "shop", "O", 0.0, 60.0, False, False)


MASTER = (
    "property_id string, name string, address string, direct_id string, link_ids string, building_status string, category string, subcategory string, retail_center_type string, "
    "is_condo boolean, owner_occupied boolean, completion_date date, groundbreak_date date, year_built int, month_built int, gross_size double, rentable_size double, "
    "office_size double, industrial_size double, retail_size double, metro string, submarket int"
)


def test_new_construction_joins_the_month(spark, small):
    """A completed building enters once: not if the feed or an earlier snapshot has it, nor if it is too small."""
    period = Period.parse("2022-07")
    day = period.shift(-2).first_day
    names = ["new", "listed", "earlier", "small"]
    master = spark.createDataFrame(
        [(p, p, "1 Main St", None, None, "existing", "office", "office", None, False, False, day, None, 2022, 5, 900.0 if p == "small" else 50_000.0, None, None, None, None, "NY", 1) for p in [*names, "new"]], MASTER
    )
    history = spark.read.parquet(f"{small}/survey_history.parquet").limit(0)
    geo = spark.createDataFrame([("O", "NY", 1, True)], "sector string, metro string, submarket int, live boolean")
    listed = spark.createDataFrame([("listed", "O")], "property_id string, letter string")
    run = SimpleNamespace(period=period, master=master, geo=geo, feed=SimpleNamespace(linked=SimpleNamespace(history=history, props=listed)))
    columns = "period date, sector string, entity_id string, property_id string, linked boolean, survdate date, size double, avail double"
    earlier = spark.createDataFrame([("O", "earlier")], "sector string, property_id string")
    found = mj.construction_snapshot(run, earlier, spark.createDataFrame([], columns).schema).collect()
    assert [tuple(r.asDict()[c] for c in ("sector", "entity_id", "period", "linked", "survdate", "size", "avail")) for r in found] == [("O", "new", period.first_day, False, period.fifteenth, 50_000.0, None)]
