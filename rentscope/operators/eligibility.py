"""Eligibility rules and feed-level consistency checks.

Rules that decide a property's fate follow one pattern: an ordered list of
named tests, the first true one is the reason, and nulls pass. Property facts
over all of a property's listings are one ``groupBy`` joined back, never a
window over the raw property key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.text import blank_to_null, clean_code, lower_trim
from rentscope.operators.common import first_reason
from rentscope.settings import Period, SectorPreset

# Net-new buildings smaller than this are not admitted (retail excepted).
MIN_NET_NEW_SIZE = 10000.0


def _true(c: "str | Column") -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(False))


def competitive_reason(props: DataFrame, rows: DataFrame) -> DataFrame:
    """First rejection reason per property (null when kept).

    'unfinished': building status other than existing; a blank status passes
    only with a link list. 'land': category land. 'owner_occupied': the
    property is owner-occupied and its listings' space flags are all true or
    all null. ``props``: latest row per property; ``rows``: all its listings.
    """
    flags = rows.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_true("space_owner_occupied")).alias("_true"),
        F.count("space_owner_occupied").alias("_known"),
    )
    p = props.join(flags, "property_id", "left")
    status = lower_trim("building_status")
    blank = status.isNull() | (status == "")
    unfinished = F.when(blank, F.col("link_ids").isNull()).otherwise(status != "existing")
    all_or_none = (F.col("_true") == F.col("_rows")) | (F.col("_known") == 0)
    return p.select(
        "property_id",
        first_reason(
            [
                ("unfinished", unfinished),
                ("land", lower_trim("category") == "land"),
                ("owner_occupied", _true("property_owner_occupied") & all_or_none),
            ]
        ).alias("reason"),
    )


def in_sector_space(preset: SectorPreset) -> Column:
    """True for listings whose space type belongs to the sector, or is blank.

    Office space counts as industrial only in flex buildings.
    """
    st = clean_code("space_type")
    ok = st.isNull() | st.isin(*preset.space_types)
    if preset.letter == "I":
        ok = ok | ((st == "office") & (clean_code("subcategory") == "warehouse_flex"))
    return F.coalesce(ok, F.lit(False))


def filter_space_types(rows: DataFrame, preset: SectorPreset) -> tuple[DataFrame, DataFrame]:
    """Keep flag per listing, and properties left with no sector space."""
    flagged = rows.withColumn("keep", in_sector_space(preset))
    emptied = (
        flagged.filter(F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(F.count_if("keep").alias("_kept"))
        .filter(F.col("_kept") == 0)
        .select("property_id", F.lit("no_sector_space").alias("reason"))
    )
    return flagged, emptied


def double_sublets(rows: DataFrame, props: DataFrame) -> DataFrame:
    """Properties listing both direct and sublease space whose total exceeds
    their size (the latest row's size): (property_id, total)."""
    per = rows.groupBy("property_id").agg(
        F.count_if(F.col("is_sublease").eqNullSafe(True)).alias("_sub"),
        F.count_if(F.col("is_sublease").eqNullSafe(False)).alias("_dir"),
        F.sum("available_size").alias("total"),
    )
    sized = per.join(props.select("property_id", F.col("size").alias("_size")), "property_id")
    return sized.filter((F.col("_sub") > 0) & (F.col("_dir") > 0) & (F.col("total") > F.col("_size"))).select("property_id", "total")


def null_double_sublets(rows: DataFrame, props: DataFrame) -> DataFrame:
    """Null all availability of the properties in ``double_sublets``."""
    j = rows.join(double_sublets(rows, props).select("property_id", F.lit(True).alias("flagged")), "property_id", "left").withColumn("flagged", _true("flagged"))
    return j.withColumn("available", F.when(F.col("flagged"), F.lit(None).cast("double")).otherwise(F.col("available_size")))


def infer_leased_rows(rows: DataFrame, props: DataFrame, preset: SectorPreset) -> DataFrame:
    """Synthetic fully leased rows for linked properties whose listings are all
    off-sector and do not fill the building.

    ``props``: one row per property with ``realid``, ``ambiguous`` and
    ``size``; only singly linked properties qualify. The new row is direct,
    has 0 available, the unfilled area as leased size and no prices.
    """
    per = rows.groupBy("property_id").agg(
        F.count_if(in_sector_space(preset)).alias("_in"),
        F.sum(F.when(~_true("is_sublease"), F.col("available_size"))).alias("_off_direct"),
    )
    j = props.filter(F.col("realid").isNotNull() & ~_true("ambiguous")).join(per, "property_id")
    filled = F.coalesce(F.col("_off_direct"), F.lit(0.0))
    cand = j.filter((F.col("_in") == 0) & (F.col("size") > 0) & (filled < F.col("size")))
    return cand.select(
        F.concat(F.col("property_id"), F.lit("-leased")).alias("space_id"),
        "property_id",
        F.lit(preset.space_types[0]).alias("space_type"),
        F.lit("leased").alias("status"),
        F.lit(False).alias("is_sublease"),
        F.lit(0.0).alias("available"),
        (F.col("size") - filled).alias("leased_size"),
        F.lit(None).cast("double").alias("ask_rent"),
    )


def admit_net_new(props: DataFrame, geo: DataFrame, preset: SectorPreset, period: Period) -> DataFrame:
    """Ordered rejection rules for unlinked properties entering history as new.

    Reasons: wrong_category; unsized_mixed_use; unsized_warehouse_office;
    condo; retail_center (retail with a center type or no subcategory);
    too_small (under 10,000 outside retail); no_geography; unknown_geography
    (metro and submarket pair not live for the sector); future_completion;
    no_month (built since Y-3 without a month); no_size. Admitted properties
    get a null reason, their sector size and geography.
    """
    letter = preset.letter
    live = (
        geo.filter((F.upper(F.trim("sector")) == letter) & F.col("live"))
        .select(F.trim("metro").alias("_g_metro"), F.col("submarket").alias("_g_sub"), F.lit(True).alias("_known_geo"))
        .distinct()
    )
    p = props.join(live, (F.col("metro") == F.col("_g_metro")) & (F.col("submarket") == F.col("_g_sub")), "left")
    cat = clean_code("category")
    sub = clean_code("subcategory")
    mixed = cat == "mixed_use"
    use = F.col(preset.use_size)
    size = F.when(mixed, F.when(use > 0, use)).otherwise(F.when(F.col("size") > 0, F.col("size")))
    retail = F.lit(letter == "R")
    reason = first_reason(
        [
            ("wrong_category", ~F.coalesce(cat.isin(*preset.categories) | mixed, F.lit(False))),
            ("unsized_mixed_use", mixed & size.isNull()),
            ("unsized_warehouse_office", (sub == "warehouse_office") & F.coalesce(F.col("industrial_size") <= 0, F.col("industrial_size").isNull())),
            ("condo", F.col("is_condo")),
            ("retail_center", retail & (blank_to_null("retail_center_type").isNotNull() | sub.isNull())),
            ("too_small", ~retail & (size < MIN_NET_NEW_SIZE)),
            ("no_geography", F.col("metro").isNull()),
            ("unknown_geography", F.col("_known_geo").isNull()),
            ("future_completion", F.col("completion_date") > F.lit(period.last_day_after(0))),
            ("no_month", (F.col("year_built") >= period.year - 3) & F.col("month_built").isNull()),
            ("no_size", size.isNull()),
        ]
    )
    return p.select("property_id", reason.alias("reason"), size.alias("size"), "metro", "submarket")


# --- feed consistency checks ------------------------------------------------------------------------


def find_colocated(rows: DataFrame) -> DataFrame:
    """Distinct properties sharing coordinates rounded to 5 decimals."""
    pts = rows.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("property_id").isNotNull()).select(
        "property_id", F.round("lon", 5).alias("lon5"), F.round("lat", 5).alias("lat5")
    ).distinct()
    shared = pts.groupBy("lon5", "lat5").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return pts.join(shared, ["lon5", "lat5"]).select("property_id", "lon5", "lat5", "n")


def find_duplicate_spaces(rows: DataFrame) -> DataFrame:
    """Repeated title, floor, suite and size within a property (floor or suite given)."""
    r = rows.filter(F.col("floor").isNotNull() | F.col("suite").isNotNull()).withColumn("title", F.trim("title"))
    keys = ["property_id", "title", "floor", "suite", "available_size"]
    return r.groupBy(*keys).agg(F.count_distinct("space_id").alias("n")).filter(F.col("n") > 1)


def check_completion_year(props: DataFrame) -> DataFrame:
    """Existing buildings whose completion year is neither year built nor renovation year."""
    cy = F.year("completion_date")

    def differs(c: str) -> Column:
        return ~F.coalesce(cy == F.col(c), F.lit(False))

    return props.filter(
        (lower_trim("building_status") == "existing") & F.col("completion_date").isNotNull() & differs("year_built") & differs("year_renovated")
    ).select("property_id", cy.cast("int").alias("completion_year"), "year_built", "year_renovated")


def audit_anchors(props: DataFrame, rows: DataFrame) -> DataFrame:
    """Retail anchor-consistency findings: (property_id, rule).

    Rules: no_status; wrongly_anchor; wrongly_not_anchor; anchor_without_size;
    nonanchor_without_size; equal_parts; several_park_ranks; lone_part_unequal_park;
    parts_not_summing; several_park_sizes. ``props`` carries ``anchor`` as
    decided by size and tenancy. ``cases`` counts the properties of each rule:
    a rule with very few is more often a data slip than a pattern.
    """
    a, n, park = F.col("park_anchor_size"), F.col("park_nonanchor_size"), F.col("park_size")
    ranks = rows.groupBy("property_id").agg(F.count_distinct("park_size_rank").alias("_ranks"))
    park_key = F.concat_ws("|", F.trim("park"), F.coalesce(F.trim("zip"), F.lit("")))
    sizes = (
        rows.filter(blank_to_null("park").isNotNull())
        .groupBy(park_key.alias("_park"))
        .agg(F.count_distinct("park_size").alias("_park_sizes"))
    )
    p = props.withColumn("_park", F.when(blank_to_null("park").isNotNull(), park_key)).join(ranks, "property_id", "left").join(sizes, "_park", "left")
    rules = [
        ("no_status", F.col("is_anchor").isNull()),
        ("wrongly_anchor", _true("is_anchor") & ~_true("anchor")),
        ("wrongly_not_anchor", F.col("is_anchor").eqNullSafe(False) & _true("anchor")),
        ("anchor_without_size", _true("is_anchor") & ~_true(a > 0)),
        ("nonanchor_without_size", F.col("is_anchor").eqNullSafe(False) & ~_true(n > 0)),
        ("equal_parts", _true((a > 0) & (a == n))),
        ("several_park_ranks", _true(F.col("_ranks") > 1)),
        ("lone_part_unequal_park", _true(((a > 0) != (n > 0)) & (F.greatest(a, n) != park))),
        ("parts_not_summing", _true((a > 0) & (n > 0) & (a + n != park))),
        ("several_park_sizes", _true(F.col("_park_sizes") > 1)),
    ]
    arr = F.array(*[F.when(test, F.lit(name)) for name, test in rules])
    found = p.select("property_id", F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("rule"))
    # At most one row per rule.
    cases = found.groupBy("rule").agg(F.count(F.lit(1)).alias("cases"))
    return found.join(F.broadcast(cases), "rule").select("property_id", "rule", "cases")
