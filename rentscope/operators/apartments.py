"""Apartment survey and unit-mix operators.

Both grains share one implementation: survey rows are keyed by property, unit
rows by property and space type. Property-level facts are aggregated once
and joined back; no window runs over a raw, possibly null, key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.text import lower_trim, split_list
from rentscope.operators.common import first_per_key, first_reason
from rentscope.settings import Period

BEDROOM_CLASSES = (0, 1, 2, 3, 4)
SOURCE_LIVE = "live"
KEPT_SOURCES = ("legacy", "vendor", SOURCE_LIVE)


def source_kind(c: str = "source") -> Column:
    """Survey source trimmed and lower-cased; null or blank means a live survey."""
    s = lower_trim(c)
    return F.when(s.isNull() | (s == ""), F.lit(SOURCE_LIVE)).otherwise(s)


def repair_direct_id(c: str = "direct_id") -> Column:
    """Apartment direct id: trimmed, leading L to A, one trailing hyphen removed, empty to null."""
    t = F.trim(F.col(c))
    t = F.regexp_replace(t, "^L", "A")
    t = F.regexp_replace(t, "-$", "")
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def normalize_apartment_ids(df: DataFrame) -> DataFrame:
    """Repair direct ids and fill a missing property id from the direct id."""
    direct = repair_direct_id()
    pid = F.trim(F.col("property_id"))
    return df.withColumn("direct_id", direct).withColumn(
        "property_id", F.when(pid.isNull() | (pid == ""), F.col("direct_id")).otherwise(pid)
    )


def emptied_properties(before: DataFrame, after: DataFrame, reason: Column | str, key: str = "property_id") -> DataFrame:
    """Properties with rows in ``before`` and none in ``after``, with a reason."""
    gone = before.select(key).filter(F.col(key).isNotNull()).distinct().join(
        after.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti"
    )
    return gone.withColumn("reason", reason if isinstance(reason, Column) else F.lit(reason))


def filter_survey_sources(df: DataFrame, cutover: dt.date) -> tuple[DataFrame, DataFrame]:
    """Keep legacy, vendor and live surveys dated from the cutover.

    Returns kept rows (``source`` normalised, blank as 'live') and a side table
    of properties left without rows, reason 'only_test' when none of their
    rows has a kept source, else 'only_early'.
    """
    staged = df.withColumn("source", source_kind())
    ok_source = F.col("source").isin(*KEPT_SOURCES)
    kept = staged.filter(ok_source & (F.col("survey_date") >= F.lit(cutover)))
    per_prop = (
        staged.filter(F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(F.max(F.coalesce(ok_source & (F.col("survey_date") >= F.lit(cutover)), F.lit(False))).alias("_any_kept"), F.max(ok_source).alias("_any_source"))
        .filter(~F.col("_any_kept"))
    )
    log = per_prop.select(
        "property_id", F.when(F.col("_any_source"), F.lit("only_early")).otherwise(F.lit("only_test")).alias("reason")
    )
    return kept, log


def filter_vendor_surveys(df: DataFrame, vendor_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop vendor surveys of known properties that are not on the valid vendor list."""
    valid = vendor_ids.filter(F.col("valid")).select(F.col("id").alias("property_id")).distinct().withColumn("_valid", F.lit(True))
    j = df.join(valid, "property_id", "left")
    drop = (source_kind() == "vendor") & F.col("direct_id").isNotNull() & F.col("_valid").isNull()
    kept = j.filter(~drop).drop("_valid")
    log = emptied_properties(df, kept, "invalid_vendor")
    return kept, log


def dedupe_same_day(df: DataFrame, keys: Sequence[str] = ("property_id", "survey_date")) -> DataFrame:
    """One survey per key and day: latest completion, then higher rents, then
    higher vacancies (nulls last each). Each date is ranked on its own."""
    order = [("completed_at", "desc")]
    order += [(f"ren{i}", "desc") for i in BEDROOM_CLASSES if f"ren{i}" in df.columns]
    order += [(f"vac{i}", "desc") for i in BEDROOM_CLASSES if f"vac{i}" in df.columns]
    return first_per_key(df, list(keys), order)


def is_legacy() -> Column:
    return F.coalesce(source_kind() == "legacy", F.lit(False))


def survey_intake(df: DataFrame, vendor_ids: DataFrame, cutover: dt.date) -> tuple[DataFrame, DataFrame]:
    """Source filter, vendor filter, then same-day dedupe of non-legacy rows.

    Legacy rows pass the dedupe unchanged. Returns the rows and a side table of
    properties left without rows with the step that removed them.
    """
    by_source, log1 = filter_survey_sources(df, cutover)
    by_vendor, log2 = filter_vendor_surveys(by_source, vendor_ids)
    legacy = by_vendor.filter(is_legacy())
    deduped = dedupe_same_day(by_vendor.filter(~is_legacy())).select(*legacy.columns)
    out = legacy.unionByName(deduped)
    log = log1.withColumn("step", F.lit("filter_survey_sources")).unionByName(
        log2.withColumn("step", F.lit("filter_vendor_surveys"))
    )
    return out, log


def history_ids(apt_history: DataFrame) -> DataFrame:
    return apt_history.select(F.trim("id").alias("_hist_id")).filter(F.col("_hist_id").isNotNull()).distinct()


def filter_market_rate(df: DataFrame, apt_history: DataFrame, min_market_units: int = 40) -> DataFrame:
    """Reason per row: section_8, condo (absent from history), student, or
    affordable_or_senior (affordable, senior, mixed) unless more than
    ``min_market_units`` market-rate units, which keeps the row with those as
    its total units. Kept rows have a null reason."""
    hist = history_ids(apt_history).withColumn("_in_hist", F.lit(True))
    j = df.withColumn("_did", F.trim("direct_id")).join(hist, F.col("_did") == F.col("_hist_id"), "left")
    ht = lower_trim("housing_type")
    restricted = ht.isin("affordable", "senior", "mixed")
    market = F.coalesce(F.col("market_rate_units") > min_market_units, F.lit(False))
    reason = first_reason(
        [
            ("section_8", F.col("is_section_8")),
            ("condo", F.col("is_condo") & F.col("_in_hist").isNull()),
            ("student", ht == "student"),
            ("affordable_or_senior", restricted & ~market),
        ]
    )
    units = F.when(F.coalesce(restricted & market, F.lit(False)) & reason.isNull(), F.col("market_rate_units")).otherwise(F.col("total_units"))
    return j.withColumns({"reason": reason, "total_units": units.cast("int")}).drop("_did", "_hist_id", "_in_hist")


def filter_linked_or_new(df: DataFrame, apt_history: DataFrame, period: Period) -> DataFrame:
    """Reason per row: kept (null) when linked to a history id or unlinked
    recent construction with a month; else not_linked or not_in_history; kept
    rows completing after the period get future_completion."""
    hist = history_ids(apt_history).withColumn("_in_hist", F.lit(True))
    did = F.trim(F.col("direct_id"))
    j = df.withColumn("_did", F.when(did != "", did)).join(hist, F.col("_did") == F.col("_hist_id"), "left")
    linked_a = F.col("_did").startswith("A")
    recent = F.col("_did").isNull() & (F.col("year_built") >= period.year - 1) & F.col("month_built").isNotNull()
    future = (F.col("year_built") * 12 + F.col("month_built")) > (period.year * 12 + period.month)
    reason = first_reason(
        [
            ("not_linked", ~F.coalesce(linked_a, F.lit(False)) & ~F.coalesce(recent, F.lit(False))),
            ("not_in_history", F.coalesce(linked_a, F.lit(False)) & F.col("_in_hist").isNull()),
            ("future_completion", future),
        ]
    )
    return j.withColumn("reason", reason).drop("_did", "_hist_id", "_in_hist")


def screen_new_apartments(df: DataFrame, apt_history: DataFrame, unit_cols: Sequence[str], by_unit_type: bool = False) -> DataFrame:
    """Net-new properties (no direct id) rejected for a link into history
    (wins) or for having no units. One row per rejected property."""
    new = df.filter(F.col("direct_id").isNull() | (F.trim("direct_id") == ""))
    links = new.select("property_id", F.explode(split_list("link_ids")).alias("_link"))
    hits = (
        links.join(history_ids(apt_history), F.col("_link") == F.col("_hist_id"), "left_semi")
        .select("property_id")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    no_units = F.lit(True)
    for c in unit_cols:
        no_units = no_units & F.coalesce(F.col(c) == 0, F.lit(True))
    # With one row per unit type a property has units if any of its rows does.
    over_rows = F.min(no_units) if by_unit_type else F.max(no_units)
    per = new.groupBy("property_id").agg(over_rows.alias("_none"))
    j = per.join(hits, "property_id", "left")
    reason = F.when(F.col("_hit"), F.lit("link_in_history")).when(F.col("_none"), F.lit("no_units"))
    return j.select("property_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def unify_multi_links(df: DataFrame, drop_sources: Sequence[str] = (SOURCE_LIVE,)) -> DataFrame:
    """Direct ids shared by several properties: their rows from the given
    sources are dropped, and the rest are re-keyed to the property with most
    remaining rows (ties: smallest property id). Rows without a property id
    are never the winner, but are re-keyed to it."""
    did = F.col("direct_id")
    shared = (
        df.filter(did.isNotNull() & F.col("property_id").isNotNull())
        .groupBy("direct_id")
        .agg(F.count_distinct("property_id").alias("_n"))
        .filter(F.col("_n") > 1)
        .select("direct_id", F.lit(True).alias("_shared"))
    )
    j = df.join(shared, "direct_id", "left")
    is_shared = F.coalesce(F.col("_shared"), F.lit(False))
    kept = j.filter(~(is_shared & source_kind().isin(*drop_sources)))
    counts = kept.filter(is_shared & F.col("property_id").isNotNull()).groupBy("direct_id", "property_id").agg(F.count(F.lit(1)).alias("_rows"))
    winner = first_per_key(counts, ["direct_id"], [("_rows", "desc"), "property_id"]).select(
        "direct_id", F.col("property_id").alias("_winner")
    )
    out = kept.join(winner, "direct_id", "left")
    return out.withColumn(
        "property_id", F.when(is_shared & F.col("_winner").isNotNull(), F.col("_winner")).otherwise(F.col("property_id"))
    ).drop("_shared", "_winner")


COLLAPSED_SUBMARKET = 90


def validate_geography(df: DataFrame, geo: DataFrame, metro: str = "metro", submarket: str = "submarket") -> DataFrame:
    """Keep rows with a known metro and a known (metro, submarket) pair; a null
    submarket passes in a known metro. Metros with a collapsed submarket 90
    put all their rows in submarket 90."""
    live = geo.filter((F.upper(F.trim("sector")) == "A") & F.col("live")).select(
        F.trim("metro").alias("_m"), F.col("submarket").alias("_s")
    ).distinct()
    metros = live.groupBy("_m").agg(F.max(F.col("_s") == COLLAPSED_SUBMARKET).alias("_collapsed"))
    pairs = live.select(F.col("_m").alias("_pm"), F.col("_s").alias("_ps"), F.lit(True).alias("_pair"))
    j = df.withColumn("_m", F.trim(F.col(metro))).join(metros, "_m", "left").join(
        pairs, (F.col("_m") == F.col("_pm")) & (F.col(submarket) == F.col("_ps")), "left"
    )
    known_metro = F.col("_collapsed").isNotNull()
    keep = known_metro & (F.col(submarket).isNull() | F.col("_pair").isNotNull())
    sub = F.when(F.coalesce(F.col("_collapsed"), F.lit(False)), F.lit(COLLAPSED_SUBMARKET).cast("bigint")).otherwise(F.col(submarket))
    return j.select(*[c for c in df.columns if c != submarket], F.coalesce(keep, F.lit(False)).alias("keep"), sub.alias(submarket))


def reconcile_year_built(df: DataFrame, apt_history: DataFrame, period: Period) -> DataFrame:
    """History's year and month built win for recent buildings (either year at
    least Y-3); ``diff`` marks rows whose years differed. A renovation year
    before year built is nulled."""
    h = apt_history.select(
        F.trim("id").alias("_hid"),
        "survdate",
        F.when(F.col("year") != -1, F.col("year")).alias("_hy"),
        F.when(F.col("month") != -1, F.col("month")).alias("_hm"),
    )
    newest = first_per_key(h, ["_hid"], [("survdate", "desc")])
    j = df.join(newest, F.trim(df["direct_id"]) == newest["_hid"], "left")
    y0 = F.col("year_built")
    recent = F.coalesce(y0 >= period.year - 3, F.lit(False)) | F.coalesce(F.col("_hy") >= period.year - 3, F.lit(False))
    year = F.when(recent, F.coalesce(F.col("_hy").cast("int"), y0)).otherwise(y0)
    month = F.when(recent, F.coalesce(F.col("_hm").cast("int"), F.col("month_built"))).otherwise(F.col("month_built"))
    diff = recent & F.col("_hy").isNotNull() & ~y0.eqNullSafe(F.col("_hy").cast("int"))
    out = j.withColumns({"year_built": year, "month_built": month, "diff": diff})
    out = out.withColumn(
        "year_renovated", F.when(F.col("year_renovated") < F.col("year_built"), F.lit(None).cast("int")).otherwise(F.col("year_renovated"))
    )
    return out.drop(newest["_hid"], newest["survdate"], newest["_hy"], newest["_hm"])


def fill_within_group(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Fill nulls from the next non-null value in ``order`` within ``key``,
    else from the previous one. Rows with equal order keys share one value
    (the smallest non-null among them). Rows with a null key are unchanged.

    Values are first reduced to one row per (key, order) so that repeated
    surveys of one day cost one row in the window.
    """
    grp = df.filter(F.col(key).isNotNull()).groupBy(key, *order).agg(*[F.min(c).alias(f"_g_{c}") for c in cols])
    w_next = Window.partitionBy(key).orderBy(*[F.col(o).asc_nulls_first() for o in order]).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    w_prev = Window.partitionBy(key).orderBy(*[F.col(o).asc_nulls_first() for o in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grp.select(
        F.col(key).alias("_k"),
        *[F.col(o).alias(f"_o_{o}") for o in order],
        *[
            F.coalesce(F.first(f"_g_{c}", ignorenulls=True).over(w_next), F.last(f"_g_{c}", ignorenulls=True).over(w_prev)).alias(f"_f_{c}")
            for c in cols
        ],
    )
    cond = [F.col(key) == F.col("_k")] + [F.col(o).eqNullSafe(F.col(f"_o_{o}")) for o in order]
    j = df.join(filled, cond, "left")
    return j.select(*[F.coalesce(F.col(c), F.col(f"_f_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns])


def derive_bathrooms(df: DataFrame) -> DataFrame:
    """Full baths plus one fraction: 0.75 beats 0.25, which beats 0.5; null with neither."""
    frac = (
        F.when(F.col("three_quarter_baths") > 0, F.lit(0.75))
        .when(F.col("quarter_baths") > 0, F.lit(0.25))
        .when(F.col("half_baths") > 0, F.lit(0.5))
    )
    full = F.coalesce(F.col("full_baths"), F.lit(0)).cast("double")
    has_full = F.coalesce(F.col("full_baths") > 0, F.lit(False))
    value = F.when(has_full | frac.isNotNull(), full + F.coalesce(frac, F.lit(0.0)))
    return df.withColumn("bathrooms", value)


def merge_duplicate_units(units: DataFrame) -> DataFrame:
    """For repeated non-legacy unit rows: mean rent and summed vacancies per
    (property, space type, date); summed units and mean area of the newest
    date applied to every date of the pair. Rows are not collapsed."""
    keys = ["property_id", "spacetype", "survey_date"]
    nl = units.filter(~is_legacy())
    day = nl.groupBy(*keys).agg(
        F.avg("avg_rent").alias("_rent"), F.sum("vacant").alias("_vac"), F.sum("units").alias("_units"), F.avg("sqftavg").alias("_sqft")
    )
    pair = ["property_id", "spacetype"]
    newest = first_per_key(day, pair, [("survey_date", "desc")]).select(
        *[F.col(k).alias(f"_d_{k}") for k in pair], F.col("_units").alias("_n_units"), F.col("_sqft").alias("_n_sqft")
    )
    d2 = day.select(*[F.col(k).alias(f"_d_{k}") for k in keys], "_rent", "_vac")
    j = nl.join(d2, [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in keys], "left").drop(*[f"_d_{k}" for k in keys])
    j = j.join(newest, [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in pair], "left").drop(*[f"_d_{k}" for k in pair])
    return j.withColumns(
        {"avg_rent": F.col("_rent"), "vacant": F.col("_vac"), "units": F.col("_n_units").cast("bigint"), "sqftavg": F.col("_n_sqft")}
    ).drop("_rent", "_vac", "_n_units", "_n_sqft")


def stamp_new_construction(df: DataFrame, period: Period) -> DataFrame:
    """A net-new property with exactly one non-vendor survey has that survey
    dated the 15th of the period; ``added`` marks it."""
    new = df.filter(F.col("direct_id").isNull())
    non_vendor = F.coalesce(source_kind() != "vendor", F.lit(True))
    counts = new.filter(non_vendor).groupBy("property_id").agg(F.count(F.lit(1)).alias("_nv"))
    j = new.join(counts, "property_id", "left")
    added = F.coalesce((F.col("_nv") == 1) & non_vendor, F.lit(False))
    return j.withColumns(
        {"survey_date": F.when(added, F.lit(period.fifteenth)).otherwise(F.col("survey_date")), "added": added}
    ).drop("_nv")


def reconcile_counts(apt_history: DataFrame, output: DataFrame, large: int = 3000) -> DataFrame:
    """Legacy survey rows per metro in history against the output; alert above
    a 50% change, or 10% where history has more than ``large`` rows."""
    h = apt_history.filter(source_kind() == "legacy").groupBy(F.col("metcode")).agg(F.count(F.lit(1)).alias("hist_rows"))
    o = (
        output.filter(source_kind() == "legacy")
        .groupBy(F.col("metro").alias("metcode"))
        .agg(F.count(F.lit(1)).alias("out_rows"))
    )
    j = h.join(o, "metcode", "full_outer").filter(F.col("metcode").isNotNull()).select(
        "metcode", F.coalesce("hist_rows", F.lit(0)).alias("hist_rows"), F.coalesce("out_rows", F.lit(0)).alias("out_rows")
    )
    pct = F.when(F.col("hist_rows") != 0, F.abs(F.col("out_rows") - F.col("hist_rows")) / F.col("hist_rows"))
    alert = F.coalesce((pct > 0.5) | ((pct > 0.1) & (F.col("hist_rows") > large)), F.lit(False))
    return j.select("metcode", "hist_rows", "out_rows", pct.alias("pct"), alert.alias("alert")).orderBy(F.desc_nulls_last("pct"), "metcode")


RENT_CEILING = 15000
LEGACY_DUPLICATES_TOLERATED = 500


def feed_health(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily health checks of the survey feed, one row per check with a count."""
    back = 3 if as_of.weekday() == 0 else 1
    yesterday = as_of - dt.timedelta(days=back)
    rents = F.greatest(*[F.coalesce(F.col(f"ren{i}") > RENT_CEILING, F.lit(False)) for i in BEDROOM_CLASSES])
    base = df.select(
        "property_id", "survey_date", source_kind().alias("_src"), (F.col("source").isNull() | (F.trim("source") == "")).alias("_live"), rents.alias("_hi")
    )
    totals = base.agg(
        F.count_if(F.col("_live") & (F.col("survey_date") == F.lit(yesterday))).alias("_live_y"),
        F.count_if(F.col("survey_date").isNull()).alias("missing_date"),
        F.count_if(F.col("_hi")).alias("rent_over_15000"),
    )
    dated = base.filter(F.col("survey_date").isNotNull())
    groups = dated.groupBy("property_id", "survey_date", (F.col("_src") == "legacy").alias("_legacy")).agg(F.count(F.lit(1)).alias("_n"))
    dup = groups.agg(
        F.coalesce(F.sum(F.when(~F.col("_legacy"), F.col("_n") - 1)), F.lit(0)).alias("_other"),
        F.coalesce(F.sum(F.when(F.col("_legacy"), F.col("_n") - 1)), F.lit(0)).alias("_legacy_extra"),
    )
    conflicts = (
        dated.groupBy("property_id", "survey_date")
        .agg(F.count_distinct("_src").alias("_k"))
        .agg(F.count_if(F.col("_k") > 1).alias("same_day_source_conflict"))
    )
    dup_n = F.col("_other") + F.when(F.col("_legacy_extra") > LEGACY_DUPLICATES_TOLERATED, F.col("_legacy_extra")).otherwise(F.lit(0))
    checks = [
        ("no_live_yesterday", totals.select(F.when(F.col("_live_y") == 0, 1).otherwise(0).cast("bigint").alias("n"))),
        ("missing_date", totals.select(F.col("missing_date").cast("bigint").alias("n"))),
        ("same_day_duplicates", dup.select(dup_n.cast("bigint").alias("n"))),
        ("same_day_source_conflict", conflicts.select(F.col("same_day_source_conflict").cast("bigint").alias("n"))),
        ("rent_over_15000", totals.select(F.col("rent_over_15000").cast("bigint").alias("n"))),
    ]
    out = None
    for name, frame in checks:
        part = frame.select(F.lit(name).alias("check"), "n")
        out = part if out is None else out.unionByName(part)
    return out


# Apartment attributes that history or a vendor delivery can supply.
OVERLAY_COLUMNS = ("name", "year_built", "month_built", "year_renovated", "metro", "submarket")


def apartment_history_attributes(apt_history: DataFrame) -> DataFrame:
    """Newest history attributes per apartment id (-1 as null), under survey names."""
    h = apt_history.select(
        F.trim("id").alias("_hid"),
        "survdate",
        F.trim("propname").alias("name"),
        *[F.when(F.col(c) != -1, F.col(c)).cast("int").alias(n) for c, n in (("year", "year_built"), ("month", "month_built"), ("renov", "year_renovated"))],
        F.trim("metcode").alias("metro"),
        F.when(F.col("subid") != -1, F.col("subid")).cast("bigint").alias("submarket"),
    )
    return first_per_key(h, ["_hid"], [("survdate", "desc")], list(OVERLAY_COLUMNS))


def overlay_structurals(df: DataFrame, apt_history: DataFrame, vendor_ids: DataFrame) -> DataFrame:
    """Replace attributes of invalid-vendor and multi-linked properties.

    A property listed in ``vendor_ids`` as not valid takes history's
    attributes (by its direct id). A property whose direct id is shared with
    other properties takes the newest vendor delivery's attributes for that
    direct id when one exists, else history's. ``overlay`` records the source
    used ('history', 'vendor') or null when nothing changed.
    """
    hist = apartment_history_attributes(apt_history)
    invalid = vendor_ids.filter(~F.col("valid")).select(F.col("id").alias("property_id"), F.lit(True).alias("_invalid")).distinct()
    shared = (
        df.filter(F.col("direct_id").isNotNull() & F.col("property_id").isNotNull())
        .groupBy("direct_id")
        .agg(F.count_distinct("property_id").alias("_n"))
        .filter(F.col("_n") > 1)
        .select("direct_id", F.lit(True).alias("_multi"))
    )
    vendor = first_per_key(
        df.filter((source_kind() == "vendor") & F.col("direct_id").isNotNull()),
        ["direct_id"],
        [("survey_date", "desc"), ("completed_at", "desc")],
        list(OVERLAY_COLUMNS),
    ).select("direct_id", *[F.col(c).alias(f"_v_{c}") for c in OVERLAY_COLUMNS], F.lit(True).alias("_has_vendor"))
    j = (
        df.join(invalid, "property_id", "left")
        .join(shared, "direct_id", "left")
        .join(vendor, "direct_id", "left")
        .join(hist.select(F.col("_hid").alias("direct_id"), *[F.col(c).alias(f"_h_{c}") for c in OVERLAY_COLUMNS], F.lit(True).alias("_has_hist")), "direct_id", "left")
    )
    use_hist = (F.coalesce(F.col("_invalid"), F.lit(False)) | (F.coalesce(F.col("_multi"), F.lit(False)) & F.col("_has_vendor").isNull())) & F.col("_has_hist").isNotNull()
    use_vendor = ~use_hist & F.coalesce(F.col("_multi"), F.lit(False)) & F.col("_has_vendor").isNotNull()
    out = j.withColumns(
        {
            **{c: F.when(use_hist, F.col(f"_h_{c}")).when(use_vendor, F.col(f"_v_{c}")).otherwise(F.col(c)) for c in OVERLAY_COLUMNS},
            "overlay": F.when(use_hist, F.lit("history")).when(use_vendor, F.lit("vendor")),
        }
    )
    return out.select(*df.columns, "overlay")


def append_to_history(history: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """History with new rows: they replace stored rows of the same keys, so appending them again changes nothing.

    Numbers stored as -1 are missing and become null, like in the new rows.
    """
    numbers = {c: F.when(F.col(c) != -1, F.col(c)) for c, kind in history.dtypes if kind in ("double", "bigint", "int")}
    stored = history.withColumns(numbers).select(*rows.columns) if numbers else history.select(*rows.columns)
    return stored.join(rows.select(*keys).distinct(), list(keys), "left_anti").unionByName(rows)


def check_unit_types(mix: DataFrame, history: DataFrame, vendor_ids: DataFrame) -> DataFrame:
    """Unit types of apartments whose vendor data is not accepted, against unit history.

    A property is refused if a vendor delivered rows for it and it is not on the valid
    vendor list. One row per ``property_id``, ``direct_id`` and ``spacetype`` of its legacy
    and live rows, if history knows the direct id: ``known`` tells whether history has the
    type, ``units`` and ``sqftavg`` are those of its newest row there, and
    ``property_kept`` tells whether any type of the property is known.
    """
    rows = normalize_apartment_ids(mix).withColumns({"source": source_kind(), "spacetype": lower_trim("spacetype")})
    valid = vendor_ids.filter("valid").select(F.col("id").alias("property_id"))
    refused = rows.filter(F.col("source") == "vendor").select("property_id").distinct().join(valid, "property_id", "left_anti")
    missing = lambda c: F.when(F.col(c) != -1, F.col(c)).alias(c)
    known = history.select(F.trim("propertyid").alias("direct_id"), lower_trim("spacetype").alias("spacetype"), "surveydate", missing("units"), missing("sqftavg"))
    newest = known.groupBy("direct_id", "spacetype").agg(F.max(F.struct("surveydate", "units", "sqftavg")).alias("newest"))
    own = rows.filter(F.col("source").isin("legacy", SOURCE_LIVE) & F.col("direct_id").startswith("A")).select("property_id", "direct_id", "spacetype").distinct()
    own = own.join(refused, "property_id", "left_semi").join(known.select("direct_id").distinct(), "direct_id", "left_semi")
    types = own.join(newest, ["direct_id", "spacetype"], "left").select("property_id", "direct_id", "spacetype", F.col("newest").isNotNull().alias("known"), "newest.units", "newest.sqftavg")
    kept = types.groupBy("property_id", "direct_id").agg(F.bool_or("known").alias("property_kept"))
    return types.join(kept, ["property_id", "direct_id"])


def keep_known_unit_types(rows: DataFrame, types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unit rows without the types that history does not know; known ones take history's units and area.

    ``types`` are the rows of :func:`check_unit_types`. Returns the rows, and (``property_id``,
    ``reason``) of properties that lost types: 'no_known_unit_type' if none is left.
    """
    checked = types.select("property_id", "direct_id", F.col("spacetype").alias("_type"), "known", F.col("units").alias("_units"), F.col("sqftavg").alias("_area"))
    mine = rows.withColumn("_type", F.when(source_kind().isin("legacy", SOURCE_LIVE), lower_trim("spacetype")))
    j = mine.join(checked, ["property_id", "direct_id", "_type"], "left").filter(F.coalesce("known", F.lit(True)))
    kinds = dict(rows.dtypes)
    kept = j.withColumns({"units": F.coalesce("_units", "units").cast(kinds["units"]), "sqftavg": F.coalesce("_area", "sqftavg").cast(kinds["sqftavg"])}).select(*rows.columns)
    log = types.filter("not known").select("property_id", F.when(F.col("property_kept"), "unknown_unit_type").otherwise("no_known_unit_type").alias("reason")).distinct()
    return kept, log
