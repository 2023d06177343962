"""The monthly apartment and unit-mix jobs.

Both jobs share one set of operators: the survey job works per property and
survey, the unit-mix job per property, space type and survey. Each step
records the properties it removes, so every input property ends in the output
or in the reject log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.dates import quarter_of
from rentscope.operators import apartments as A
from rentscope.settings import APARTMENT_CUTOVER, DEFAULT_PERIOD, Period
from rentscope.sources.tables import materialize, read_table

UNIT_COLUMNS = [f"units{i}" for i in A.BEDROOM_CLASSES]
HISTORY_COLUMNS = (
    ["id", "survdate", "metcode", "subid", "propname", "year", "month", "renov", "source"]
    + [f"{p}{i}" for i in A.BEDROOM_CLASSES for p in ("units", "ren", "vac")]
)
UNIT_HISTORY_COLUMNS = [
    "propertyid", "surveydate", "surveyquarter", "spacetype", "bedrooms", "bathrooms",
    "units", "sqftavg", "averagerent", "vacant", "selectcode", "proptype",
]


@dataclass
class ApartmentRun:
    rows: DataFrame
    rejects: DataFrame


def _rejects(df: DataFrame, step: str) -> DataFrame:
    return df.filter(F.col("reason").isNotNull()).select("property_id", F.lit(step).alias("step"), "reason").distinct()


def apartment_filters(rows: DataFrame, apt_history: DataFrame, vendor_ids: DataFrame, period: Period, units: bool = False) -> tuple[DataFrame, DataFrame]:
    """Source, vendor, same-day, link, market-rate, net-new and multi-link
    filters in order; returns the surviving rows and the reject log.

    The unit-mix grain (``units``) dedupes per space type and drops vendor as
    well as live rows of multi-linked properties.
    """
    rows = A.normalize_apartment_ids(rows)
    by_source, log1 = A.filter_survey_sources(rows, APARTMENT_CUTOVER)
    by_source = materialize(by_source)
    by_vendor, log2 = A.filter_vendor_surveys(by_source, vendor_ids)
    by_vendor = materialize(by_vendor)
    keys = ("property_id", "spacetype", "survey_date") if units else ("property_id", "survey_date")
    legacy = by_vendor.filter(A.is_legacy())
    deduped = legacy.unionByName(A.dedupe_same_day(by_vendor.filter(~A.is_legacy()), keys).select(*legacy.columns))
    linked = materialize(A.filter_linked_or_new(deduped, apt_history, period))
    market = materialize(A.filter_market_rate(linked.filter(F.col("reason").isNull()).drop("reason"), apt_history, 10**9 if units else 40))
    kept = market.filter(F.col("reason").isNull()).drop("reason")
    new_rejects = A.screen_new_apartments(kept, apt_history, ["units"] if units else ["total_units", *UNIT_COLUMNS], by_unit_type=units)
    kept = kept.join(new_rejects.select("property_id"), "property_id", "left_anti")
    drop_sources = (A.SOURCE_LIVE, "vendor") if units else (A.SOURCE_LIVE,)
    unified = materialize(A.unify_multi_links(kept, drop_sources))
    log = (
        log1.withColumn("step", F.lit("sources")).select("property_id", "step", "reason")
        .unionByName(log2.withColumn("step", F.lit("vendor")).select("property_id", "step", "reason"))
        .unionByName(_rejects(linked, "linked_or_new"))
        .unionByName(_rejects(market, "market_rate"))
        .unionByName(new_rejects.select("property_id", F.lit("net_new").alias("step"), "reason"))
    )
    return unified, log


def run_apartments(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> ApartmentRun:
    """Survey feed to apartment history rows of the period, with the reject log."""
    p = Period.parse(period)
    hist = read_table(spark, root, "apt_history")
    rows, log = apartment_filters(read_table(spark, root, "apt_surveys"), hist, read_table(spark, root, "vendor_ids"), p)
    rows = A.overlay_structurals(rows, hist, read_table(spark, root, "vendor_ids"))
    geo = materialize(A.validate_geography(rows, read_table(spark, root, "geo")))
    geo_rejects = geo.filter(~F.col("keep")).select("property_id", F.lit("geography").alias("step"), F.lit("unknown_geography").alias("reason")).distinct()
    rows = geo.filter("keep").drop("keep")
    rows = A.reconcile_year_built(rows, hist, p).drop("diff")
    rows = materialize(A.fill_within_group(rows, "property_id", ["survey_date", "completed_at"], ["year_built", "month_built", "floors", "status"]))
    stamped = A.stamp_new_construction(rows.filter(F.col("direct_id").isNull()), p).drop("added")
    rows = rows.filter(F.col("direct_id").isNotNull()).unionByName(stamped)
    rows = materialize(rows)
    out = rows.select(
        F.coalesce(F.col("direct_id"), F.when(F.col("property_id").rlike("^[0-9]+$"), F.concat(F.lit("a"), F.col("property_id"))).otherwise(F.col("property_id"))).alias("id"),
        F.col("survey_date").alias("survdate"),
        F.trim("metro").alias("metcode"),
        F.col("submarket").cast("double").alias("subid"),
        F.trim("name").alias("propname"),
        F.col("year_built").cast("double").alias("year"),
        F.col("month_built").cast("double").alias("month"),
        F.col("year_renovated").cast("double").alias("renov"),
        "source",
        *[F.col(f"{p_}{i}").cast("double").alias(f"{p_}{i}") for i in A.BEDROOM_CLASSES for p_ in ("units", "ren", "vac")],
    )
    return ApartmentRun(out, log.unionByName(geo_rejects))


def _stored(history: DataFrame, run: ApartmentRun, output: str | None, name: str) -> DataFrame:
    if output is None:
        return history
    run.rejects.write.mode("overwrite").parquet(f"{output}/{name}/rejects")
    history.write.mode("overwrite").parquet(f"{output}/{name}/history")
    return history.sparkSession.read.parquet(f"{output}/{name}/history")


def apartment_monthly_update(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD, output: str | None = None) -> DataFrame:
    """Apartment history with the period's surveys.

    With ``output`` the history and the reject log are also stored there, one
    folder per period; running a period again replaces both.
    """
    run = run_apartments(spark, root, period)
    full = A.append_to_history(read_table(spark, root, "apt_history"), run.rows.select(*HISTORY_COLUMNS), ["id", "survdate"])
    return _stored(full, run, output, f"apartments/{Period.parse(period)}")


def overlay_structurals(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows whose attributes were replaced from history or a vendor delivery."""
    rows = A.normalize_apartment_ids(read_table(spark, root, "apt_surveys"))
    out = A.overlay_structurals(rows, read_table(spark, root, "apt_history"), read_table(spark, root, "vendor_ids"))
    return out.filter(F.col("overlay").isNotNull()).select("property_id", "direct_id", "survey_date", "name", "year_built", "month_built", "overlay")


def run_unit_mix(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> ApartmentRun:
    """Unit-mix rows of the period in unit-history layout, with the reject log."""
    p = Period.parse(period)
    hist = read_table(spark, root, "apt_history")
    units = A.derive_bathrooms(read_table(spark, root, "unit_mix"))
    # Unit rows carry no building attributes of their own; take them from the survey feed.
    attrs = A.normalize_apartment_ids(read_table(spark, root, "apt_surveys")).groupBy("property_id").agg(
        F.max("year_built").alias("year_built"),
        F.max("month_built").alias("month_built"),
        F.max("market_rate_units").alias("market_rate_units"),
        F.max("total_units").alias("total_units"),
    )
    vendor_ids = read_table(spark, root, "vendor_ids")
    types = A.check_unit_types(units, read_table(spark, root, "unit_history"), vendor_ids)
    units, unknown = A.keep_known_unit_types(A.normalize_apartment_ids(units), types)
    rows, log = apartment_filters(units.join(attrs, "property_id", "left"), hist, vendor_ids, p, units=True)
    log = log.unionByName(unknown.select("property_id", F.lit("unit_types").alias("step"), "reason"))
    hist_geo = A.apartment_history_attributes(hist).select(F.col("_hid").alias("direct_id"), F.col("metro").alias("_hm"), F.col("submarket").alias("_hs"))
    rows = rows.join(hist_geo, "direct_id", "left").withColumns(
        {"metro": F.coalesce(F.col("metro"), F.col("_hm")), "submarket": F.coalesce(F.col("submarket"), F.col("_hs"))}
    ).drop("_hm", "_hs")
    geo = materialize(A.validate_geography(rows, read_table(spark, root, "geo")))
    geo_rejects = geo.filter(~F.col("keep")).select("property_id", F.lit("geography").alias("step"), F.lit("unknown_geography").alias("reason")).distinct()
    legacy = geo.filter(F.col("keep") & A.is_legacy()).drop("keep")
    merged = A.merge_duplicate_units(geo.filter(F.col("keep")).drop("keep")).select(*legacy.columns)
    rows = materialize(legacy.unionByName(merged))
    out = rows.select(
        F.coalesce(F.col("direct_id"), F.col("property_id")).alias("propertyid"),
        F.col("survey_date").alias("surveydate"),
        F.concat(F.year("survey_date").cast("string"), F.lit("Q"), quarter_of("survey_date").cast("string")).alias("surveyquarter"),
        "spacetype",
        F.col("bedrooms").cast("double").alias("bedrooms"),
        F.col("bathrooms").cast("double").alias("bathrooms"),
        F.col("units").cast("double").alias("units"),
        "sqftavg",
        F.col("avg_rent").alias("averagerent"),
        "vacant",
        F.col("select_code").alias("selectcode"),
        F.col("property_type").alias("proptype"),
    )
    return ApartmentRun(out, log.unionByName(geo_rejects))


def unit_mix_monthly_update(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD, output: str | None = None) -> DataFrame:
    """Unit-mix history with the period's unit rows; ``output`` as for the surveys."""
    run = run_unit_mix(spark, root, period)
    full = A.append_to_history(read_table(spark, root, "unit_history"), run.rows.select(*UNIT_HISTORY_COLUMNS), ["propertyid", "spacetype", "surveydate"])
    return _stored(full, run, output, f"unit_mix/{Period.parse(period)}")


def survey_unit_reconciliation(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Ids in the survey output but not the unit-mix output ('survey_only'), and
    the reverse ('units_only'), with the reject reason of the side that lost them.

    Unit-only ids count only with a rent or vacancy."""
    surveys = run_apartments(spark, root, period)
    units = run_unit_mix(spark, root, period)
    s_ids = surveys.rows.select(F.col("id")).distinct()
    u_rows = units.rows.filter(F.col("averagerent").isNotNull() | F.col("vacant").isNotNull())
    u_ids = u_rows.select(F.col("propertyid").alias("id")).distinct()
    survey_only = s_ids.join(u_ids, "id", "left_anti").withColumn("side", F.lit("survey_only"))
    units_only = u_ids.join(s_ids, "id", "left_anti").withColumn("side", F.lit("units_only"))
    reasons = (
        surveys.rejects.select(F.col("property_id").alias("id"), F.lit("units_only").alias("side"), "reason")
        .unionByName(units.rejects.select(F.col("property_id").alias("id"), F.lit("survey_only").alias("side"), "reason"))
        .groupBy("id", "side")
        .agg(F.min("reason").alias("reason"))
    )
    return survey_only.unionByName(units_only).join(reasons, ["id", "side"], "left").select("id", "side", "reason")
