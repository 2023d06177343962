"""Queries of the roll-up stage: the month's feed keyed by entity, screened and
rolled up to one row per entity.

``entity_feed`` builds the shared input once: the month's spaces with their
entity key, sector letter, peer group (metro and subtype), anchor classes and
normalised rents, expenses and terms. It is materialised, because every
roll-up reads it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.text import blank_to_null
from rentscope.operators import cleaning as C
from rentscope.operators import history as H
from rentscope.operators import linkage as L
from rentscope.operators import rollup as R
from rentscope.operators import sizing as Z
from rentscope.plans.feed_linkage import LinkedProperties, _month_rows, entity_attributes, link_properties, retail_split
from rentscope.settings import DEFAULT_PERIOD, Period
from rentscope.sources.tables import materialize, read_table

# Metrics whose last observation spares a value near it from the bounds.
OBSERVED = ("avrent", "n_avrent", "a_avrent", "op_exp", "re_tax")
# Further metrics whose last observation the drift check needs.
DRIFTING = ("avail", "lse_term", "g_n")
# Bounds per sector: retail rents are bounded per anchor class.
RETAIL_RANGE_METRICS = {
    **{k: v for k, v in H.RANGE_METRICS.items() if k != "avrent"},
    "n_avrent": ("1p99p", False),
    "a_avrent": ("1p99p", False),
}
# History column that holds a sector's building size.
HISTORY_SIZE = {"O": "size", "I": "ind_size", "R": "tot_size"}


@dataclass
class EntityFeed:
    linked: LinkedProperties
    spaces: DataFrame
    screened: DataFrame
    findings: DataFrame
    ranges: DataFrame
    period: Period
    #: Last observations of each history id; only with screening.
    latest: DataFrame | None = None


def sector_ranges(history: DataFrame, approx: bool = False) -> DataFrame:
    """Learned bounds of all three sectors: (letter, metcode, type2, metric, lo, hi, n).

    Rows with a null metro hold the fallback group's bounds, used for peer
    groups without history values."""
    out = None
    for letter in ("O", "I", "R"):
        rows = H.sentinel_to_null(H.sector_rows(history, letter))
        rows = rows.withColumns({"type2": blank_to_null("type2", ("", "--")), "size": F.col(HISTORY_SIZE[letter])})
        metrics = RETAIL_RANGE_METRICS if letter == "R" else H.RANGE_METRICS
        r = H.learn_ranges(rows, letter, metrics=metrics, approx=approx, with_fallback=True).withColumn("letter", F.lit(letter))
        out = r if out is None else out.unionByName(r)
    return out


def normalize_spaces(rows: DataFrame, period: Period) -> DataFrame:
    """Survey window, text codes, availability, rents, expenses and terms of each space."""
    df = C.strip_stale_terms(C.apply_survey_window(rows, period), period)
    df = C.standardize_listing_text(df)
    df = C.effective_availability(df, period)
    df = C.normalize_asking_rates(df)
    df = C.normalize_expenses(df, period)
    df = C.normalize_cam(df)
    df = C.extract_commission(df)
    return C.extract_lease_term(df)


def entity_feed(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD, screen: bool = True) -> EntityFeed:
    p = Period.parse(period)
    history = read_table(spark, root, "survey_history")
    rows = materialize(_month_rows(spark, root, p))
    lp = link_properties(rows, history)
    geo = L.resolve_geography(lp.props, lp.links, lp.newest).select("property_id", F.col("metro").alias("metcode"), F.col("submarket").alias("subid"))
    subtypes = L.assign_subtype(entity_attributes(lp), history)
    anchors = C.classify_anchor(lp.props).select(
        "property_id",
        F.col("anchor").alias("property_anchor"),
        F.coalesce((F.col("park_anchor_size") > 0) & (F.col("park_nonanchor_size") > 0), F.lit(False)).alias("_split"),
    )
    # What is known of each property meets the wide feed in a single join.
    properties = materialize(
        lp.keys.select("property_id", "realid", "entity_id", "linked")
        .join(lp.props.select("property_id", "letter"), "property_id")
        .join(geo, "property_id", "left")
        .join(subtypes, ["letter", "entity_id"], "left")
        .join(anchors, "property_id", "left")
    )
    keyed = rows.join(properties, "property_id")
    spaces = normalize_spaces(keyed, p)
    own = F.coalesce(F.coalesce(F.col("leased_size"), F.col("available_size")) >= Z.ANCHOR_SPACE_SIZE, F.lit(False))
    spaces = spaces.withColumn(
        "space_anchor",
        F.when(F.col("letter") != "R", F.lit(False)).when(F.coalesce("_split", F.lit(False)), own).otherwise(F.coalesce("property_anchor", F.lit(False))),
    ).drop("_split")
    spaces, placeholder = R.null_placeholder_sizes(spaces)
    spaces, latest = materialize(spaces), None
    # Learned only when screening runs; otherwise left lazy for callers that ask.
    ranges = materialize(sector_ranges(history)) if screen else sector_ranges(history)
    if screen:
        latest = materialize(H.latest_observation(H.sentinel_to_null(history), (*OBSERVED, *DRIFTING), text_metrics=("g_n",)))
        screened, outliers = R.screen_outliers(spaces, ranges, latest.filter(F.col("metric").isin(*OBSERVED)).select("realid", "metric", "value_num"))
        screened = materialize(screened)
    else:
        screened, outliers = spaces, spaces.limit(0).select("space_id")
    findings = placeholder.select("space_id", "metric", "value", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), "action")
    if screen:
        findings = findings.unionByName(outliers)
    return EntityFeed(lp, spaces, screened, findings, ranges, p, latest)


def rollup_availability(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Direct and sublet availability per entity; retail split by anchor class."""
    ef = entity_feed(spark, root, period, screen=False)
    return R.rollup_availability(ef.spaces).select("entity_id", "direct", "sublet", "anchor_avail", "nonanchor_avail")


def screen_outliers(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Space values nulled for lying outside their learned bounds."""
    ef = entity_feed(spark, root, period)
    return ef.findings.filter(F.col("metric") != "available").select("space_id", "metric", "value", "lo", "hi", "action")


def rollup_lease_metrics(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Mean asking rent and lease terms per entity."""
    ef = entity_feed(spark, root, period)
    return R.rollup_lease_metrics(ef.screened).select(
        "entity_id", "ask_rent", "contract_rent", "commission", "free_months", "allowance", "term_years"
    )


def rollup_expenses(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Mean expense, tax and retail common-area charge per entity."""
    ef = entity_feed(spark, root, period)
    return R.rollup_expenses(ef.screened).select("entity_id", "expense", "tax", "cam")


def retail_entity_parts(ef: EntityFeed) -> DataFrame:
    """Retail entities with summed class sizes and class availability."""
    split = retail_split(ef.linked).join(ef.linked.keys.select("property_id", "entity_id"), "property_id")
    sizes = split.groupBy("entity_id").agg(F.sum("n_size").alias("n_size"), F.sum("a_size").alias("a_size")).withColumn("letter", F.lit("R"))
    avail = R.rollup_availability(ef.spaces).filter(F.col("letter") == "R")
    return avail.join(sizes, ["letter", "entity_id"], "left").select(
        "letter", "entity_id", "n_size", "a_size", F.col("nonanchor_avail").alias("n_avail"), F.col("anchor_avail").alias("a_avail")
    )


def rebalance_retail_availability(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Retail class availability clamped to class size, excess moved across classes."""
    ef = entity_feed(spark, root, period, screen=False)
    return R.rebalance_retail_availability(retail_entity_parts(ef)).select("entity_id", "n_avail", "a_avail")


def vote_rent_basis(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Net or gross rent basis per entity."""
    ef = entity_feed(spark, root, period)
    rents = R.rollup_lease_metrics(ef.screened)
    return R.vote_rent_basis(ef.screened, rents).select("entity_id", "basis")


def collapse_to_entity(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """One row per entity with its main property and the properties merged into it."""
    ef = entity_feed(spark, root, period, screen=False)
    avail = R.rollup_availability(ef.spaces)
    return R.collapse_to_entity(ef.spaces, avail).select("entity_id", "property_id", "merged", "n_properties", "single_to_multi")


def check_outdated_listings(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Listings older than a newer history survey that shows much less space."""
    ef = entity_feed(spark, root, period, screen=False)
    history = read_table(spark, root, "survey_history")
    avail = R.rollup_availability(ef.spaces)
    return R.check_outdated_listings(ef.spaces, R.history_totals(history), avail)
