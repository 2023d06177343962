"""Roll-up from listed spaces to one row per entity, with outlier screening.

The grouping key is ``(letter, entity_id)``: history ids repeat their digits
across sectors, so the sector letter is part of every entity key. Every
roll-up is a single ``groupBy`` with conditional aggregates, which Spark
combines on the map side; a property holding a large share of all listings
costs one partial row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.dates import round2
from rentscope.functions.text import col_, lower_trim
from rentscope.operators.common import first_per_key

ENTITY = ["letter", "entity_id"]
# Spaces in (0, 1] sq ft are placeholders, not availability.
PLACEHOLDER_SIZE = 1.0
# Asking rent, expense and tax this close to the last observation are kept despite the bounds.
CLOSE_TO_LAST = 0.02
# Availability above class size by at most this much is clamped to the class size.
CLAMP_SLACK = 1000.0

# Feed value -> history metric used for its bounds and last observation.
SCREENED_METRICS = {
    "ask_rent": "avrent",
    "expense": "op_exp",
    "tax": "re_tax",
    "commission": "comm1",
    "free_months": "free_re",
}
# Retail asking rents are bounded by class.
RETAIL_RENT_METRIC = {True: "a_avrent", False: "n_avrent"}


def _true(c: "str | Column") -> Column:
    return F.coalesce(col_(c), F.lit(False))


def is_direct() -> Column:
    return ~_true("is_sublease")


def null_placeholder_sizes(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Null available sizes in (0, 1] and log them as findings."""
    bad = (F.col("available") > 0) & (F.col("available") <= PLACEHOLDER_SIZE)
    findings = feed.filter(bad).select(
        "space_id",
        "entity_id",
        F.lit("available").alias("metric"),
        F.col("available").alias("value"),
        F.lit("null_value").alias("action"),
    )
    return feed.withColumn("available", F.when(bad, F.lit(None).cast("double")).otherwise(F.col("available"))), findings


def rollup_availability(feed: DataFrame) -> DataFrame:
    """Direct and sublet availability per entity; retail also by anchor class.

    ``feed`` has ``available`` (after placeholder sizes are nulled),
    ``is_sublease``, ``letter`` and, for retail, ``space_anchor``. A side with
    no values is 0 when the other side has one, and always 0 for retail.
    """
    direct = is_direct()
    anchor = _true("space_anchor")
    agg = feed.groupBy(*ENTITY).agg(
        F.sum(F.when(direct, F.col("available"))).alias("direct"),
        F.sum(F.when(~direct, F.col("available"))).alias("sublet"),
        F.sum(F.when(direct & anchor, F.col("available"))).alias("anchor_avail"),
        F.sum(F.when(direct & ~anchor, F.col("available"))).alias("nonanchor_avail"),
    )
    retail = F.col("letter") == "R"

    def filled(c: str, other: str) -> Column:
        return F.when(F.col(c).isNull() & (retail | F.col(other).isNotNull()), F.lit(0.0)).otherwise(F.col(c))

    return agg.select(
        *ENTITY,
        filled("direct", "sublet").alias("direct"),
        filled("sublet", "direct").alias("sublet"),
        F.when(retail, F.coalesce("anchor_avail", F.lit(0.0))).alias("anchor_avail"),
        F.when(retail, F.coalesce("nonanchor_avail", F.lit(0.0))).alias("nonanchor_avail"),
    )


def with_bounds(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Attach ``lo`` and ``hi`` to (letter, metcode, _peer_type, metric) rows:
    the peer group's own bounds, else its fallback group's (ranges rows with a
    null metro)."""
    def side(local: bool, tag: str) -> DataFrame:
        r = ranges.filter(F.col("metcode").isNotNull() if local else F.col("metcode").isNull())
        return r.select(
            F.col("letter").alias(f"_{tag}_letter"),
            F.col("metcode").alias(f"_{tag}_metcode"),
            F.col("type2").alias(f"_{tag}_type"),
            F.col("metric").alias(f"_{tag}_metric"),
            F.col("lo").alias(f"_{tag}_lo"),
            F.col("hi").alias(f"_{tag}_hi"),
        )

    loc, fb = side(True, "l"), side(False, "f")
    on_local = (
        (values["letter"] == loc["_l_letter"])
        & (values["metcode"] == loc["_l_metcode"])
        & (values["metric"] == loc["_l_metric"])
        & values["_peer_type"].eqNullSafe(loc["_l_type"])
    )
    j = values.join(loc, on_local, "left")
    on_fb = (j["letter"] == fb["_f_letter"]) & (j["metric"] == fb["_f_metric"]) & j["_peer_type"].eqNullSafe(fb["_f_type"])
    j = j.join(fb, on_fb, "left")
    has_local = F.col("_l_metric").isNotNull()
    return j.withColumns(
        {"lo": F.when(has_local, F.col("_l_lo")).otherwise(F.col("_f_lo")), "hi": F.when(has_local, F.col("_l_hi")).otherwise(F.col("_f_hi"))}
    ).drop(*[f"_{t}_{c}" for t in ("l", "f") for c in ("letter", "metcode", "type", "metric", "lo", "hi")])


def screen_outliers(feed: DataFrame, ranges: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Null space values strictly outside their bounds, with one finding each.

    ``feed`` carries per space ``letter``, ``entity_id``, ``realid``,
    ``metcode`` and ``subtype`` (the peer group), ``space_anchor`` and the
    screened values. ``ranges``: (letter, metcode, type2, metric, lo, hi),
    rows with a null metro being the fallback bounds;
    ``latest``: (realid, metric, value_num). Asking rent (not for retail
    anchors), expense and tax within 2% of the entity's last observation are
    kept. Missing bounds keep the value.
    """
    items = []
    for value, metric in SCREENED_METRICS.items():
        m = F.lit(metric)
        if value == "ask_rent":
            m = F.when(F.col("letter") == "R", F.when(_true("space_anchor"), F.lit(RETAIL_RENT_METRIC[True])).otherwise(F.lit(RETAIL_RENT_METRIC[False]))).otherwise(m)
        items.append(
            F.when(
                F.col(value).isNotNull(),
                F.struct(F.lit(value).alias("value_col"), m.alias("metric"), F.col(value).cast("double").alias("value")),
            )
        )
    long = feed.select(
        "space_id", *ENTITY, "realid", "metcode", "subtype", F.col("space_anchor"),
        F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v"),
    ).select("space_id", *ENTITY, "realid", "metcode", "subtype", "space_anchor", "v.value_col", "v.metric", "v.value")
    lv = long.withColumn("_peer_type", F.when(F.col("letter").isin("I", "R"), F.col("subtype")))
    j = with_bounds(lv, ranges)
    last = latest.select("realid", "metric", F.col("value_num").alias("_last"))
    j = j.join(last, ["realid", "metric"], "left")
    outside = F.coalesce((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")), F.lit(False))
    sparable = F.col("value_col").isin("expense", "tax") | (
        (F.col("value_col") == "ask_rent") & ~((F.col("letter") == "R") & _true("space_anchor"))
    )
    close = F.coalesce(F.abs(F.col("value") - F.col("_last")) <= CLOSE_TO_LAST * F.abs(F.col("_last")), F.lit(False))
    flagged = j.filter(outside & ~(sparable & close))
    findings = flagged.select(
        "space_id",
        F.col("value_col").alias("metric"),
        "value",
        "lo",
        "hi",
        F.lit("null_value").alias("action"),
    ).dropDuplicates(["space_id", "metric"])
    to_null = findings.groupBy("space_id").agg(F.collect_set("metric").alias("_nulled"))
    screened = feed.join(to_null, "space_id", "left").withColumns(
        {v: F.when(F.coalesce(F.array_contains("_nulled", v), F.lit(False)), F.lit(None).cast("double")).otherwise(F.col(v)) for v in SCREENED_METRICS}
    ).drop("_nulled")
    return screened, findings


def rollup_lease_metrics(feed: DataFrame) -> DataFrame:
    """Unweighted means of lease terms per entity.

    Rows owner-occupied at both property and space level are left out. Asking
    rent also leaves out subleases and rows with a contract rent. Rent, free
    months and allowance are rounded to 2 places (ties to even). Retail
    also gives the rent per anchor class; a class without spaces takes the
    other class's rent.
    """
    owner = _true("property_owner_occupied") & _true("space_owner_occupied")
    f = feed.filter(~owner)
    rent_ok = is_direct() & F.col("contract_rent").isNull()
    anchor = _true("space_anchor")
    agg = f.groupBy(*ENTITY).agg(
        F.avg(F.when(rent_ok, F.col("ask_rent"))).alias("ask_rent"),
        F.avg("contract_rent").alias("contract_rent"),
        F.avg("commission").alias("commission"),
        F.avg("free_months").alias("free_months"),
        F.avg("allowance").alias("allowance"),
        F.avg("term_years").alias("term_years"),
        F.avg(F.when(rent_ok & anchor, F.col("ask_rent"))).alias("_a_rent"),
        F.avg(F.when(rent_ok & ~anchor, F.col("ask_rent"))).alias("_n_rent"),
        F.count_if(anchor).alias("_a_spaces"),
        F.count_if(~anchor).alias("_n_spaces"),
    )
    a_rent = F.when(F.col("_a_spaces") == 0, F.col("_n_rent")).otherwise(F.col("_a_rent"))
    n_rent = F.when(F.col("_n_spaces") == 0, F.col("_a_rent")).otherwise(F.col("_n_rent"))
    retail = F.col("letter") == "R"
    return agg.select(
        *ENTITY,
        round2("ask_rent").alias("ask_rent"),
        "contract_rent",
        "commission",
        round2("free_months").alias("free_months"),
        round2("allowance").alias("allowance"),
        "term_years",
        F.when(retail, round2(a_rent)).alias("a_avrent"),
        F.when(retail, round2(n_rent)).alias("n_avrent"),
    )


def rollup_expenses(feed: DataFrame) -> DataFrame:
    """Mean expense, tax and (retail) common-area charge per entity, rounded to 2.

    Retail uses only spaces of non-anchor properties (``property_anchor``).
    """
    retail = F.col("letter") == "R"
    use = ~(retail & _true("property_anchor"))
    agg = feed.groupBy(*ENTITY).agg(
        F.avg(F.when(use, F.col("expense"))).alias("expense"),
        F.avg(F.when(use, F.col("tax"))).alias("tax"),
        F.avg(F.when(use & retail, F.col("cam_rate"))).alias("cam"),
    )
    return agg.select(*ENTITY, round2("expense").alias("expense"), round2("tax").alias("tax"), round2("cam").alias("cam"))


def rebalance_retail_availability(df: DataFrame) -> DataFrame:
    """Clamp class availability to class size; move a larger excess across.

    For each class an excess of availability over its size up to 1,000 is
    clamped to the size. A larger excess, where both sizes are positive, moves
    into the other class up to that class's unused space, and any rest is
    dropped. Without both sizes a larger excess is left for the cross-field
    checks. Nulls stay null.
    """
    n_sz, a_sz, n_av, a_av = (F.col(c) for c in ("n_size", "a_size", "n_avail", "a_avail"))
    both = F.coalesce((n_sz > 0) & (a_sz > 0), F.lit(False))
    n_ex = n_av - n_sz
    a_ex = a_av - a_sz
    n_room = F.greatest(a_sz - a_av, F.lit(0.0))
    a_room = F.greatest(n_sz - n_av, F.lit(0.0))
    n_small = F.coalesce((n_ex > 0) & (n_ex <= CLAMP_SLACK), F.lit(False))
    a_small = F.coalesce((a_ex > 0) & (a_ex <= CLAMP_SLACK), F.lit(False))
    n_big = F.coalesce(n_ex > CLAMP_SLACK, F.lit(False)) & both
    a_big = F.coalesce(a_ex > CLAMP_SLACK, F.lit(False)) & both
    n_in = F.when(a_big, F.least(a_ex, a_room)).otherwise(F.lit(0.0))
    a_in = F.when(n_big, F.least(n_ex, n_room)).otherwise(F.lit(0.0))
    n_out = F.when(n_small | n_big, n_sz).otherwise(n_av)
    a_out = F.when(a_small | a_big, a_sz).otherwise(a_av)
    return df.withColumns({"n_avail": n_out + F.when(n_out.isNotNull(), n_in), "a_avail": a_out + F.when(a_out.isNotNull(), a_in)})


def vote_rent_basis(feed: DataFrame, rents: DataFrame) -> DataFrame:
    """Net (N) or gross (G) rent basis per entity by majority of direct listings.

    Only entities with a rolled-up asking rent vote; a tie (including no
    votes) gives G for office and N otherwise. ``rents``: (letter, entity_id, ask_rent).
    """
    basis = F.upper(F.trim(F.col("rent_basis")))
    direct = is_direct()
    votes = feed.groupBy(*ENTITY).agg(
        F.count_if(direct & (basis == "N")).alias("_n"),
        F.count_if(direct & (basis == "G")).alias("_g"),
    )
    j = rents.select(*ENTITY, "ask_rent").join(votes, ENTITY, "left")
    n, g = F.coalesce("_n", F.lit(0)), F.coalesce("_g", F.lit(0))
    tie = F.when(F.col("letter") == "O", F.lit("G")).otherwise(F.lit("N"))
    out = F.when(F.col("ask_rent").isNull(), F.lit(None).cast("string")).when(n > g, F.lit("N")).when(g > n, F.lit("G")).otherwise(tie)
    return j.select(*ENTITY, out.alias("basis"))


def collapse_to_entity(feed: DataFrame, direct_avail: DataFrame) -> DataFrame:
    """One row per entity: its main property, the merged ones and a tenancy flag.

    The main property has the greatest summed available size (ties: smallest
    id); ``merged`` lists the other properties in ascending order. An office
    entity whose latest listing says single tenant but whose direct
    availability is above 0 and below its size is flagged ``single_to_multi``.
    ``direct_avail``: (letter, entity_id, direct).
    """
    per_prop = feed.groupBy(*ENTITY, "property_id").agg(F.sum("available_size").alias("_avail"))
    main = first_per_key(per_prop, ENTITY, [("_avail", "desc", "nulls_last"), "property_id"], ["property_id"])
    members = per_prop.groupBy(*ENTITY).agg(F.array_sort(F.collect_set("property_id")).alias("_all"))
    latest = first_per_key(feed, ENTITY, [("loaded_at", "desc"), "space_id"], ["occupancy_type", "size"])
    j = main.join(members, ENTITY).join(latest, ENTITY, "left").join(direct_avail.select(*ENTITY, "direct"), ENTITY, "left")
    single = lower_trim("occupancy_type") == "single"
    partly = (F.col("direct") > 0) & (F.col("direct") < F.col("size"))
    return j.select(
        *ENTITY,
        "property_id",
        F.array_remove("_all", F.col("property_id")).alias("merged"),
        F.size("_all").cast("bigint").alias("n_properties"),
        F.coalesce((F.col("letter") == "O") & single & partly, F.lit(False)).alias("single_to_multi"),
    )


def history_totals(history: DataFrame) -> DataFrame:
    """Per history id: newest survey date and its total availability
    (avail + sublet, one missing part as 0, both missing null; -1 is missing)."""
    h = history.select(
        F.trim("realid").alias("realid"),
        "survdate",
        F.when(F.col("avail") != -1, F.col("avail")).alias("_a"),
        F.when(F.col("sublet") != -1, F.col("sublet")).alias("_s"),
    )
    newest = first_per_key(h.filter(F.col("realid").isNotNull()), ["realid"], [("survdate", "desc")], ["survdate", "_a", "_s"])
    total = F.when(F.col("_a").isNull() & F.col("_s").isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce("_a", F.lit(0.0)) + F.coalesce("_s", F.lit(0.0))
    )
    return newest.select("realid", F.col("survdate").alias("history_date"), total.alias("history_total"))


def check_outdated_listings(feed: DataFrame, totals: DataFrame, avail: DataFrame) -> DataFrame:
    """Listings older than the entity's newest history survey when that survey
    shows over 10% less space than the feed (or none). The date that counts is
    the delivered one (``original_date``), not the one moved into the window.

    ``avail``: (letter, entity_id, direct, sublet) from the roll-up.
    """
    feed_total = avail.select(*ENTITY, (F.coalesce("direct", F.lit(0.0)) + F.coalesce("sublet", F.lit(0.0))).alias("_feed"))
    j = feed.filter(F.col("realid").isNotNull()).join(totals, "realid").join(feed_total, ENTITY, "left")
    older = F.col("original_date") < F.col("history_date")
    much_less = (F.col("_feed") - F.col("history_total") > 0.1 * F.col("_feed")) | (F.col("history_total") == 0)
    return j.filter(F.coalesce(older & much_less, F.lit(False))).select("space_id", "entity_id", F.col("original_date").alias("survey_date"), "history_date", "history_total")
