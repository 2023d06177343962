"""Record linkage: from feed properties to history ids, geography and entity keys.

All decisions are made at property grain. The property's attributes come from
its latest delivery (greatest ``loaded_at``, then smallest ``space_id``), taken
with a ``groupBy`` so a property with millions of listings is reduced on the
map side. Decisions are joined back to listings once, by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.text import blank_to_null, house_number, lower_trim, normalize_direct_id, split_list, unwrap_oid
from rentscope.operators.common import first_per_key, first_reason
from rentscope.sources.tables import materialize

# Sector letter of each feed sector name.
SECTOR_LETTERS = {"office": "O", "industrial": "I", "retail": "R"}
# Letters a history id can start with.
ID_LETTERS = ("O", "I", "R", "A")


def sector_letter(c: "str | Column" = "feed_sector") -> Column:
    """Sector letter O, I or R of a feed sector name (any case, padded)."""
    name = lower_trim(c) if isinstance(c, str) else F.lower(F.trim(c))
    expr = F.lit(None).cast("string")
    for n, letter in SECTOR_LETTERS.items():
        expr = F.when(name == n, F.lit(letter)).otherwise(expr)
    return expr


def with_clean_keys(listings: DataFrame) -> DataFrame:
    """Listings with unwrapped property ids and history-form direct ids."""
    return listings.withColumns({"property_id": unwrap_oid("property_id"), "direct_id": normalize_direct_id("direct_id")})


def latest_per_property(listings: DataFrame, columns=None, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per property: its latest delivery (greatest loaded_at, then smallest space_id);
    one for each value of the columns ``within``, if given."""
    return first_per_key(
        listings.filter(F.col("property_id").isNotNull()),
        ["property_id", *within],
        [("loaded_at", "desc"), "space_id"],
        columns,
    )


def history_ids(history: DataFrame) -> DataFrame:
    """Distinct trimmed history ids."""
    return history.select(F.trim("realid").alias("realid")).filter(F.col("realid").isNotNull()).distinct()


def newest_history_rows(history: DataFrame, columns: list[str]) -> DataFrame:
    """Per history id, the listed columns of its newest survey (greatest survdate;
    ties broken by the row's values so the pick is deterministic)."""
    h = history.withColumn("realid", F.trim("realid")).filter(F.col("realid").isNotNull())
    return first_per_key(h, ["realid"], [("survdate", "desc")], columns)


def newest_surveys(history: DataFrame, columns: list[str]) -> DataFrame:
    """The listed columns of all rows of each history id's newest survey date.

    :func:`history_ids` and :func:`newest_history_rows` give the same for these few
    rows as for the whole history.
    """
    h = history.filter(F.col("realid").isNotNull()).select(F.trim("realid").alias("realid"), "survdate", *columns)
    newest = h.groupBy("realid").agg(F.max("survdate").alias("_newest"))
    return h.join(newest, "realid").filter(F.col("survdate").eqNullSafe(F.col("_newest"))).drop("_newest")


def with_history(rows: DataFrame, facts: DataFrame, key: str = "property_id") -> DataFrame:
    """Rows with the facts of their history id (left join by ``realid``).

    Rows without an id are dealt out by ``key``; by a null id they would all meet in
    one task. History ids are trimmed, so none equals a key behind a space.
    """
    spread = F.coalesce(F.col("realid"), F.concat(F.lit(" "), F.col(key)))
    return rows.withColumn("_id", spread).join(facts.withColumnRenamed("realid", "_id"), "_id", "left").drop("_id")


# --- shared direct ids ---------------------------------------------------------------------------


def screen_shared_direct_ids(listings: DataFrame) -> DataFrame:
    """Direct ids claimed by more than one finished property.

    Claimants are distinct properties of rows carrying the id whose building
    status is 'existing' or unknown. ``spans_parks`` is true when the
    claimants sit in more than one park, or none has a park. Every such id is
    cleared (``cleared``), since it cannot identify one building.
    """
    status = lower_trim("building_status")
    park = blank_to_null("park")
    rows = listings.filter(
        F.col("direct_id").isNotNull() & F.col("property_id").isNotNull() & (status.isNull() | (status == "existing"))
    )
    agg = rows.groupBy("direct_id").agg(
        F.count_distinct("property_id").alias("claimants"),
        F.count_distinct(park).alias("_parks"),
    )
    return agg.filter(F.col("claimants") > 1).select(
        "direct_id",
        "claimants",
        ((F.col("_parks") > 1) | (F.col("_parks") == 0)).alias("spans_parks"),
        F.lit(True).alias("cleared"),
    )


def clear_direct_ids(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """Null the direct id of rows whose id was cleared; ``direct_id_cleared`` marks them.

    ``rows`` have a property id. Cleared ids are joined by property and direct
    id, so rows without a direct id are dealt out by property.
    """
    keys = ["property_id", "direct_id"]
    marks = rows.select(*keys).join(shared.filter("cleared").select("direct_id"), "direct_id").distinct()
    out = rows.join(marks.withColumn("_cleared", F.lit(True)), keys, "left")
    cleared = F.coalesce(F.col("_cleared"), F.lit(False))
    return out.withColumns(
        {"direct_id": F.when(cleared, F.lit(None).cast("string")).otherwise(F.col("direct_id")), "direct_id_cleared": cleared}
    ).drop("_cleared")


# --- link resolution -------------------------------------------------------------------------------


def link_candidates(props: DataFrame, hist_ids: DataFrame) -> DataFrame:
    """(property_id, realid, pos) for every ``link_ids`` entry that starts with
    the property's sector letter and is a history id; a repeated entry keeps
    its first position."""
    entries = props.select(
        "property_id", "letter", F.posexplode(split_list("link_ids")).alias("pos", "realid")
    ).filter(F.col("realid").startswith(F.col("letter")))
    live = entries.join(hist_ids, "realid", "left_semi")
    return live.groupBy("property_id", "realid").agg(F.min("pos").alias("pos"))


def resolve_links(props: DataFrame, history: DataFrame) -> DataFrame:
    """One history id per property, decided in deterministic claim rounds.

    ``props`` has one row per property with ``letter`` (sector), ``link_ids``,
    ``direct_id`` (history form, cleared ids null) and ``address``.

    Candidates are the property's list entries of its sector that exist in
    history. A single candidate is taken. Properties with several rank them:
    tier 1 when the history address has the property's house number, tier 2
    for the property's own direct id, tier 3 otherwise, then list position.
    Single-candidate properties and direct-id fallbacks claim first. Then in
    each round every unresolved property proposes its best unclaimed
    candidate; each id goes to the proposal of best tier, then lowest property
    id; losers strike that candidate and propose again. A property whose
    candidates are all claimed takes its first candidate. Without candidates a
    direct id that exists in history is taken.

    Rounds are bounded by the longest candidate list. Each round's open
    candidates are materialised so the plan does not grow with the rounds;
    only properties with several candidates take part.

    Returns ``(property_id, realid, ambiguous, method)``.
    """
    hist_ids = history_ids(history)
    cands = link_candidates(props, hist_ids)
    counts = cands.groupBy("property_id").agg(F.count(F.lit(1)).alias("n_cand"))
    base = props.join(counts, "property_id", "left").withColumn("n_cand", F.coalesce("n_cand", F.lit(0)))

    # Direct-id fallback: no list candidate, but the own direct id (of the sector) is in history.
    direct = (
        base.filter((F.col("n_cand") == 0) & F.col("direct_id").isNotNull() & F.col("direct_id").startswith(F.col("letter")))
        .select("property_id", F.col("direct_id").alias("realid"))
        .join(hist_ids, "realid", "left_semi")
        .withColumn("method", F.lit("direct_id"))
    )
    single = (
        cands.join(counts.filter(F.col("n_cand") == 1), "property_id")
        .select("property_id", "realid")
        .withColumn("method", F.lit("single"))
    )

    multi_props = base.filter(F.col("n_cand") > 1).select("property_id", "direct_id", house_number("address").alias("_house"))
    hist_house = newest_history_rows(history, ["address"]).select("realid", house_number("address").alias("_hist_house"))
    ranked = (
        cands.join(multi_props, "property_id")
        .join(hist_house, "realid", "left")
        .select(
            "property_id",
            "realid",
            "pos",
            F.when(F.coalesce(F.col("_house") == F.col("_hist_house"), F.lit(False)), 1)
            .when(F.coalesce(F.col("realid") == F.col("direct_id"), F.lit(False)), 2)
            .otherwise(3)
            .alias("tier"),
        )
    )

    claimed = single.select("realid").union(direct.select("realid")).distinct()
    ranked = materialize(ranked)
    open_cands = materialize(ranked.join(claimed, "realid", "left_anti"))
    won = None
    # Every round removes at least one candidate from every proposing property,
    # so the loop ends after at most the longest candidate list.
    while not open_cands.isEmpty():
        best = open_cands.groupBy("property_id").agg(F.min(F.struct("tier", "pos", "realid")).alias("b")).select(
            "property_id", "b.tier", "b.pos", "b.realid"
        )
        # Derived from the checkpointed candidates by two small aggregations,
        # so it needs no checkpoint of its own.
        winners = (
            best.groupBy("realid")
            .agg(F.min(F.struct("tier", "property_id")).alias("w"))
            .select("realid", F.col("w.property_id").alias("property_id"))
        )
        won = winners if won is None else won.unionByName(winners)
        # Winners leave; claimed ids leave every other list; losers keep the rest.
        open_cands = materialize(
            open_cands.join(winners.select("property_id"), "property_id", "left_anti").join(
                winners.select("realid"), "realid", "left_anti"
            )
        )
    rounds_won = (
        won.select("property_id", "realid").withColumn("method", F.lit("claimed"))
        if won is not None
        else single.limit(0)
    )
    # Anyone left without an id takes its first listed candidate.
    leftover = (
        ranked.join(rounds_won.select("property_id"), "property_id", "left_anti")
        .groupBy("property_id")
        .agg(F.min(F.struct("pos", "realid")).alias("f"))
        .select("property_id", F.col("f.realid").alias("realid"), F.lit("first_listed").alias("method"))
    )
    decided = single.unionByName(direct).unionByName(rounds_won).unionByName(leftover)
    return base.select("property_id", (F.col("n_cand") > 1).alias("ambiguous")).join(decided, "property_id", "left").select(
        "property_id", "realid", "ambiguous", "method"
    )


# --- geography -------------------------------------------------------------------------------------


def resolve_geography(props: DataFrame, links: DataFrame, history: DataFrame) -> DataFrame:
    """One metro and submarket per property from its option lists.

    For linked properties: several options take history's value when it is
    listed, else the first option; one option is taken; no option takes
    history's. An empty metro list takes both metro and submarket from
    history. Unlinked properties take their first options. History's values
    are metcode and subid of the id's newest survey.
    """
    newest = newest_history_rows(history, ["metcode", "subid"]).select(
        "realid", F.trim("metcode").alias("h_metro"), F.when(F.col("subid") != -1, F.col("subid")).cast("bigint").alias("h_sub")
    )
    metros = split_list("metro_options")
    subs = F.transform(split_list("submarket_options"), lambda x: x.try_cast("bigint"))
    p = props.select("property_id", metros.alias("_m"), subs.alias("_s")).join(links.select("property_id", "realid"), "property_id", "left")
    p = with_history(p, newest)
    linked = F.col("realid").isNotNull()

    def choose(options: Column, hist: Column) -> Column:
        n = F.coalesce(F.size(options), F.lit(0))
        listed = F.coalesce(F.array_contains(options, hist), F.lit(False))
        return (
            F.when(n > 1, F.when(listed, hist).otherwise(F.get(options, 0)))
            .when(n == 1, F.get(options, 0))
            .otherwise(hist)
        )

    no_metro = F.coalesce(F.size("_m"), F.lit(0)) == 0
    metro = F.when(~linked, F.get("_m", 0)).when(no_metro, F.col("h_metro")).otherwise(choose(F.col("_m"), F.col("h_metro")))
    sub = F.when(~linked, F.get("_s", 0)).when(no_metro, F.col("h_sub")).otherwise(choose(F.col("_s"), F.col("h_sub")))
    return p.select("property_id", metro.alias("metro"), sub.alias("submarket"))


# --- unlinked diagnosis ---------------------------------------------------------------------------


def diagnose_unlinked(props: DataFrame, links: DataFrame, history: DataFrame, year: int) -> DataFrame:
    """First reason per unlinked property, or 'recent_construction' when exempt.

    Reasons in order: 'missing_id' (no list and no direct id as delivered),
    'shared_direct_id' (its direct id was cleared), 'no_link' (no id of any
    sector), 'link_not_live' (ids exist but none in history), 'other_sector'
    (the ids in history belong to other sectors). Buildings from year Y-1 on are
    exempt from the last three.
    """
    hist_ids = history_ids(history)
    entries = props.select("property_id", "letter", F.explode(split_list("link_ids")).alias("id"))
    own_direct = props.filter(F.col("direct_id").isNotNull()).select("property_id", "letter", F.col("direct_id").alias("id"))
    ids = entries.unionByName(own_direct).filter(F.substring("id", 1, 1).isin(*ID_LETTERS))
    live = hist_ids.select(F.col("realid").alias("id"), F.lit(True).alias("_live"))
    summary = (
        ids.join(live, "id", "left")
        .groupBy("property_id")
        .agg(
            F.count(F.lit(1)).alias("_any"),
            F.count("_live").alias("_n_live"),
        )
    )
    unlinked = props.join(links.filter(F.col("realid").isNotNull()).select("property_id"), "property_id", "left_anti")
    u = unlinked.join(summary, "property_id", "left")
    any_ids = F.coalesce(F.col("_any"), F.lit(0))
    n_live = F.coalesce(F.col("_n_live"), F.lit(0))
    recent = F.coalesce(F.col("year_built") >= year - 1, F.lit(False))
    raw_missing = F.col("link_ids_raw").isNull() & F.col("direct_id_raw").isNull()
    reason = first_reason(
        [
            ("missing_id", raw_missing),
            ("shared_direct_id", F.col("direct_id_cleared")),
            ("recent_construction", recent),
            ("no_link", any_ids == 0),
            ("link_not_live", n_live == 0),
            ("other_sector", F.lit(True)),
        ]
    )
    return u.select("property_id", reason.alias("reason"))


# --- entity keys and subtypes ----------------------------------------------------------------------


def entity_id_of(realid: Column, property_id: Column) -> Column:
    """History id without its sector letter when linked; else the property id,
    prefixed with 'a' when it is all digits."""
    net_new = F.when(property_id.rlike("^[0-9]+$"), F.concat(F.lit("a"), property_id)).otherwise(property_id)
    return F.when(realid.isNotNull(), F.substring(realid, 2, 1 << 20)).otherwise(net_new)


def assign_entity_keys(links: DataFrame, history: DataFrame) -> DataFrame:
    """(property_id, entity_id, linked, phase): phase is the newest history
    row's phase, default 0."""
    phase = newest_history_rows(history, ["phase"]).select("realid", F.col("phase").cast("double").alias("_phase"))
    j = with_history(links, phase)
    return j.select(
        "property_id",
        "realid",
        entity_id_of(F.col("realid"), F.col("property_id")).alias("entity_id"),
        F.col("realid").isNotNull().alias("linked"),
        F.when(F.col("realid").isNotNull(), F.coalesce(F.col("_phase"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("phase"),
    )


def assign_subtype(entities: DataFrame, history: DataFrame) -> DataFrame:
    """Sector subtype code per entity.

    ``entities`` has one row per (letter, entity_id) with the entity's latest
    listing attributes (occupancy_type, subcategory, office_size, size,
    retail_type) and ``realid``. Office: T for single tenant, O for multi,
    else history's code, else O when net-new. Industrial: history's code,
    else F for a net-new building with office share >= 25%, else F for flex
    and W for other warehouse subcategories. Retail: history's code, else
    the listing's retail type, else N.
    """
    codes = newest_history_rows(history.filter(blank_to_null("type2", ("", "--", "None")).isNotNull()), ["type2"]).select(
        "realid", F.upper(F.trim("type2")).alias("_h")
    )
    e = with_history(entities, codes, "entity_id")
    tenancy = lower_trim("occupancy_type")
    sub = lower_trim("subcategory")
    net_new = F.col("realid").isNull()
    share = F.try_divide(F.col("office_size"), F.col("size"))
    office = (
        F.when(tenancy == "single", F.lit("T"))
        .when(tenancy == "multi", F.lit("O"))
        .when(F.col("_h").isNotNull(), F.col("_h"))
        .when(net_new, F.lit("O"))
    )
    industrial = (
        F.when(F.col("_h").isNotNull(), F.col("_h"))
        .when(net_new & F.coalesce(share >= 0.25, F.lit(False)), F.lit("F"))
        .when(sub == "warehouse_flex", F.lit("F"))
        .when(sub.startswith("warehouse"), F.lit("W"))
    )
    retail = F.coalesce(F.col("_h"), F.upper(blank_to_null("retail_type")), F.lit("N"))
    subtype = F.when(F.col("letter") == "O", office).when(F.col("letter") == "I", industrial).when(F.col("letter") == "R", retail)
    return e.select("letter", "entity_id", subtype.alias("subtype"))
