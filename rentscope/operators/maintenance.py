"""History maintenance: period-over-period change, snapshot upkeep,
survivorship between new rows and history, and new construction.

Snapshots and history are keyed by ``(sector, entity_id)``; every operator is
a small number of aggregations on that key joined back once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.contracts import HISTORY_CONTRACT, HistoryColumn
from rentscope.functions.text import blank_to_null, clean_code, house_number, lower_trim, normalize_direct_id, split_list, unwrap_oid
from rentscope.operators.cleaning import clean_postal_codes
from rentscope.operators.common import first_per_key, first_reason
from rentscope.settings import SECTORS, Period

# Fields compared between two months of the feed.
DIFF_FIELDS = (
    "available_size",
    "ask_min",
    "ask_max",
    "status",
    "is_sublease",
    "rent_basis",
    "lease_expense",
    "free_months",
    "term_months",
    "commission_pct",
    "tax_amount",
)
# Structural snapshot columns that must be constant per entity.
SNAPSHOT_STRUCTURALS = ("propname", "year", "size")
# Columns that a snapshot and history are reconciled on.
RECONCILED = tuple(HISTORY_CONTRACT[c] for c in ("year", "metcode", "subid", "propname", "size"))
# New construction smaller than this is not admitted (retail excepted).
MIN_NEW_BUILDING = 10000.0
# An office share at or above this makes an industrial building flex.
FLEX_OFFICE_SHARE = 0.25


def _text(c: Column) -> Column:
    return F.trim(c.cast("string"))


def diff_periods(current: DataFrame, previous: DataFrame, period: Period, fields: Sequence[str] = DIFF_FIELDS) -> DataFrame:
    """Removed and new spaces, changed fields and leased-status removals.

    A full outer join on ``space_id``; values are compared as trimmed text and
    two nulls are equal. Tax is not compared in January, when the tax year
    turns over. Returns (space_id, change, field, old_value, new_value).
    """
    used = [f for f in fields if not (f == "tax_amount" and period.month == 1)]
    cur = current.select("space_id", *[_text(F.col(f)).alias(f"n_{f}") for f in used], F.lit(True).alias("_in_cur"))
    prev = previous.select("space_id", *[_text(F.col(f)).alias(f"o_{f}") for f in used], F.lit(True).alias("_in_prev"))
    j = cur.join(prev, "space_id", "full_outer")
    both = F.col("_in_cur").isNotNull() & F.col("_in_prev").isNotNull()
    null = F.lit(None).cast("string")
    items = [
        F.when(F.col("_in_prev").isNull(), F.struct(F.lit("new").alias("change"), null.alias("field"), null.alias("old_value"), null.alias("new_value"))),
        F.when(F.col("_in_cur").isNull(), F.struct(F.lit("removed").alias("change"), null.alias("field"), null.alias("old_value"), null.alias("new_value"))),
    ]
    for f in used:
        o, n = F.col(f"o_{f}"), F.col(f"n_{f}")
        items.append(F.when(both & ~o.eqNullSafe(n), F.struct(F.lit("changed").alias("change"), F.lit(f).alias("field"), o.alias("old_value"), n.alias("new_value"))))
    if "status" in used:
        o, n = F.lower(F.col("o_status")), F.lower(F.col("n_status"))
        left_leased = both & F.coalesce(o == "leased", F.lit(False)) & ~F.coalesce(n == "leased", F.lit(False))
        items.append(
            F.when(left_leased, F.struct(F.lit("leased_removed").alias("change"), F.lit("status").alias("field"), F.col("o_status").alias("old_value"), F.col("n_status").alias("new_value")))
        )
    return j.select("space_id", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("d")).select(
        "space_id", "d.change", "d.field", "d.old_value", "d.new_value"
    )


def prior_snapshot(snapshots: DataFrame, letter: str, period: Period) -> DataFrame:
    """Snapshot rows of the sector's latest stored period before ``period``."""
    rows = snapshots.filter((F.col("sector") == letter) & (F.col("period") < F.lit(period.first_day)))
    last = rows.agg(F.max("period").alias("_p"))
    return rows.join(last, F.col("period") == F.col("_p")).drop("_p")


def detect_relinks(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Entities attached to a different set of feed properties than before.

    ``current`` and ``prior``: (entity_id, property_id) pairs. Returns one row
    per entity present in both whose property sets differ, with the smallest
    old and new property ids.
    """
    def sets(df: DataFrame, name: str) -> DataFrame:
        return df.filter(F.col("property_id").isNotNull()).groupBy("entity_id").agg(F.array_sort(F.collect_set("property_id")).alias(name))

    j = sets(prior, "_old").join(sets(current, "_new"), "entity_id")
    return j.filter(F.col("_old") != F.col("_new")).select(
        "entity_id", F.get("_old", 0).alias("old_property_id"), F.get("_new", 0).alias("new_property_id")
    )


def _in_sector_category(letter_col: Column, category: Column) -> Column:
    expr = F.lit(False)
    for letter, preset in SECTORS.items():
        expr = F.when(letter_col == letter, category.isin(*preset.categories)).otherwise(expr)
    return expr


def admission_reason(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Adds ``reason``: why the property master does not admit a row's property to the row's sector as new; null if it does.

    Reasons in order: not_in_master, not_existing, wrong_category,
    retail_center (retail with a center type or no subcategory), condo,
    owner_occupied.
    """
    m = master.select(
        "property_id",
        F.lit(True).alias("_known"),
        lower_trim("building_status").alias("_status"),
        lower_trim("category").alias("_cat"),
        lower_trim("subcategory").alias("_sub"),
        lower_trim("retail_center_type").alias("_center"),
        F.col("is_condo").alias("_condo"),
        F.col("owner_occupied").alias("_owner"),
    )
    retail = F.col("sector") == "R"
    reason = first_reason(
        [
            ("not_in_master", F.col("_known").isNull()),
            ("not_existing", ~F.coalesce(F.col("_status") == "existing", F.lit(False))),
            ("wrong_category", ~F.coalesce(_in_sector_category(F.col("sector"), F.col("_cat")), F.lit(False))),
            ("retail_center", retail & (F.coalesce(F.col("_center") != "", F.lit(False)) | F.col("_sub").isNull())),
            ("condo", F.col("_condo")),
            ("owner_occupied", F.col("_owner")),
        ]
    )
    return rows.join(m, "property_id", "left").select(*rows.columns, reason.alias("reason"))


def revalidate_snapshots(snapshots: DataFrame, master: DataFrame, period: Period) -> DataFrame:
    """Past net-new snapshot entities that the current master no longer admits (see :func:`admission_reason`).

    Returns (sector, entity_id, reason, first_period).
    """
    past = snapshots.filter(~F.col("linked") & (F.col("period") < F.lit(period.first_day)))
    return (
        admission_reason(past, master)
        .groupBy("sector", "entity_id")
        .agg(
            F.min(F.when(F.col("reason").isNotNull(), F.struct("period", "reason"))).alias("_fail"),
            F.min("period").alias("first_period"),
        )
        .filter(F.col("_fail").isNotNull())
        .select("sector", "entity_id", F.col("_fail.reason").alias("reason"), "first_period")
    )


def ineligible_rows(snapshots: DataFrame, master: DataFrame, period: Period) -> DataFrame:
    """Past net-new rows of every entity that fails :func:`revalidate_snapshots`, as (sector, period, entity_id)."""
    past = snapshots.filter(~F.col("linked") & (F.col("period") < F.lit(period.first_day)))
    failed = revalidate_snapshots(snapshots, master, period).select("sector", "entity_id")
    return past.join(failed, ["sector", "entity_id"], "left_semi").select("sector", "period", "entity_id").distinct()


def eligible_snapshots(snapshots: DataFrame, master: DataFrame, period: Period) -> DataFrame:
    """The snapshots without :func:`ineligible_rows`."""
    return snapshots.join(ineligible_rows(snapshots, master, period), ["sector", "period", "entity_id"], "left_anti")


def harmonize_snapshots(snapshots: DataFrame, columns: Sequence[str] = SNAPSHOT_STRUCTURALS) -> DataFrame:
    """Make structural columns constant per (sector, entity_id).

    With more than one distinct non-null value the newest row's value wins
    (greatest period, then survdate; a remaining tie prefers a non-null, then
    the greatest value), even when it is null; otherwise the
    single non-null value fills every row.
    """
    keys = ["sector", "entity_id"]
    aggs = []
    for c in columns:
        aggs.append(F.count_distinct(c).alias(f"_n_{c}"))
        aggs.append(F.max(c).alias(f"_one_{c}"))
        # Ties on (period, survdate) go to a non-null value, then the greatest one.
        order = F.struct("period", "survdate", F.col(c).isNotNull(), F.col(c))
        aggs.append(F.max_by(F.struct(F.col(c).alias("v")), order).alias(f"_new_{c}"))
    summary = snapshots.groupBy(*keys).agg(*aggs)
    j = snapshots.join(summary, keys, "left")
    return j.withColumns(
        {c: F.when(F.col(f"_n_{c}") > 1, F.col(f"_new_{c}.v")).otherwise(F.col(f"_one_{c}")) for c in columns}
    ).drop(*[f"_{k}_{c}" for c in columns for k in ("n", "one", "new")])


def apply_survivorship(new_rows: DataFrame, history: DataFrame, contract: Sequence[HistoryColumn] = RECONCILED) -> tuple[DataFrame, DataFrame]:
    """Reconcile new entity rows with history, column by column as the contract says.

    Where history wins, new rows of entities with history take history's newest
    non-null value, or null when history has none. Where the feed wins, a
    non-null new value rewrites every history row of the entity; a null new
    value is filled from history's newest row. Both frames carry ``entity_id``
    and ``survdate``. Returns (new rows, rewritten history rows of matched
    entities).
    """
    history_wins = [c.name for c in contract if c.winner == "history"]
    feed_wins = {c.name: c for c in contract if c.winner == "feed"}
    newest_known = history.groupBy("entity_id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("survdate", c))).alias(f"_h_{c}") for c in history_wins],
        F.lit(True).alias("_has_history"),
    )
    newest_row = first_per_key(history, ["entity_id"], [("survdate", "desc")], list(feed_wins)).select(
        "entity_id", *[F.col(c).alias(f"_r_{c}") for c in feed_wins]
    )
    n = new_rows.join(newest_known, "entity_id", "left").join(newest_row, "entity_id", "left")
    matched = F.col("_has_history").isNotNull()
    out_new = n.withColumns(
        {
            **{c: F.when(matched, F.col(f"_h_{c}")).otherwise(F.col(c)) for c in history_wins},
            **{c: F.coalesce(F.col(c), F.when(matched, F.col(f"_r_{c}"))) for c in feed_wins},
        }
    ).select(*new_rows.columns)
    feed_values = first_per_key(new_rows, ["entity_id"], [("survdate", "desc")], list(feed_wins)).select(
        "entity_id", *[F.col(c).alias(f"_f_{c}") for c in feed_wins]
    )
    h = history.join(feed_values, "entity_id")
    out_hist = h.withColumns({name: replaced(c, F.col(f"_f_{name}")) for name, c in feed_wins.items()}).select(*history.columns)
    return out_new, out_hist


def replaced(column: HistoryColumn, value: Column) -> Column:
    """The column with ``value`` in its place, unless that is null or must exceed a column of the row and does not."""
    if column.above:
        limit = F.col(column.above)
        value = F.when(limit.isNull() | (limit == -1) | (limit < value), value)
    return F.coalesce(value, F.col(column.name))


def refresh_attributes(history: DataFrame, snapshots: DataFrame, master: DataFrame, contract: Sequence[HistoryColumn] = tuple(HISTORY_CONTRACT.values())) -> DataFrame:
    """History with the attributes of each building as the property master has them now.

    A history id belongs to the property of its newest linked snapshot (the
    smallest property id, if several share that period). Where the feed wins a
    column that the master has, its value replaces the one on all rows of the id;
    null and blank values replace nothing. All other columns stay as they are.
    """
    used = [c for c in contract if c.winner == "feed" and c.master]
    linked = snapshots.where("linked").select(F.concat("sector", "entity_id").alias("realid"), "period", "property_id")
    building = first_per_key(linked, ["realid"], [("period", "desc"), "property_id"], ["property_id"])
    values = clean_postal_codes(master.withColumn("park", F.lit(None).cast("string"))).select(
        "property_id", *[(F.when(F.trim(c.master) != "", F.col(c.master)) if c.type == "string" else F.col(c.master).cast("double")).alias(f"_m_{c.name}") for c in used]
    )
    # A property that is listed repeatedly counts once.
    values = values.groupBy("property_id").agg(F.min(F.struct(*values.columns[1:])).alias("_m")).select("property_id", "_m.*")
    current = building.join(values, "property_id").drop("property_id")
    return history.join(current, "realid", "left").withColumns({c.name: replaced(c, F.col(f"_m_{c.name}")) for c in used}).select(*history.columns)


# --- new construction ------------------------------------------------------------------------------


def size_new_construction(master: DataFrame, letter: str) -> DataFrame:
    """Size of a new building for a sector, and whether it is flex.

    Gross size, else rentable size above 100. The sector's use size replaces
    it when positive, not above gross size, and the building is not flex
    (industrial with office share of gross at least 25%). Mixed use then
    subtracts retail area (office and industrial); industrial distribution
    subtracts office area when at least 10,000 remains.
    """
    use_col = SECTORS[letter].use_size
    gross = F.col("gross_size")
    size = F.coalesce(gross, F.when(F.col("rentable_size") > 100, F.col("rentable_size")))
    flex = F.lit(False)
    if letter == "I":
        flex = F.coalesce(F.try_divide(F.col("office_size"), gross) >= FLEX_OFFICE_SHARE, F.lit(False))
    use = F.col(use_col)
    replace = F.coalesce((use > 0) & (gross.isNull() | (use <= gross)), F.lit(False)) & ~flex
    size = F.when(replace, use).otherwise(size)
    cat = clean_code("category")
    if letter in ("O", "I"):
        size = F.when((cat == "mixed_use") & F.col("retail_size").isNotNull(), size - F.col("retail_size")).otherwise(size)
    if letter == "I":
        rest = size - F.col("office_size")
        dist = clean_code("subcategory") == "warehouse_distribution"
        size = F.when(F.coalesce(dist & (rest >= MIN_NEW_BUILDING), F.lit(False)), rest).otherwise(size)
    return master.select("property_id", size.alias("size"), flex.alias("flex"))


def building_number(name: Column) -> Column:
    """Building number in a name ('Bldg 2', 'Building B2' -> '2'), or null."""
    v = F.regexp_extract(F.lower(name), r"\b(?:bldg|building)\.?\s*#?\s*([0-9]+)", 1)
    return F.when(v != "", v)


def suppress_known_buildings(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates whose direct id or a list entry is already a history id.

    A list entry is ignored when the candidate's and history's names carry
    different building numbers, unless the candidate's number is a house
    number of three or more digits. Returns (property_id, realid), the
    smallest matching id.
    """
    newest = first_per_key(history.withColumn("realid", F.trim("realid")), ["realid"], [("survdate", "desc")], ["propname"]).select(
        "realid", building_number(F.col("propname")).alias("_h_no")
    )
    c = candidates.select(
        "property_id",
        normalize_direct_id("direct_id").alias("_direct"),
        split_list("link_ids").alias("_links"),
        building_number(F.col("name")).alias("_c_no"),
        house_number("address").alias("_house"),
    )
    via_direct = c.filter(F.col("_direct").isNotNull()).select("property_id", F.col("_direct").alias("realid")).join(newest, "realid")
    via_list = (
        c.select("property_id", "_c_no", "_house", F.explode("_links").alias("realid"))
        .join(newest, "realid")
        .filter(
            F.col("_c_no").isNull()
            | F.col("_h_no").isNull()
            | (F.col("_c_no") == F.col("_h_no"))
            | (F.length(F.coalesce(F.col("_house"), F.lit(""))) >= 3) & (F.col("_c_no") == F.col("_house"))
        )
    )
    hits = via_direct.select("property_id", "realid").unionByName(via_list.select("property_id", "realid"))
    return hits.groupBy("property_id").agg(F.min("realid").alias("realid"))


def select_new_construction(master: DataFrame, known: DataFrame, present: DataFrame, geo: DataFrame, letter: str, period: Period) -> DataFrame:
    """Reason per recently completed building, null when admitted as new.

    Candidates are master buildings completed in year Y-1 or later (or with a
    missing completion date but existing status, which are logged as
    'no_month'). Reasons in order: future_completion, groundbreak_after_completion,
    already_present (a link already in history, ``known``, or an entity
    already in the merged output, ``present``), wrong_category,
    retail_center, condo, too_small (no size, or under 10,000 outside retail),
    owner_occupied, bad_geography (metro and submarket not live for the
    sector) and no_month (no month built).
    """
    sized = size_new_construction(master, letter)
    m = master.join(sized, "property_id").withColumn("property_id", unwrap_oid("property_id"))
    status = lower_trim("building_status")
    recent = F.coalesce(F.year("completion_date") >= period.year - 1, F.col("completion_date").isNull() & (status == "existing"))
    cands = m.filter(recent & F.coalesce(status == "existing", F.lit(False)))
    live = (
        geo.filter((F.col("sector") == letter) & F.col("live"))
        .select(F.trim("metro").alias("_metro"), F.col("submarket").alias("_sub"), F.lit(True).alias("_geo_ok"))
        .distinct()
    )
    flags = known.select("property_id", F.lit(True).alias("_known")).unionByName(present.select("property_id", F.lit(True).alias("_known"))).distinct()
    j = cands.join(flags, "property_id", "left").join(
        live, (F.trim(F.col("metro")) == F.col("_metro")) & (F.col("submarket") == F.col("_sub")), "left"
    )
    cat = clean_code("category")
    end = F.lit(period.last_day_after(0))
    retail = letter == "R"
    reason = first_reason(
        [
            ("future_completion", F.col("completion_date") > end),
            ("groundbreak_after_completion", F.col("groundbreak_date") > F.col("completion_date")),
            ("already_present", F.col("_known")),
            ("wrong_category", ~F.coalesce(cat.isin(*SECTORS[letter].categories) | (cat == "mixed_use"), F.lit(False))),
            ("retail_center", F.lit(retail) & (blank_to_null("retail_center_type").isNotNull() | F.col("subcategory").isNull())),
            ("condo", F.col("is_condo")),
            ("too_small", F.col("size").isNull() | (F.lit(not retail) & (F.col("size") < MIN_NEW_BUILDING))),
            ("owner_occupied", F.col("owner_occupied")),
            ("bad_geography", F.col("_geo_ok").isNull()),
            ("no_month", F.col("month_built").isNull() | F.col("completion_date").isNull()),
        ]
    )
    return j.select("property_id", "size", "flex", reason.alias("reason"))


def synthesize_construction_rows(admitted: DataFrame, master: DataFrame, letter: str, period: Period) -> DataFrame:
    """History rows for admitted new buildings, dated the 15th of the period.

    Measures (availability, rents, expenses) are null. The subtype is F for
    flex and W otherwise (industrial), O (office) or N (retail). Retail size
    goes to the anchor part at 9,300 sq ft or more, else to the non-anchor part.
    """
    m = master.withColumn("property_id", unwrap_oid("property_id"))
    j = admitted.select("property_id", "size", "flex").join(m.drop("size"), "property_id")
    entity = F.when(F.col("property_id").rlike("^[0-9]+$"), F.concat(F.lit("a"), F.col("property_id"))).otherwise(F.col("property_id"))
    subtype = {"I": F.when(F.col("flex"), F.lit("F")).otherwise(F.lit("W")), "O": F.lit("O"), "R": F.lit("N")}[letter]
    anchor = F.coalesce(F.col("size") >= 9300, F.lit(False))
    null = F.lit(None).cast("double")
    return j.select(
        F.lit(letter).alias("sector"),
        entity.alias("entity_id"),
        "property_id",
        F.lit(period.fifteenth).alias("survdate"),
        F.trim("metro").alias("metcode"),
        F.col("submarket").cast("double").alias("subid"),
        F.trim("name").alias("propname"),
        F.trim("address").alias("address"),
        F.col("year_built").cast("double").alias("year"),
        F.col("month_built").cast("double").alias("month"),
        subtype.alias("type2"),
        "size",
        F.when(F.lit(letter == "R"), F.when(anchor, F.col("size")).otherwise(F.lit(0.0))).alias("a_size"),
        F.when(F.lit(letter == "R"), F.when(anchor, F.lit(0.0)).otherwise(F.col("size"))).alias("n_size"),
        null.alias("avail"),
        null.alias("avrent"),
        null.alias("op_exp"),
        null.alias("re_tax"),
    )
