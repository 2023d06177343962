"""Building size and retail split, park propagation and many-to-one links.

Everything here works on one row per property (or per entity) and joins
history facts that are themselves one row per id, so no step sends a hot
property's listings to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.contracts import SIZE_COLUMN
from rentscope.functions.text import blank_to_null, clean_code, lower_trim
from rentscope.operators.common import first_per_key
from rentscope.operators.linkage import newest_history_rows, with_history
from rentscope.settings import SECTORS

# A space or building of at least this many sq ft is an anchor in a split park.
ANCHOR_SPACE_SIZE = 9300
# History's split is adopted when the feed size is within this share of history's total.
SPLIT_TOLERANCE = 0.05


def history_sizes(history: DataFrame) -> DataFrame:
    """Per history id: the sector's size, anchor and non-anchor sizes and
    building count of its newest survey (-1 as null)."""
    h = history.withColumn(
        "_size",
        F.when(F.col("realid").startswith("I"), F.col(SIZE_COLUMN["I"]))
        .when(F.col("realid").startswith("R"), F.col(SIZE_COLUMN["R"]))
        .otherwise(F.col(SIZE_COLUMN["O"])),
    )
    cols = ["_size", "a_size", "n_size", "bldgs"]
    newest = newest_history_rows(h, cols)
    clean = {c: F.when(F.col(c) == -1, F.lit(None).cast("double")).otherwise(F.col(c).cast("double")) for c in cols}
    return newest.withColumns(clean).select(
        "realid",
        F.col("_size").alias("h_size"),
        F.col("a_size").alias("h_a_size"),
        F.col("n_size").alias("h_n_size"),
        F.col("bldgs").alias("h_bldgs"),
    )


def _closer(current: Column, candidate: Column, target: Column) -> Column:
    """True when a positive candidate is strictly closer to the target than current."""
    better = F.abs(candidate - target) < F.abs(current - target)
    return F.coalesce((candidate > 0) & (current.isNull() | better), F.lit(False))


def choose_building_size(props: DataFrame, hist: DataFrame) -> DataFrame:
    """Building size closest to history's, with the method that produced it.

    Starts from the building size (zero counts as missing). In order, a
    candidate replaces the current size when it is positive and strictly
    closer to history's size: the sector-use size (not for flex buildings that
    report office area), the rentable size if above 25% of the current size,
    and the park total (retail, or when history's building count is above 1 or
    unknown). Unlinked properties keep the building size, or take the first
    positive candidate when it is missing.
    """
    p = with_history(props, hist)
    size = F.when(F.col("size") > 0, F.col("size"))
    target = F.col("h_size")
    use = (
        F.when(F.col("letter") == "O", F.col("office_size"))
        .when(F.col("letter") == "I", F.col("industrial_size"))
        .when(F.col("letter") == "R", F.col("retail_size"))
    )
    flex_with_office = (F.col("letter") == "I") & (clean_code("subcategory") == "warehouse_flex") & F.coalesce(F.col("office_size") > 0, F.lit(False))
    park_ok = (F.col("letter") == "R") | F.coalesce(F.col("h_bldgs") > 1, F.lit(True))
    p = p.withColumns({"_size": size, "_method": F.when(size.isNotNull(), F.lit("building"))})
    steps = [
        ("use", F.when(~flex_with_office, use)),
        ("rentable", F.when(F.coalesce(F.col("rentable_size") > 0.25 * F.col("_size"), F.col("_size").isNull()), F.col("rentable_size"))),
        ("park", F.when(park_ok, F.col("park_size"))),
    ]
    for name, cand in steps:
        take = F.when(target.isNotNull(), _closer(F.col("_size"), cand, target)).otherwise(
            F.col("_size").isNull() & F.coalesce(cand > 0, F.lit(False))
        )
        p = p.withColumns(
            {"_size": F.when(take, cand).otherwise(F.col("_size")), "_method": F.when(take, F.lit(name)).otherwise(F.col("_method"))}
        )
    return p.select("property_id", "realid", F.col("_size").alias("size"), F.col("_method").alias("size_method"), "h_size")


def split_retail_size(props: DataFrame, hist: DataFrame) -> DataFrame:
    """Anchor and non-anchor parts of a retail property's size.

    History's total and split are adopted when the property is linked and
    its size is within 5% of history's total (or missing, outside a park). In a
    sized park both history parts must be positive, elsewhere either. Otherwise
    the whole size goes to the property's anchor class and the other part is 0.
    ``props`` carries ``size`` (chosen) and ``anchor``.
    """
    p = with_history(props, hist)
    in_park = F.coalesce(F.col("park_size") > 0, F.lit(False))
    close = F.coalesce(F.abs(F.col("size") - F.col("h_size")) <= SPLIT_TOLERANCE * F.col("h_size"), F.lit(False))
    missing_ok = ~in_park & F.col("size").isNull()
    parts_ok = F.when(
        in_park,
        F.coalesce((F.col("h_a_size") > 0) & (F.col("h_n_size") > 0), F.lit(False)),
    ).otherwise(F.coalesce((F.col("h_a_size") > 0) | (F.col("h_n_size") > 0), F.lit(False)))
    adopt = F.col("realid").isNotNull() & F.col("h_size").isNotNull() & (close | missing_ok) & parts_ok
    anchor = F.coalesce(F.col("anchor"), F.lit(False))
    return p.select(
        "property_id",
        F.when(adopt, F.col("h_size")).otherwise(F.col("size")).alias("size"),
        F.when(adopt, F.col("h_a_size")).when(anchor, F.col("size")).when(F.col("size").isNotNull(), F.lit(0.0)).alias("a_size"),
        F.when(adopt, F.col("h_n_size")).when(~anchor, F.col("size")).when(F.col("size").isNotNull(), F.lit(0.0)).alias("n_size"),
        F.when(adopt, F.lit("history")).otherwise(F.lit("anchor_class")).alias("split_method"),
    )


def propagate_park_links(props: DataFrame, first_year: int = 2021) -> DataFrame:
    """Unlinked older properties inherit from a linked sibling in the same park.

    A donor is a linked property of the same park key and sector whose park has
    a size; the donor with the smallest property id is used. A receiver is
    unlinked, built before ``first_year`` or of unknown year, and has an
    in-sector or blank space type (``in_sector``). It takes the donor's
    history id, metro, submarket and park size, and the donor's retail type
    when its own is missing.
    """
    donors = first_per_key(
        props.filter(F.col("realid").isNotNull() & F.col("park_key").isNotNull() & F.coalesce(F.col("park_size") > 0, F.lit(False))),
        ["letter", "park_key"],
        ["property_id"],
        ["property_id", "realid", "metro", "submarket", "park_size", "retail_type"],
    ).select(
        "letter",
        "park_key",
        F.col("property_id").alias("from_property_id"),
        F.col("realid").alias("d_realid"),
        F.col("metro").alias("d_metro"),
        F.col("submarket").alias("d_submarket"),
        F.col("park_size").alias("d_size"),
        F.col("retail_type").alias("d_retail_type"),
    )
    older = F.coalesce(F.col("year_built") < first_year, F.lit(True))
    receivers = props.filter(F.col("realid").isNull() & F.col("park_key").isNotNull() & older & F.coalesce(F.col("in_sector"), F.lit(True)))
    return receivers.join(donors, ["letter", "park_key"]).select(
        "property_id",
        "from_property_id",
        F.col("d_realid").alias("realid"),
        F.col("d_metro").alias("metro"),
        F.col("d_submarket").alias("submarket"),
        F.col("d_size").alias("size"),
        F.coalesce(blank_to_null("retail_type"), F.col("d_retail_type")).alias("retail_type"),
    )


def resolve_many_to_one(props: DataFrame, hist: DataFrame) -> DataFrame:
    """Decide which of several feed properties sharing one entity stay.

    Per entity with more than one property: unfinished properties drop; then
    properties linked only through their direct id drop when a list link
    exists and no park link does. If the remaining summed size exceeds
    history's size by more than 1,000, properties of an off-sector category
    drop and the group is retested against history + 5,000 and 10%. A group
    still too big drops entirely; otherwise its members stay and the entity
    takes the summed size.

    ``props``: property_id, entity_id, letter, realid, size, building_status,
    category, method ('single', 'claimed', 'direct_id', 'first_listed',
    'park'). Returns (entity_id, property_id, keep, reason, entity_size).
    """
    shared = props.groupBy("letter", "entity_id").agg(F.count_distinct("property_id").alias("_n")).filter(F.col("_n") > 1)
    p = props.join(shared.drop("_n"), ["letter", "entity_id"], "left_semi").join(hist.select("realid", "h_size"), "realid", "left")
    unfinished = ~F.coalesce(lower_trim("building_status") == "existing", F.lit(False))
    p = p.withColumn("reason", F.when(unfinished, F.lit("unfinished")))
    flags = p.filter(F.col("reason").isNull()).groupBy("letter", "entity_id").agg(
        F.count_if(F.col("method").isin("single", "claimed", "first_listed")).alias("_list"),
        F.count_if(F.col("method") == "park").alias("_park"),
    )
    p = p.join(flags, ["letter", "entity_id"], "left")
    direct_only = (F.col("method") == "direct_id") & (F.coalesce(F.col("_list"), F.lit(0)) > 0) & (F.coalesce(F.col("_park"), F.lit(0)) == 0)
    p = p.withColumn("reason", F.when(F.col("reason").isNull() & direct_only, F.lit("direct_id_only")).otherwise(F.col("reason")))

    def totals(df: DataFrame, name: str) -> DataFrame:
        return df.filter(F.col("reason").isNull()).groupBy("letter", "entity_id").agg(F.sum("size").alias(name))

    p = p.join(totals(p, "_sum1"), ["letter", "entity_id"], "left")
    too_big_1 = F.coalesce(F.col("_sum1") > F.col("h_size") + 1000, F.lit(False))
    in_sector_cat = F.lit(False)
    for letter, preset in SECTORS.items():
        in_sector_cat = F.when(F.col("letter") == letter, clean_code("category").isin(*preset.categories)).otherwise(in_sector_cat)
    off_sector = ~F.coalesce(in_sector_cat, F.lit(False))
    p = p.withColumn("reason", F.when(F.col("reason").isNull() & too_big_1 & off_sector, F.lit("off_sector")).otherwise(F.col("reason")))
    p = p.join(totals(p, "_sum2"), ["letter", "entity_id"], "left")
    limit = F.greatest(F.col("h_size") + 5000, F.col("h_size") * 1.1)
    too_big_2 = too_big_1 & F.coalesce(F.col("_sum2") > limit, F.lit(False))
    p = p.withColumn("reason", F.when(F.col("reason").isNull() & too_big_2, F.lit("group_too_big")).otherwise(F.col("reason")))
    return p.select(
        "letter",
        "entity_id",
        "property_id",
        F.col("reason").isNull().alias("keep"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("_sum2")).alias("entity_size"),
    )
