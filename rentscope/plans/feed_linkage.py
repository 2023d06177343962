"""Queries of the feed ingest and record-linkage stage.

The month's feed is ingested (latest delivery per space), direct ids shared
by several buildings are cleared, and every feed property is linked to at most
one history id of its sector, placed in a metro and submarket and given an
entity key and subtype.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.text import blank_to_null, clean_code
from rentscope.operators import cleaning as C
from rentscope.operators import linkage as L
from rentscope.operators import sizing as Z
from rentscope.operators.common import first_per_key
from rentscope.operators.quality import STRUCTURE_COLUMNS
from rentscope.settings import DEFAULT_PERIOD, Period, SECTORS, sector
from rentscope.sources.feed import ingest_feed
from rentscope.sources.tables import materialize, read_table


def listing_feed_ingest(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """The month's feed: one row per space from its latest delivery."""
    columns = ["space_id", "property_id", "survey_date", "loaded_at", "category", "status", "available_size"]
    feed, _ = ingest_feed(read_table(spark, root, "listings"), Period.parse(period), columns)
    return feed.select(*columns)


def listing_feed_quarantine(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Rows of the month's deliveries set aside for a missing property id."""
    _, quarantine = ingest_feed(read_table(spark, root, "listings"), Period.parse(period))
    return quarantine.select("space_id", "loaded_at", "reason")


LISTING_FEED_INGEST_SQL = """
with m as (select distinct * from listings
           where loaded_at >= timestamp '2022-07-01' and loaded_at < timestamp '2022-08-01'),
c as (select *, nullif(case when regexp_matches(trim(property_id), '^\\{\\s*"\\$oid"\\s*:')
       then trim(regexp_extract(trim(property_id), '^\\{\\s*"\\$oid"\\s*:\\s*"([^"]*)"\\s*\\}$', 1))
       else trim(property_id) end, '') pid from m),
r as (select *, row_number() over (partition by space_id order by loaded_at desc, lower(trim(status)) asc nulls last) rn
      from c where pid is not null)
select space_id, pid property_id, survey_date, loaded_at, lower(trim(category)) category,
  lower(trim(status)) status, available_size
from r where rn = 1
"""


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return L.with_clean_keys(read_table(spark, root, "listings"))


def screen_shared_direct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Direct ids claimed by several finished properties, all cleared."""
    return L.screen_shared_direct_ids(_listings(spark, root))


SCREEN_SHARED_DIRECT_IDS_SQL = """
with l as (select nullif(case when regexp_matches(d, '^[OI]') then left(d, length(d) - 1) else d end, '') direct_id,
    nullif(case when regexp_matches(trim(property_id), '^\\{\\s*"\\$oid"\\s*:')
       then trim(regexp_extract(trim(property_id), '^\\{\\s*"\\$oid"\\s*:\\s*"([^"]*)"\\s*\\}$', 1))
       else trim(property_id) end, '') property_id,
    nullif(trim(park), '') park, lower(trim(building_status)) bs
  from (select *, replace(trim(direct_id), '-', '') d from listings))
select direct_id, count(distinct property_id) claimants,
  count(distinct park) > 1 or count(distinct park) = 0 spans_parks, true cleared
from l where direct_id is not null and property_id is not null and (bs is null or bs = 'existing')
group by direct_id having count(distinct property_id) > 1
"""


@dataclass
class LinkedProperties:
    """One row per feed property with its link decision and entity key; ``newest`` are history's newest surveys."""

    props: DataFrame
    links: DataFrame
    keys: DataFrame
    history: DataFrame
    newest: DataFrame


# History columns that are read from the newest survey only.
NEWEST_COLUMNS = ["address", "phase", "a_size", "n_size", *STRUCTURE_COLUMNS]


# Listing columns that describe the space, not the building; left out of property rows.
SPACE_COLUMNS = frozenset(
    "match_id survey_date is_anchor space_owner_occupied is_sublease is_vacant title floor suite available_size "
    "space_industrial_size space_office_size available_date vacate_date ask_min ask_max contract_min contract_max "
    "ask_period ask_unit contract_period contract_unit expense_period expense_unit cam_period cam_unit rent_basis "
    "occupancy_expense lease_expense cam tax_amount tax_year free_months allowance term_months commission_pct "
    "commission_text term_text".split()
)


def property_frame(rows: DataFrame, letter: str | None = None) -> DataFrame:
    """Latest row per property with the building columns linkage needs.

    ``letter`` fixes the sector; otherwise each property's sector comes from
    its ``feed_sector``. Shared direct ids are cleared first. Space-level
    columns (rents, free text) are not carried into property rows.
    """
    shared = L.screen_shared_direct_ids(rows)
    raw = rows.withColumns({"direct_id_raw": F.col("direct_id"), "link_ids_raw": blank_to_null("link_ids")})
    # The latest row of each direct id comes first: few rows are left to clear, and the choice stays the same.
    latest = L.latest_per_property(raw, [c for c in raw.columns if c not in SPACE_COLUMNS], within=("direct_id",))
    props = L.latest_per_property(L.clear_direct_ids(latest, shared))
    sector_col = F.lit(letter) if letter else L.sector_letter("feed_sector")
    return props.withColumn("letter", sector_col)


def link_properties(rows: DataFrame, history: DataFrame, letter: str | None = None) -> LinkedProperties:
    """Property frame, link decisions and entity keys, each materialised once:
    every later stage reads them several times."""
    props = property_frame(rows, letter)
    sector_props = materialize(props.filter(F.col("letter").isNotNull()))
    newest = materialize(L.newest_surveys(history, NEWEST_COLUMNS))
    links = materialize(L.resolve_links(sector_props, newest))
    keys = materialize(L.assign_entity_keys(links, newest))
    return LinkedProperties(sector_props, links, keys, history, newest)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_history")


def _month_rows(spark: SparkSession, root: str, period: "Period | str") -> DataFrame:
    feed, _ = ingest_feed(read_table(spark, root, "listings"), Period.parse(period))
    return L.with_clean_keys(feed)


def resolve_history_links(spark: SparkSession, root: str, sector_letter: str = "O") -> DataFrame:
    """One history id (or none) per property for a sector."""
    letter = sector(sector_letter).letter
    lp = link_properties(_listings(spark, root), _history(spark, root), letter)
    return lp.links.select("property_id", "realid", "ambiguous")


def resolve_geography(spark: SparkSession, root: str, sector_letter: str = "O") -> DataFrame:
    """Metro and submarket per property, preferring history's value among the options."""
    letter = sector(sector_letter).letter
    lp = link_properties(_listings(spark, root), _history(spark, root), letter)
    return L.resolve_geography(lp.props, lp.links, lp.newest)


def diagnose_unlinked(spark: SparkSession, root: str, sector_letter: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Why each unlinked property of a sector has no history id."""
    letter = sector(sector_letter).letter
    lp = link_properties(_listings(spark, root), _history(spark, root), letter)
    out = L.diagnose_unlinked(lp.props, lp.links, lp.newest, Period.parse(period).year)
    return out.filter(F.col("reason") != "recent_construction")


def feed_link_decisions(spark: SparkSession, root: str, sector_letter: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Link outcome per property of the month's feed: history id or reason."""
    p = Period.parse(period)
    letter = sector(sector_letter).letter
    lp = link_properties(_month_rows(spark, root, p), _history(spark, root), letter)
    reasons = L.diagnose_unlinked(lp.props, lp.links, lp.newest, p.year)
    return lp.links.join(reasons, "property_id", "left").select(
        "property_id", "realid", "ambiguous", F.when(F.col("realid").isNull(), F.col("reason")).alias("reason")
    )


def assign_entity_keys(spark: SparkSession, root: str, sector_letter: str = "O") -> DataFrame:
    """Entity id, linked flag and phase per property."""
    letter = sector(sector_letter).letter
    lp = link_properties(_listings(spark, root), _history(spark, root), letter)
    return lp.keys.select("property_id", "entity_id", "linked", "phase")


def entity_attributes(lp: LinkedProperties) -> DataFrame:
    """Per (letter, entity_id): realid and the latest listing attributes of its properties."""
    props = lp.props.join(lp.keys.select("property_id", "realid", "entity_id"), "property_id")
    return first_per_key(
        props,
        ["letter", "entity_id"],
        [("loaded_at", "desc"), "space_id"],
        ["realid", "occupancy_type", "subcategory", "office_size", "size", "retail_type", "property_id"],
    )


def assign_subtype(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Subtype code per entity of the month's feed (sector from feed_sector)."""
    lp = link_properties(_month_rows(spark, root, period), _history(spark, root))
    return L.assign_subtype(entity_attributes(lp), lp.history).select("entity_id", "subtype")


def choose_building_size(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Chosen building size and method per property of the month's feed."""
    lp = link_properties(_month_rows(spark, root, period), _history(spark, root))
    sized = Z.choose_building_size(lp.props.join(lp.links.select("property_id", "realid"), "property_id", "left"), Z.history_sizes(lp.newest))
    return sized.select("property_id", "realid", "size", "size_method", "h_size")


def split_retail_size(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Anchor and non-anchor size parts per retail property of the month's feed."""
    lp = link_properties(_month_rows(spark, root, period), _history(spark, root))
    return retail_split(lp)


def retail_split(lp: LinkedProperties) -> DataFrame:
    hist = Z.history_sizes(lp.newest)
    props = lp.props.filter(F.col("letter") == "R").join(lp.links.select("property_id", "realid"), "property_id", "left")
    sized = Z.choose_building_size(props, hist).select("property_id", F.col("size").alias("_chosen"))
    anchored = C.classify_anchor(props).join(sized, "property_id").withColumn("size", F.col("_chosen"))
    return Z.split_retail_size(anchored, hist)


def propagate_park_links(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Unlinked older properties that inherit a link from a linked sibling in their park."""
    lp = link_properties(_month_rows(spark, root, period), _history(spark, root))
    geo = L.resolve_geography(lp.props, lp.links, lp.newest)
    props = (
        C.clean_postal_codes(lp.props.drop("metro", "submarket"))
        .join(lp.links.select("property_id", "realid"), "property_id", "left")
        .join(geo, "property_id", "left")
        .withColumn("in_sector", _in_sector_space())
    )
    return Z.propagate_park_links(props)


def _in_sector_space():
    st = clean_code("space_type")
    expr = F.lit(None).cast("boolean")
    for letter, preset in SECTORS.items():
        expr = F.when(F.col("letter") == letter, st.isNull() | st.isin(*preset.space_types)).otherwise(expr)
    return expr


def resolve_many_to_one(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Keep or drop decision per property of entities claimed by several feed properties."""
    lp = link_properties(_month_rows(spark, root, period), _history(spark, root))
    hist = Z.history_sizes(lp.newest)
    base = lp.props.join(lp.links.select("property_id", "realid", "method"), "property_id").join(
        lp.keys.select("property_id", "entity_id"), "property_id"
    )
    sized = Z.choose_building_size(base, hist).select("property_id", F.col("size").alias("_chosen"))
    props = base.join(sized, "property_id").withColumn("size", F.col("_chosen")).filter(F.col("realid").isNotNull())
    return Z.resolve_many_to_one(props, hist).select("entity_id", "property_id", "keep", "reason", "entity_size")
