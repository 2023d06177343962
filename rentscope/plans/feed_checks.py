"""Queries of eligibility and feed consistency: which properties compete, which
spaces belong to a sector, and which listings contradict each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import cleaning as C
from rentscope.operators import eligibility as E
from rentscope.operators import linkage as L
from rentscope.plans.feed_linkage import _listings, _month_rows, link_properties
from rentscope.settings import DEFAULT_PERIOD, Period, sector
from rentscope.sources.tables import month_feed, read_table

_UNWRAP_SQL = """nullif(case when regexp_matches(trim(property_id), '^\\{\\s*"\\$oid"\\s*:')
       then trim(regexp_extract(trim(property_id), '^\\{\\s*"\\$oid"\\s*:\\s*"([^"]*)"\\s*\\}$', 1))
       else trim(property_id) end, '')"""

# Listings with unwrapped property ids, and the latest row per property.
_LATEST_SQL = f"""
l as (select * exclude (property_id), {_UNWRAP_SQL} property_id from listings),
lp as (select * from (select *, row_number() over (partition by property_id order by loaded_at desc, space_id) rn
                      from l where property_id is not null) where rn = 1)
"""


def filter_competitive(spark: SparkSession, root: str) -> DataFrame:
    """Rejection reason per property (null when it competes)."""
    rows = _listings(spark, root)
    return E.competitive_reason(L.latest_per_property(rows), rows.filter(F.col("property_id").isNotNull()))


def competitive_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejects of the competitive stage: (property_id, reason, stage)."""
    return filter_competitive(spark, root).filter(F.col("reason").isNotNull()).withColumn("stage", F.lit("competitive"))


FILTER_COMPETITIVE_SQL = f"""
with {_LATEST_SQL},
f as (select property_id, count(*) n, count_if(coalesce(space_owner_occupied, false)) t, count(space_owner_occupied) k
      from l where property_id is not null group by property_id)
select property_id, case
  when case when lower(trim(building_status)) is null or lower(trim(building_status)) = '' then link_ids is null
            else lower(trim(building_status)) <> 'existing' end then 'unfinished'
  when coalesce(lower(trim(category)) = 'land', false) then 'land'
  when coalesce(property_owner_occupied, false) and (t = n or k = 0) then 'owner_occupied' end reason
from lp join f using (property_id)
"""


def filter_space_types(spark: SparkSession, root: str, sector_letter: str = "O") -> DataFrame:
    """Keep flag of every listing for a sector's space types."""
    flagged, _ = E.filter_space_types(_listings(spark, root), sector(sector_letter))
    return flagged.select("space_id", "property_id", "keep")


def properties_without_sector_space(spark: SparkSession, root: str, sector_letter: str = "O") -> DataFrame:
    """Properties whose listings are all outside the sector's space types."""
    _, emptied = E.filter_space_types(_listings(spark, root), sector(sector_letter))
    return emptied


FILTER_SPACE_TYPES_SQL = f"""
with {_LATEST_SQL}
select space_id, property_id, coalesce(st is null or st = 'office', false) keep
from (select space_id, property_id, case when regexp_replace(lower(trim(space_type)), '\\s+', '_', 'g') in ('', 'na', '--', 'none') then null
  else regexp_replace(lower(trim(space_type)), '\\s+', '_', 'g') end st from l)
"""


def null_double_sublets(spark: SparkSession, root: str) -> DataFrame:
    """Availability per listing, nulled for properties double-counting sublets."""
    rows = _listings(spark, root)
    out = E.null_double_sublets(rows, L.latest_per_property(rows.filter(F.col("property_id").isNotNull())))
    return out.select("space_id", "property_id", "available", "flagged")


NULL_DOUBLE_SUBLETS_SQL = f"""
with {_LATEST_SQL},
f as (select property_id, count_if(is_sublease) s, count_if(not is_sublease) d, sum(available_size) tot
      from l where property_id is not null group by property_id),
b as (select property_id, coalesce(s > 0 and d > 0 and tot > lp.size, false) flagged from f join lp using (property_id))
select l.space_id, l.property_id, case when flagged then null else l.available_size end available, coalesce(flagged, false) flagged
from l left join b on l.property_id = b.property_id
"""


def infer_leased_rows(spark: SparkSession, root: str, sector_letter: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Synthetic leased rows for linked properties listed only with off-sector space."""
    preset = sector(sector_letter)
    rows = _month_rows(spark, root, period)
    lp = link_properties(rows, read_table(spark, root, "survey_history"), preset.letter)
    props = lp.props.select("property_id", "size").join(lp.links.select("property_id", "realid", "ambiguous"), "property_id")
    return E.infer_leased_rows(rows, props, preset)


def admit_net_new(spark: SparkSession, root: str, sector_letter: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Admission reason of every unlinked property of the month's feed."""
    p = Period.parse(period)
    preset = sector(sector_letter)
    lp = link_properties(_month_rows(spark, root, p), read_table(spark, root, "survey_history"), preset.letter)
    geo = L.resolve_geography(lp.props, lp.links, lp.newest)
    unlinked = lp.props.drop("metro", "submarket").join(lp.links.filter(F.col("realid").isNull()).select("property_id"), "property_id")
    return E.admit_net_new(unlinked.join(geo, "property_id", "left"), read_table(spark, root, "geo"), preset, p)


def find_colocated_properties(spark: SparkSession, root: str) -> DataFrame:
    """Distinct properties sharing coordinates at five decimals."""
    return E.find_colocated(_listings(spark, root))


FIND_COLOCATED_PROPERTIES_SQL = f"""
with {_LATEST_SQL},
p as (select distinct property_id, round(lon, 5) lon5, round(lat, 5) lat5 from l
      where lon is not null and lat is not null and property_id is not null),
s as (select lon5, lat5, count(*) n from p group by lon5, lat5 having count(*) > 1)
select property_id, lon5, lat5, n from p join s using (lon5, lat5)
"""


def find_duplicate_spaces(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Repeated spaces within a property in the month's deliveries."""
    rows = L.with_clean_keys(month_feed(read_table(spark, root, "listings"), Period.parse(period)))
    return E.find_duplicate_spaces(rows).select("property_id", "title", "floor", "suite", "available_size", "n")


FIND_DUPLICATE_SPACES_SQL = f"""
with {_LATEST_SQL}
select property_id, trim(title) title, floor, suite, available_size, count(distinct space_id) n
from l where loaded_at >= timestamp '2022-07-01' and loaded_at < timestamp '2022-08-01'
  and (floor is not null or suite is not null)
group by property_id, trim(title), floor, suite, available_size having count(distinct space_id) > 1
"""


def check_completion_year(spark: SparkSession, root: str) -> DataFrame:
    """Existing buildings whose completion year matches neither built nor renovated year."""
    return E.check_completion_year(L.latest_per_property(_listings(spark, root)))


CHECK_COMPLETION_YEAR_SQL = f"""
with {_LATEST_SQL}
select property_id, cast(year(completion_date) as integer) completion_year, year_built, year_renovated from lp
where lower(trim(building_status)) = 'existing' and completion_date is not null
  and not coalesce(year(completion_date) = year_built, false) and not coalesce(year(completion_date) = year_renovated, false)
"""


def audit_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Retail anchor-consistency findings per property."""
    rows = _listings(spark, root).filter(L.sector_letter("feed_sector") == "R")
    props = C.classify_anchor(L.latest_per_property(rows))
    return E.audit_anchors(props, rows.filter(F.col("property_id").isNotNull()))
