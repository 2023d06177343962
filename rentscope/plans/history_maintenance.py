"""Queries of the history-maintenance stage: month-over-month change, snapshot
upkeep and storage, survivorship, merging, export and new construction.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.contracts import HISTORY_CONTRACT, SIZE_COLUMN, StopCondition
from rentscope.operators import history as H
from rentscope.operators import maintenance as M
from rentscope.plans.history_checks import CHECK_TYPES_SQL
from rentscope.plans.feed_linkage import _month_rows, link_properties
from rentscope.settings import DEFAULT_PERIOD, Period, sector
from rentscope.sources import store
from rentscope.sources.feed import ingest_feed
from rentscope.sources.tables import materialize, read_table


def diff_periods(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Changes between the feed of month M and the feed of month M-1."""
    p = Period.parse(period)
    listings = read_table(spark, root, "listings")
    current, _ = ingest_feed(listings, p, list(M.DIFF_FIELDS))
    previous, _ = ingest_feed(listings, p.shift(-1), list(M.DIFF_FIELDS))
    return M.diff_periods(current, previous, p)


DIFF_PERIODS_SQL = """
with u as (select distinct space_id, loaded_at, lower(trim(status)) status,
    nullif(case when regexp_matches(trim(property_id), '^\\{\\s*"\\$oid"\\s*:')
       then trim(regexp_extract(trim(property_id), '^\\{\\s*"\\$oid"\\s*:\\s*"([^"]*)"\\s*\\}$', 1))
       else trim(property_id) end, '') pid,
    available_size, ask_min, ask_max, is_sublease, rent_basis, lease_expense, free_months, term_months, commission_pct, tax_amount
  from listings),
r as (select *, date_trunc('month', loaded_at) m,
    row_number() over (partition by space_id, date_trunc('month', loaded_at) order by loaded_at desc, status asc nulls last) rn
  from u where pid is not null),
cur as (select * from r where rn = 1 and m = timestamp '2022-07-01'),
prev as (select * from r where rn = 1 and m = timestamp '2022-06-01'),
j as (select coalesce(c.space_id, p.space_id) space_id, c.space_id is not null in_c, p.space_id is not null in_p,
    [{'f': 'available_size', 'o': trim(p.available_size::varchar), 'n': trim(c.available_size::varchar)},
     {'f': 'ask_min', 'o': trim(p.ask_min), 'n': trim(c.ask_min)},
     {'f': 'ask_max', 'o': trim(p.ask_max), 'n': trim(c.ask_max)},
     {'f': 'status', 'o': p.status, 'n': c.status},
     {'f': 'is_sublease', 'o': p.is_sublease::varchar, 'n': c.is_sublease::varchar},
     {'f': 'rent_basis', 'o': trim(p.rent_basis), 'n': trim(c.rent_basis)},
     {'f': 'lease_expense', 'o': p.lease_expense::varchar, 'n': c.lease_expense::varchar},
     {'f': 'free_months', 'o': p.free_months::varchar, 'n': c.free_months::varchar},
     {'f': 'term_months', 'o': p.term_months::varchar, 'n': c.term_months::varchar},
     {'f': 'commission_pct', 'o': p.commission_pct::varchar, 'n': c.commission_pct::varchar},
     {'f': 'tax_amount', 'o': p.tax_amount::varchar, 'n': c.tax_amount::varchar}] vals
  from cur c full outer join prev p on c.space_id = p.space_id),
f as (select space_id, in_c, in_p, unnest(vals, recursive := true) from j)
select space_id, 'new' change, null field, null old_value, null new_value from j where not in_p
union all select space_id, 'removed', null, null, null from j where not in_c
union all select space_id, 'changed', f, o, n from f where in_c and in_p and o is distinct from n
union all select space_id, 'leased_removed', 'status', o, n from f
  where in_c and in_p and f = 'status' and coalesce(o = 'leased', false) and not coalesce(n = 'leased', false)
"""


def detect_relinks(spark: SparkSession, root: str, sector_letter: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Entities whose feed property changed since the last stored snapshot."""
    p = Period.parse(period)
    letter = sector(sector_letter).letter
    lp = link_properties(_month_rows(spark, root, p), read_table(spark, root, "survey_history"), letter)
    current = lp.keys.filter("linked").select("entity_id", "property_id")
    prior = M.prior_snapshot(read_table(spark, root, "snapshots"), letter, p).select("entity_id", "property_id")
    return M.detect_relinks(current, prior)


def revalidate_snapshots(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Past net-new snapshot entities that are no longer eligible."""
    return M.revalidate_snapshots(read_table(spark, root, "snapshots"), read_table(spark, root, "properties"), Period.parse(period))


REVALIDATE_SNAPSHOTS_SQL = """
with s as (select * from snapshots where not linked and period < date '2022-07-01'),
j as (select s.sector, s.entity_id, s.period, p.property_id is not null known,
    lower(trim(p.building_status)) st, lower(trim(p.category)) cat, lower(trim(p.subcategory)) sub,
    lower(trim(p.retail_center_type)) ctr, p.is_condo, p.owner_occupied
  from s left join properties p using (property_id)),
r as (select *, case
    when not known then 'not_in_master'
    when not coalesce(st = 'existing', false) then 'not_existing'
    when not coalesce(case sector when 'O' then cat in ('office', 'government') when 'I' then cat in ('industrial', 'life_science')
                      when 'R' then cat = 'retail' else false end, false) then 'wrong_category'
    when sector = 'R' and (coalesce(ctr <> '', false) or sub is null) then 'retail_center'
    when coalesce(is_condo, false) then 'condo'
    when coalesce(owner_occupied, false) then 'owner_occupied' end reason from j)
select sector, entity_id, arg_min(reason, period) filter (where reason is not null) reason, min(period) first_period
from r group by sector, entity_id having count(reason) > 0
"""


def harmonize_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows with structural values made constant per entity."""
    out = M.harmonize_snapshots(read_table(spark, root, "snapshots"))
    return out.select("sector", "entity_id", "period", "propname", "year", "size")


HARMONIZE_SNAPSHOTS_SQL = """
with g as (select sector, entity_id,
    count(distinct propname) np, max(propname) op, arg_max_null(propname, (period, survdate, propname is not null, coalesce(propname, ''))) wp,
    count(distinct year) ny, max(year) oy, arg_max_null(year, (period, survdate, year is not null, coalesce(year, 0))) wy,
    count(distinct size) ns, max(size) os, arg_max_null(size, (period, survdate, size is not null, coalesce(size, 0))) ws
  from snapshots group by sector, entity_id)
select s.sector, s.entity_id, s.period,
  case when np > 1 then wp else op end propname,
  case when ny > 1 then wy else oy end as "year",
  case when ns > 1 then ws else os end as "size"
from snapshots s join g using (sector, entity_id)
"""


def _survivorship_inputs(spark: SparkSession, root: str, p: Period) -> tuple[DataFrame, DataFrame]:
    snaps = read_table(spark, root, "snapshots").filter(F.col("period") == F.lit(p.first_day))
    new_rows = snaps.select(
        F.col("sector"), "entity_id", "survdate", "propname", "size", "year", "metcode", F.col("subid").cast("double").alias("subid")
    )
    hist = H.sentinel_to_null(read_table(spark, root, "survey_history")).select(
        F.upper(F.trim("sector")).alias("sector"),
        F.expr("substring(trim(realid), 2)").alias("entity_id"),
        "survdate",
        "propname",
        F.coalesce(F.col("size"), F.col("ind_size"), F.col("tot_size")).alias("size"),
        "year",
        F.trim("metcode").alias("metcode"),
        "subid",
    )
    return new_rows, hist


def apply_survivorship(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """New rows of the period and the history rows they rewrite, side by side."""
    p = Period.parse(period)
    new_rows, hist = _survivorship_inputs(spark, root, p)
    out = None
    for letter in ("O", "I", "R"):
        n = new_rows.filter(F.col("sector") == letter).drop("sector")
        h = hist.filter(F.col("sector") == letter).drop("sector")
        new_out, hist_out = M.apply_survivorship(n, h)
        part = new_out.withColumn("side", F.lit("new")).unionByName(hist_out.withColumn("side", F.lit("history")))
        out = part if out is None else out.unionByName(part)
    return out.select("side", "entity_id", "survdate", "propname", "size", "year", "metcode", "subid")


def merge_sector(history: DataFrame, snapshots: DataFrame, letter: str, period: Period) -> DataFrame:
    """Full history of a sector as of a period: its survey history, the harmonised
    snapshots of earlier periods, and the period's own snapshot, with every history column.

    Both kinds of snapshots are aligned with everything before them as the column
    contract says, and the rows that they rewrite stay rewritten. Snapshots of
    later periods take no part, so an old month can be run again. ``origin``
    tells where a row came from.
    """
    columns = [c for c in HISTORY_CONTRACT if c not in ("realid", "sector")]
    rows = H.sentinel_to_null(H.sector_rows(history, letter)).select(
        F.expr("substring(trim(realid), 2)").alias("entity_id"),
        *[F.trim(c).alias(c) if c == "metcode" else c if c in history.columns else F.lit(None).cast(HISTORY_CONTRACT[c].type).alias(c) for c in columns],
        F.lit("history").alias("origin"),
    )
    known = snapshots.filter((F.col("sector") == letter) & (F.col("period") <= F.lit(period.first_day)))
    known = M.harmonize_snapshots(known)
    # A snapshot has one size and one rent, whatever the sector's history calls them.
    named = {SIZE_COLUMN[letter]: "size", "n_avrent" if letter == "R" else "avrent": "avrent"}
    taken = {c: named.get(c) or (c if c in known.columns and c not in named.values() else None) for c in columns}
    now = F.col("period") == F.lit(period.first_day)
    for part, origin in ((known.filter(~now), "snapshot"), (known.filter(now), "current")):
        part = part.select("entity_id", *[(F.col(source) if source else F.lit(None)).cast(HISTORY_CONTRACT[c].type).alias(c) for c, source in taken.items()], F.lit(origin).alias("origin"))
        new, rewritten = M.apply_survivorship(part, rows, tuple(HISTORY_CONTRACT.values()))
        rows = materialize(rows.join(part.select("entity_id").distinct(), "entity_id", "left_anti").unionByName(rewritten).unionByName(new))
    return rows.withColumn("realid", F.concat(F.lit(letter), F.col("entity_id")))


def merge_history(spark: SparkSession, root: str, sector_letter: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Full history of a sector: history, harmonised earlier snapshots and the
    current period, each aligned with survivorship and appended. Net-new
    entities that the property master no longer admits are left out."""
    p = Period.parse(period)
    snapshots = M.eligible_snapshots(read_table(spark, root, "snapshots"), read_table(spark, root, "properties"), p)
    return merge_sector(read_table(spark, root, "survey_history"), snapshots, sector(sector_letter).letter, p)


def refresh_history_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Survey history with the buildings' names, places and renovation years as the property master has them."""
    return M.refresh_attributes(read_table(spark, root, "survey_history"), read_table(spark, root, "snapshots"), read_table(spark, root, "properties"))


REFRESH_HISTORY_ATTRIBUTES_SQL = """
with newest as (select sector || entity_id realid, arg_min(property_id, (-epoch(period), property_id)) property_id
  from snapshots where linked group by 1),
m as (select newest.realid, name, address, city, county, state,
    try_cast(case when regexp_full_match(trim(split_part(zip, '-', 1)), '[0-9]+') then trim(split_part(zip, '-', 1)) end as double) zip,
    try_cast(case when regexp_full_match(trim(fips), '[0-9]+') then trim(fips) end as double) fips, lon, lat, year_renovated::double renovated
  from newest join properties using (property_id))
select h.* replace (
  case when trim(m.name) <> '' then m.name else h.propname end as propname,
  case when trim(m.address) <> '' then m.address else h.address end as address,
  case when trim(m.city) <> '' then m.city else h.city end as city,
  case when trim(m.county) <> '' then m.county else h.county end as county,
  case when trim(m.state) <> '' then m.state else h.state end as state,
  coalesce(m.zip, h.zip) as zip, coalesce(m.fips, h.fipscode) as fipscode, coalesce(m.lon, h.x) as x, coalesce(m.lat, h.y) as y,
  case when m.renovated is not null and (h.year is null or h.year = -1 or h.year < m.renovated) then m.renovated else h.renov end as renov)
from survey_history h left join m on m.realid = h.realid
"""


def snapshot_store_write(spark: SparkSession, root: str, sector_letter: str = "O", period: "Period | str" = DEFAULT_PERIOD, store_dir: str | None = None) -> DataFrame:
    """Write every stored snapshot, then the period again, and read the store back.

    The second write of the period replaces exactly that (sector, period)
    partition, so the read-back equals the input.
    """
    p = Period.parse(period)
    letter = sector(sector_letter).letter
    target = store_dir or store.scratch_path(spark, f"snapshot-store-{uuid.uuid4().hex}")
    snaps = read_table(spark, root, "snapshots")
    store.write_snapshot(snaps, target)
    store.write_snapshot(snaps.filter((F.col("sector") == letter) & (F.col("period") == F.lit(p.first_day))), target)
    return store.read_snapshots(spark, target).select("period", "sector", "entity_id", "property_id", "linked")


SNAPSHOT_STORE_WRITE_SQL = "select period, sector, entity_id, property_id, linked from snapshots"


def history_export_by_metro(spark: SparkSession, root: str, sector_letter: str = "O") -> DataFrame:
    """A sector's history in export layout for rows with a metro."""
    letter = sector(sector_letter).letter
    rows, _ = store.export_layout(H.sentinel_to_null(H.sector_rows(read_table(spark, root, "survey_history"), letter)))
    return rows


HISTORY_EXPORT_BY_METRO_SQL = """
select trim(metcode) metcode, realid, strftime(survdate, '%m/%d/%Y') survdate,
  case when avail = -1 then null else avail end avail, case when avrent = -1 then null else avrent end avrent
from survey_history where upper(trim(sector)) = 'O' and metcode is not null and trim(metcode) <> ''
"""


def feed_schema_validation(spark: SparkSession, root: str, sector_letter: str = "O") -> DataFrame:
    """Failed stop conditions (none when the month may be processed)."""
    letter = sector(sector_letter).letter
    return store.stop_conditions(read_table(spark, root, "listings"), read_table(spark, root, "survey_history"), letter)


FEED_SCHEMA_VALIDATION_SQL = (
    "select 'no_links' \"check\", '*' \"column\", 0::bigint \"value\" from listings "
    "having count_if(lower(trim(feed_sector)) = 'office' and (link_ids is not null or direct_id is not null)) = 0\n"
    "union all select \"check\", \"column\", n from (" + CHECK_TYPES_SQL + ")"
)


def assert_can_write(checks: DataFrame) -> None:
    """Stop before any write when a stop condition failed."""
    failed = checks.collect()
    if failed:
        raise StopCondition("stop conditions failed: " + ", ".join(f"{r['check']}:{r['column']}" for r in failed))


def size_new_construction(spark: SparkSession, root: str, sector_letter: str = "O") -> DataFrame:
    """Size and flex flag of every master building for a sector."""
    return M.size_new_construction(read_table(spark, root, "properties"), sector(sector_letter).letter)


SIZE_NEW_CONSTRUCTION_SQL = """
with a as (select *, coalesce(gross_size, case when rentable_size > 100 then rentable_size end) s0, false flex from properties),
b as (select *, case when coalesce(office_size > 0 and (gross_size is null or office_size <= gross_size), false) and not flex
  then office_size else s0 end s1 from a),
c as (select *, case when regexp_replace(lower(trim(category)), '\\s+', '_', 'g') = 'mixed_use' and retail_size is not null
  then s1 - retail_size else s1 end s2 from b)
select property_id, s2 size, flex from c
"""


def suppress_known_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Master buildings whose direct or list link is already a history id."""
    return M.suppress_known_buildings(read_table(spark, root, "properties"), read_table(spark, root, "survey_history"))


def _construction(spark: SparkSession, root: str, letter: str, p: Period) -> DataFrame:
    master = read_table(spark, root, "properties")
    known = M.suppress_known_buildings(master, read_table(spark, root, "survey_history"))
    present = read_table(spark, root, "snapshots").filter((F.col("sector") == letter) & (F.col("period") < F.lit(p.first_day))).select("property_id").distinct()
    return M.select_new_construction(master, known, present, read_table(spark, root, "geo"), letter, p)


def select_new_construction(spark: SparkSession, root: str, sector_letter: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Recently completed master buildings with their admission reason (null = admitted)."""
    return _construction(spark, root, sector(sector_letter).letter, Period.parse(period))


def synthesize_construction_rows(spark: SparkSession, root: str, sector_letter: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """History rows for the period's admitted new construction."""
    p = Period.parse(period)
    letter = sector(sector_letter).letter
    admitted = _construction(spark, root, letter, p).filter(F.col("reason").isNull())
    return M.synthesize_construction_rows(admitted, read_table(spark, root, "properties"), letter, p)
