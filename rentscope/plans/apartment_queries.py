"""Queries over apartment surveys, apartment history and unit mix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import apartments as A
from rentscope.settings import APARTMENT_CUTOVER, DEFAULT_PERIOD, Period
from rentscope.sources.tables import read_table

# The day after the last delivered survey in the sample tables; callers pass their own.
DEFAULT_AS_OF = dt.date(2022, 8, 15)


def _surveys(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "apt_surveys")


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def normalize_apartment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows with repaired direct ids and filled property ids."""
    return A.normalize_apartment_ids(_surveys(spark, root)).select("property_id", "direct_id", "survey_date")


NORMALIZE_APARTMENT_IDS_SQL = """
with a as (select *, nullif(regexp_replace(regexp_replace(trim(direct_id), '^L', 'A'), '-$', ''), '') d from apt_surveys)
select case when trim(property_id) is null or trim(property_id) = '' then d else trim(property_id) end property_id, d direct_id, survey_date from a
"""


def filter_survey_sources(spark: SparkSession, root: str, cutover=APARTMENT_CUTOVER) -> DataFrame:
    """Surveys kept by source and cutover date."""
    kept, _ = A.filter_survey_sources(_surveys(spark, root), _date(cutover))
    return kept.select("property_id", "survey_date", "source", "completed_at")


def filter_survey_sources_log(spark: SparkSession, root: str, cutover=APARTMENT_CUTOVER) -> DataFrame:
    """Properties left with only test or only early surveys."""
    _, log = A.filter_survey_sources(_surveys(spark, root), _date(cutover))
    return log


FILTER_SURVEY_SOURCES_SQL = """
select property_id, survey_date, s source, completed_at from (
  select *, case when trim(source) is null or trim(source) = '' then 'live' else lower(trim(source)) end s from apt_surveys)
where s in ('legacy', 'vendor', 'live') and survey_date >= date '2022-06-01'
"""


def filter_vendor_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Surveys without vendor rows of properties off the valid vendor list."""
    kept, _ = A.filter_vendor_surveys(_surveys(spark, root), read_table(spark, root, "vendor_ids"))
    return kept.select("property_id", "survey_date", "source")


FILTER_VENDOR_SURVEYS_SQL = """
select property_id, survey_date, source from apt_surveys a left join (select id from vendor_ids where valid) v on a.property_id = v.id
where not (coalesce(lower(trim(source)) = 'vendor', false) and direct_id is not null and v.id is null)
"""


def dedupe_same_day_surveys(spark: SparkSession, root: str) -> DataFrame:
    """One non-legacy survey per property and day."""
    s = _surveys(spark, root)
    return A.dedupe_same_day(s.filter(~A.is_legacy())).select("property_id", "survey_date", "completed_at", "ren1")


DEDUPE_SAME_DAY_SURVEYS_SQL = """
select property_id, survey_date, completed_at, ren1 from (
  select *, row_number() over (partition by property_id, survey_date order by completed_at desc nulls last,
    ren0 desc nulls last, ren1 desc nulls last, ren2 desc nulls last, ren3 desc nulls last, ren4 desc nulls last,
    vac0 desc nulls last, vac1 desc nulls last, vac2 desc nulls last, vac3 desc nulls last, vac4 desc nulls last) rn
  from apt_surveys where coalesce(lower(trim(source)) <> 'legacy', true)) where rn = 1
"""


def apartment_survey_intake(spark: SparkSession, root: str, cutover=APARTMENT_CUTOVER) -> DataFrame:
    """Source, vendor and same-day filters applied in order."""
    out, _ = A.survey_intake(_surveys(spark, root), read_table(spark, root, "vendor_ids"), _date(cutover))
    return out.select("property_id", "survey_date", "source", "completed_at")


APARTMENT_SURVEY_INTAKE_SQL = """
with a as (select *, case when trim(source) is null or trim(source) = '' then 'live' else lower(trim(source)) end s from apt_surveys),
b as (select * from a where s in ('legacy', 'vendor', 'live') and survey_date >= date '2022-06-01'),
c as (select b.* from b left join (select id from vendor_ids where valid) v on b.property_id = v.id
      where not (s = 'vendor' and direct_id is not null and v.id is null)),
d as (select *, row_number() over (partition by property_id, survey_date order by completed_at desc nulls last,
    ren0 desc nulls last, ren1 desc nulls last, ren2 desc nulls last, ren3 desc nulls last, ren4 desc nulls last,
    vac0 desc nulls last, vac1 desc nulls last, vac2 desc nulls last, vac3 desc nulls last, vac4 desc nulls last) rn
  from c where s <> 'legacy')
select property_id, survey_date, s source, completed_at from c where s = 'legacy'
union all select property_id, survey_date, s, completed_at from d where rn = 1
"""


def apartment_survey_intake_log(spark: SparkSession, root: str, cutover=APARTMENT_CUTOVER) -> DataFrame:
    """Properties left without surveys, with the step that removed them."""
    _, log = A.survey_intake(_surveys(spark, root), read_table(spark, root, "vendor_ids"), _date(cutover))
    return log


def filter_market_rate(spark: SparkSession, root: str) -> DataFrame:
    """Housing-type eligibility reason and total units per survey row."""
    out = A.filter_market_rate(_surveys(spark, root), read_table(spark, root, "apt_history"))
    return out.select("property_id", "survey_date", "reason", "total_units")


FILTER_MARKET_RATE_SQL = """
with h as (select distinct trim(id) hid from apt_history where id is not null),
a as (select s.*, lower(trim(housing_type)) ht, h.hid from apt_surveys s left join h on trim(s.direct_id) = h.hid),
r as (select *, case when coalesce(is_section_8, false) then 'section_8'
  when coalesce(is_condo and hid is null, false) then 'condo'
  when coalesce(ht = 'student', false) then 'student'
  when coalesce(ht in ('affordable', 'senior', 'mixed') and not coalesce(market_rate_units > 40, false), false) then 'affordable_or_senior' end reason from a)
select property_id, survey_date, reason,
  cast(case when reason is null and coalesce(ht in ('affordable', 'senior', 'mixed') and market_rate_units > 40, false) then market_rate_units else total_units end as integer) total_units
from r
"""


def filter_linked_or_new(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Link and completion eligibility reason per survey row."""
    out = A.filter_linked_or_new(_surveys(spark, root), read_table(spark, root, "apt_history"), Period.parse(period))
    return out.select("property_id", "survey_date", "reason")


FILTER_LINKED_OR_NEW_SQL = """
with h as (select distinct trim(id) hid from apt_history where id is not null),
a as (select s.*, nullif(trim(s.direct_id), '') d from apt_surveys s),
b as (select a.*, h.hid from a left join h on a.d = h.hid),
c as (select *, coalesce(starts_with(d, 'A'), false) la,
  coalesce(d is null and year_built >= 2021 and month_built is not null, false) rec from b)
select property_id, survey_date,
  case when not la and not rec then 'not_linked' when la and hid is null then 'not_in_history'
       when coalesce(year_built * 12 + month_built > 2022 * 12 + 7, false) then 'future_completion' end reason
from c
"""


UNIT_COLUMNS = tuple(f"units{i}" for i in A.BEDROOM_CLASSES) + ("total_units",)


def screen_new_apartments(spark: SparkSession, root: str) -> DataFrame:
    """Net-new properties rejected for a history link or for having no units."""
    return A.screen_new_apartments(_surveys(spark, root), read_table(spark, root, "apt_history"), UNIT_COLUMNS)


SCREEN_NEW_APARTMENTS_SQL = """
with n as (select * from apt_surveys where direct_id is null or trim(direct_id) = ''),
h as (select distinct trim(id) hid from apt_history where id is not null),
hit as (select distinct property_id from (select property_id, trim(unnest(string_split(link_ids, ','))) l from n) where l in (select hid from h)),
nu as (select property_id, bool_or(coalesce(units0 = 0, true) and coalesce(units1 = 0, true) and coalesce(units2 = 0, true)
   and coalesce(units3 = 0, true) and coalesce(units4 = 0, true) and coalesce(total_units = 0, true)) none from n group by property_id)
select nu.property_id, case when hit.property_id is not null then 'link_in_history' when none then 'no_units' end reason
from nu left join hit on nu.property_id = hit.property_id
where hit.property_id is not null or none
"""


def unify_multi_links(spark: SparkSession, root: str) -> DataFrame:
    """Surveys with shared direct ids re-keyed to one property, live rows dropped."""
    return A.unify_multi_links(_surveys(spark, root)).select("property_id", "direct_id", "survey_date", "source")


UNIFY_MULTI_LINKS_SQL = """
with sh as (select direct_id from apt_surveys where direct_id is not null and property_id is not null
            group by direct_id having count(distinct property_id) > 1),
k as (select a.*, sh.direct_id is not null shared from apt_surveys a left join sh using (direct_id)
      where not (sh.direct_id is not null and (source is null or trim(source) = ''))),
c as (select direct_id, property_id, count(*) n from k where shared and property_id is not null group by direct_id, property_id),
w as (select direct_id, arg_min(property_id, (-n, property_id)) winner from c group by direct_id)
select case when shared and winner is not null then winner else property_id end property_id, k.direct_id, survey_date, source
from k left join w using (direct_id)
"""


def validate_apartment_geography(spark: SparkSession, root: str) -> DataFrame:
    """Keep flag and collapsed submarket per survey row."""
    out = A.validate_geography(_surveys(spark, root), read_table(spark, root, "geo"))
    return out.select("property_id", "survey_date", "keep", "submarket")


VALIDATE_APARTMENT_GEOGRAPHY_SQL = """
with g as (select distinct trim(metro) m, submarket s from geo where upper(trim(sector)) = 'A' and live),
m as (select m, bool_or(s = 90) c from g group by m)
select a.property_id, a.survey_date,
  coalesce(m.m is not null and (a.submarket is null or exists (select 1 from g where g.m = m.m and g.s = a.submarket)), false) keep,
  case when coalesce(m.c, false) then 90 else a.submarket end submarket
from apt_surveys a left join m on trim(a.metro) = m.m
"""


def reconcile_year_built(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Year and month built reconciled with history for recent buildings."""
    out = A.reconcile_year_built(_surveys(spark, root), read_table(spark, root, "apt_history"), Period.parse(period))
    return out.select("property_id", "survey_date", "year_built", "month_built", "year_renovated", "diff")


def fill_within_group(spark: SparkSession, root: str) -> DataFrame:
    """Blank structural survey values filled from neighbouring surveys."""
    out = A.fill_within_group(_surveys(spark, root), "property_id", ["survey_date", "completed_at"], ["year_built", "floors", "status"])
    return out.select("property_id", "survey_date", "year_built", "floors", "status")


def derive_bathrooms(spark: SparkSession, root: str) -> DataFrame:
    """Bathroom count per unit-mix row."""
    return A.derive_bathrooms(read_table(spark, root, "unit_mix")).select("property_id", "spacetype", "survey_date", "bathrooms")


DERIVE_BATHROOMS_SQL = """
select property_id, spacetype, survey_date,
  case when coalesce(full_baths > 0, false) or f is not null then coalesce(full_baths, 0) + coalesce(f, 0) end bathrooms
from (select *, case when three_quarter_baths > 0 then 0.75 when quarter_baths > 0 then 0.25 when half_baths > 0 then 0.5 end f from unit_mix)
"""


def merge_duplicate_units(spark: SparkSession, root: str) -> DataFrame:
    """Unit rows with repeated same-day rows merged (not collapsed)."""
    out = A.merge_duplicate_units(read_table(spark, root, "unit_mix"))
    return out.select("property_id", "spacetype", "survey_date", "avg_rent", "vacant", "units", "sqftavg")


MERGE_DUPLICATE_UNITS_SQL = """
with u as (select * from unit_mix where coalesce(lower(trim(source)) <> 'legacy', true)),
d as (select property_id, spacetype, survey_date, avg(avg_rent) r, sum(vacant) v, sum(units) n, avg(sqftavg) q
      from u group by all),
nw as (select property_id, spacetype, {'n': n, 'q': q} m from (select *, row_number() over (partition by property_id, spacetype order by survey_date desc nulls last) rk from d) where rk = 1)
select u.property_id, u.spacetype, u.survey_date, d.r avg_rent, d.v vacant, cast(nw.m.n as bigint) units, nw.m.q sqftavg
from u left join d on u.property_id is not distinct from d.property_id and u.spacetype is not distinct from d.spacetype
  and u.survey_date is not distinct from d.survey_date
left join nw on u.property_id is not distinct from nw.property_id and u.spacetype is not distinct from nw.spacetype
"""


def stamp_new_construction(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Net-new surveys with single-survey additions dated the 15th."""
    return A.stamp_new_construction(_surveys(spark, root), Period.parse(period)).select("property_id", "survey_date", "added")


STAMP_NEW_CONSTRUCTION_SQL = """
with n as (select *, coalesce(lower(trim(source)) <> 'vendor', true) nv from apt_surveys where direct_id is null),
c as (select property_id, count(*) k from n where nv group by property_id)
select n.property_id, case when coalesce(c.k = 1 and nv, false) then date '2022-07-15' else survey_date end survey_date,
  coalesce(c.k = 1 and nv, false) added
from n left join c on n.property_id = c.property_id
"""


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Legacy survey counts per metro: history against output, with alerts."""
    return A.reconcile_counts(read_table(spark, root, "apt_history"), _surveys(spark, root))


RECONCILE_COUNTS_SQL = """
with h as (select metcode, count(*) hist_rows from apt_history where lower(trim(source)) = 'legacy' group by metcode),
o as (select metro metcode, count(*) out_rows from apt_surveys where lower(trim(source)) = 'legacy' group by metro),
j as (select coalesce(h.metcode, o.metcode) metcode, coalesce(hist_rows, 0) hist_rows, coalesce(out_rows, 0) out_rows
      from h full outer join o on h.metcode = o.metcode
      where coalesce(h.metcode, o.metcode) is not null)
select *, case when hist_rows <> 0 then abs(out_rows - hist_rows) / hist_rows end pct,
  coalesce((case when hist_rows <> 0 then abs(out_rows - hist_rows) / hist_rows end) > 0.5
    or ((case when hist_rows <> 0 then abs(out_rows - hist_rows) / hist_rows end) > 0.1 and hist_rows > 3000), false) alert
from j
"""


def apartment_feed_health(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily health checks of the apartment survey feed."""
    return A.feed_health(_surveys(spark, root), _date(as_of))


def unit_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Unit-mix history with -1 as null and trimmed keys."""
    u = read_table(spark, root, "unit_history")
    out = u.select(
        F.trim("propertyid").alias("propertyid"),
        "surveydate",
        F.lower(F.trim("spacetype")).alias("spacetype"),
        *[F.when(F.col(c) != -1, F.col(c)).alias(c) for c in ("units", "sqftavg", "averagerent", "vacant")],
    )
    return out.filter(F.col("propertyid").isNotNull() & F.col("surveydate").isNotNull())


UNIT_HISTORY_LOAD_SQL = """
select trim(propertyid) propertyid, surveydate, lower(trim(spacetype)) spacetype,
  case when units <> -1 then units end units, case when sqftavg <> -1 then sqftavg end sqftavg,
  case when averagerent <> -1 then averagerent end averagerent, case when vacant <> -1 then vacant end vacant
from unit_history where propertyid is not null and surveydate is not null
"""


def unit_types_absent_from_history(spark: SparkSession, root: str) -> DataFrame:
    """Unit types of refused vendor properties, and whether unit history knows them."""
    return A.check_unit_types(*[read_table(spark, root, t) for t in ("unit_mix", "unit_history", "vendor_ids")]).select(
        "property_id", "direct_id", "spacetype", "known", "units", "sqftavg", "property_kept"
    )


UNIT_TYPES_ABSENT_FROM_HISTORY_SQL = """
with a as (select nullif(regexp_replace(regexp_replace(trim(direct_id), '^L', 'A'), '-$', ''), '') direct_id, trim(property_id) p,
    coalesce(nullif(lower(trim(source)), ''), 'live') source, lower(trim(spacetype)) spacetype from unit_mix),
m as (select direct_id, source, spacetype, coalesce(nullif(p, ''), direct_id) property_id from a),
refused as (select property_id from m where source = 'vendor' and property_id not in (select id from vendor_ids where valid)),
h as (select trim(propertyid) direct_id, lower(trim(spacetype)) spacetype, surveydate, nullif(units, -1) units, nullif(sqftavg, -1) sqftavg from unit_history),
n as (select * from h qualify row_number() over (partition by direct_id, spacetype
    order by surveydate desc nulls last, units desc nulls last, sqftavg desc nulls last) = 1),
t as (select distinct property_id, direct_id, spacetype from m where source in ('legacy', 'live') and direct_id like 'A%'
    and property_id in (select property_id from refused) and direct_id in (select direct_id from h))
select t.*, n.direct_id is not null known, n.units, n.sqftavg,
  bool_or(n.direct_id is not null) over (partition by t.property_id, t.direct_id) property_kept
from t left join n using (direct_id, spacetype)
"""
