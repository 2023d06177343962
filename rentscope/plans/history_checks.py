"""Queries over the commercial survey history: load, repair, domains, ranges,
coverage and data-quality checks.

Each query reads the tables under ``root``; ``sector`` is the history letter
(O office, I industrial, R retail).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.contracts import HISTORY_COLUMNS, StopCondition
from rentscope.operators import history as H
from rentscope.settings import DEFAULT_PERIOD, Period
from rentscope.sources.tables import read_table


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_history")


def survey_history_load(spark: SparkSession, root: str, sector: str = "O") -> DataFrame:
    """One sector's history with sentinel and blank values made null."""
    rows, _ = H.load_history(_history(spark, root), sector.upper())
    return rows.select("realid", "survdate", "metcode", "subid", "size", "a_size", "n_size", "avail", "avrent", "type2", "year")


def survey_history_quarantine(spark: SparkSession, root: str, sector: str = "O") -> DataFrame:
    """Count of history rows set aside for a missing realid or survdate."""
    _, bad = H.load_history(_history(spark, root), sector.upper())
    return bad.agg(F.count(F.lit(1)).alias("quarantined"))


SURVEY_HISTORY_LOAD_SQL = """
select * from (
select nullif(nullif(nullif(trim(realid), ''), '--'), 'None') realid, survdate,
  nullif(nullif(nullif(trim(metcode), ''), '--'), 'None') metcode,
  case when subid = -1 then null else subid end subid,
  case when size = -1 or size = 0 then null else size end size,
  case when a_size = -1 then null else a_size end a_size,
  case when n_size = -1 then null else n_size end n_size,
  case when avail = -1 then null else avail end avail,
  case when avrent = -1 then null else avrent end avrent,
  nullif(nullif(nullif(trim(type2), ''), '--'), 'None') type2,
  case when year = -1 then null else year end "year"
from survey_history where upper(trim(sector)) = 'O')
where realid is not null and survdate is not null
"""


def backfill_industrial_subtype(spark: SparkSession, root: str) -> DataFrame:
    """Industrial history rows with each id's newest non-blank subtype."""
    rows = H.sector_rows(_history(spark, root), "I").withColumn("type2", H.blank_to_null("type2", ("", "--")))
    return H.backfill_latest(rows, "realid", "survdate", "type2").select("realid", "survdate", "type2")


BACKFILL_INDUSTRIAL_SUBTYPE_SQL = """
with r as (select realid, survdate, nullif(nullif(trim(type2), ''), '--') t from survey_history where upper(trim(sector)) = 'I'),
n as (select realid, arg_max(t, (survdate, t)) nt from r where t is not null group by realid)
select r.realid, r.survdate, n.nt type2 from r left join n using (realid)
"""


def repair_retail_history_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per retail id: consistent anchor, non-anchor and total sizes."""
    rows = H.sentinel_to_null(H.sector_rows(_history(spark, root), "R"), ("a_size", "n_size"))
    return H.repair_retail_sizes(rows)


REPAIR_RETAIL_HISTORY_SIZES_SQL = """
with r as (select realid, case when a_size = -1 then 0 else a_size end a, case when n_size = -1 then 0 else n_size end n,
             case when tot_size = -1 then null else tot_size end t from survey_history where upper(trim(sector)) = 'R'),
s as (select realid, sum(distinct a) a_size, sum(distinct n) n_size, max(t) largest from r group by realid),
m as (select r.realid, max(r.t) mt from r join s using (realid) where r.t = s.a_size + s.n_size group by r.realid)
select s.realid, a_size, n_size, coalesce(mt, largest) tot_size from s left join m using (realid)
"""


# Metrics whose newest value is tracked; g_n (rent basis) is text.
OBSERVED_METRICS = ("avail", "avrent", "op_exp", "re_tax", "lse_term", "g_n")


def latest_observation(spark: SparkSession, root: str) -> DataFrame:
    """Newest non-null value per history id and metric."""
    rows = H.sentinel_to_null(_history(spark, root))
    return H.latest_observation(rows, OBSERVED_METRICS, text_metrics=("g_n",))


LATEST_OBSERVATION_SQL = """
with h as (select realid, survdate,
  case when avail = -1 then null else avail end avail, case when avrent = -1 then null else avrent end avrent,
  case when op_exp = -1 then null else op_exp end op_exp, case when re_tax = -1 then null else re_tax end re_tax,
  case when lse_term = -1 then null else lse_term end lse_term, g_n from survey_history),
l as (
  select realid, survdate, 'avail' metric, avail value_num, null::varchar value_text from h where avail is not null union all
  select realid, survdate, 'avrent', avrent, null from h where avrent is not null union all
  select realid, survdate, 'op_exp', op_exp, null from h where op_exp is not null union all
  select realid, survdate, 're_tax', re_tax, null from h where re_tax is not null union all
  select realid, survdate, 'lse_term', lse_term, null from h where lse_term is not null union all
  select realid, survdate, 'g_n', null, g_n from h where g_n is not null)
select realid, metric, m.survdate, m.value_num, m.value_text from (
  select realid, metric, max({'survdate': survdate, 'value_num': value_num, 'value_text': value_text}) m from l group by realid, metric)
"""


def learn_value_domains(spark: SparkSession, root: str, sector: str = "O") -> DataFrame:
    """Allowed categorical values and (metro, state) pairs of one sector's history."""
    return H.learn_domains(H.sector_rows(_history(spark, root), sector.upper()))


LEARN_VALUE_DOMAINS_SQL = """
with h as (select
  nullif(nullif(nullif(lower(trim(type2)), ''), '--'), 'none') type2,
  nullif(nullif(nullif(lower(trim(status)), ''), '--'), 'none') status,
  nullif(nullif(nullif(lower(trim(surstat)), ''), '--'), 'none') surstat,
  nullif(nullif(nullif(lower(trim(metcode)), ''), '--'), 'none') metcode,
  nullif(nullif(nullif(lower(trim(state)), ''), '--'), 'none') state
  from survey_history where upper(trim(sector)) = 'O')
select distinct * from (
  select 'type2' "column", type2 value from h union all select 'status', status from h union all
  select 'surstat', surstat from h union all select 'metcode', metcode from h union all
  select 'state_by_metro', metcode || '|' || state from h) where value is not null
"""


def check_signs(spark: SparkSession, root: str) -> DataFrame:
    """History values with the wrong sign."""
    return H.check_signs(H.sentinel_to_null(_history(spark, root)))


CHECK_SIGNS_SQL = """
with h as (select realid, survdate, unnest([
  {'c': 'size', 'v': size}, {'c': 'avail', 'v': avail}, {'c': 'sublet', 'v': sublet}, {'c': 'avrent', 'v': avrent},
  {'c': 'op_exp', 'v': op_exp}, {'c': 're_tax', 'v': re_tax}, {'c': 'free_re', 'v': free_re}, {'c': 'comm1', 'v': comm1},
  {'c': 'docks', 'v': docks}, {'c': 'year', 'v': year}, {'c': 'x', 'v': x}], recursive := true) from survey_history)
select realid, survdate, c "column", min(v) value from h
where v <> -1 and ((c = 'x' and v > 0) or (c in ('free_re', 'comm1', 'docks') and v < 0)
   or (c not in ('x', 'free_re', 'comm1', 'docks') and v <= 0))
group by realid, survdate, c
"""


def check_period_and_geo(spark: SparkSession, root: str) -> DataFrame:
    """History rows breaking the period rule or with unknown geography."""
    rows = H.sentinel_to_null(_history(spark, root))
    return H.check_period_and_geo(rows, read_table(spark, root, "geo"))


CHECK_PERIOD_AND_GEO_SQL = """
with h as (select realid, survdate, upper(trim(metcode)) m, upper(trim(state)) s,
  case when surv_yr = -1 then null else surv_yr end y, case when surv_qtr = -1 then null else surv_qtr end q,
  cast(date_trunc('month', survdate + (case when day(survdate) > 15 then interval 1 month else interval 0 month end)) as date) p
  from survey_history),
g as (select distinct upper(trim(metro)) m, upper(trim(state)) s from geo)
select distinct * from (
  select realid, survdate, 'period_mismatch' rule from h where (y is not null and y <> year(p)) or (q is not null and q <> ceil(month(p) / 3))
  union all select realid, survdate, 'unknown_metro' from h where m is not null and m not in (select m from g)
  union all select realid, survdate, 'state_not_in_metro' from h where s is not null and not exists (select 1 from g where g.m = h.m and g.s = h.s))
"""


def check_constant_structurals(spark: SparkSession, root: str) -> DataFrame:
    """History ids with more than one value of a structural column."""
    return _varying_structurals(_history(spark, root))


def _varying_structurals(history: DataFrame) -> DataFrame:
    rows = H.sentinel_to_null(history)
    rows = rows.withColumns({c: F.trim(c) for c in H.STRUCTURAL_COLUMNS if dict(rows.dtypes)[c] == "string"})
    return H.check_constant(rows, "realid", H.STRUCTURAL_COLUMNS)


def assert_constant_structurals(history: DataFrame) -> None:
    """Stop the commercial job when a structural column varies within an id."""
    if not _varying_structurals(history).isEmpty():
        raise StopCondition("structural history values vary within an id")


CHECK_CONSTANT_STRUCTURALS_SQL = """
with h as (select realid, unnest([
  {'c': 'propname', 'v': trim(propname)}, {'c': 'address', 'v': trim(address)}, {'c': 'city', 'v': trim(city)},
  {'c': 'county', 'v': trim(county)}, {'c': 'state', 'v': trim(state)},
  {'c': 'zip', 'v': cast(case when zip = -1 then null else zip end as varchar)},
  {'c': 'x', 'v': cast(case when x = -1 then null else x end as varchar)},
  {'c': 'y', 'v': cast(case when y = -1 then null else y end as varchar)},
  {'c': 'year', 'v': cast(case when year = -1 then null else year end as varchar)},
  {'c': 'size', 'v': cast(case when size = -1 then null else size end as varchar)}], recursive := true) from survey_history)
select realid, c "column", count(distinct v) + max(case when v is null then 1 else 0 end) n_values
from h group by realid, c having count(distinct v) + max(case when v is null then 1 else 0 end) > 1
"""


def check_types(spark: SparkSession, root: str, sector: str = "O") -> DataFrame:
    """Text history columns of one sector that hold only digits."""
    return H.check_types(H.sector_rows(_history(spark, root), sector.upper()))


CHECK_TYPES_SQL = """
with h as (select * from survey_history where upper(trim(sector)) = 'O'),
s as (select 'metcode' col, count_if(trim(metcode) <> '') filled, count_if(trim(metcode) <> '' and not regexp_full_match(trim(metcode), '[0-9]+')) other, count(metcode) n from h
  union all select 'address' col, count_if(trim(address) <> '') filled, count_if(trim(address) <> '' and not regexp_full_match(trim(address), '[0-9]+')) other, count(address) n from h
  union all select 'city' col, count_if(trim(city) <> '') filled, count_if(trim(city) <> '' and not regexp_full_match(trim(city), '[0-9]+')) other, count(city) n from h
  union all select 'county' col, count_if(trim(county) <> '') filled, count_if(trim(county) <> '' and not regexp_full_match(trim(county), '[0-9]+')) other, count(county) n from h
  union all select 'state' col, count_if(trim(state) <> '') filled, count_if(trim(state) <> '' and not regexp_full_match(trim(state), '[0-9]+')) other, count(state) n from h
  union all select 'type1' col, count_if(trim(type1) <> '') filled, count_if(trim(type1) <> '' and not regexp_full_match(trim(type1), '[0-9]+')) other, count(type1) n from h
  union all select 'type2' col, count_if(trim(type2) <> '') filled, count_if(trim(type2) <> '' and not regexp_full_match(trim(type2), '[0-9]+')) other, count(type2) n from h
  union all select 'status' col, count_if(trim(status) <> '') filled, count_if(trim(status) <> '' and not regexp_full_match(trim(status), '[0-9]+')) other, count(status) n from h
  union all select 'surstat' col, count_if(trim(surstat) <> '') filled, count_if(trim(surstat) <> '' and not regexp_full_match(trim(surstat), '[0-9]+')) other, count(surstat) n from h
  union all select 'g_n' col, count_if(trim(g_n) <> '') filled, count_if(trim(g_n) <> '' and not regexp_full_match(trim(g_n), '[0-9]+')) other, count(g_n) n from h
  union all select 'rnt_term' col, count_if(trim(rnt_term) <> '') filled, count_if(trim(rnt_term) <> '' and not regexp_full_match(trim(rnt_term), '[0-9]+')) other, count(rnt_term) n from h
  union all select 'source' col, count_if(trim(source) <> '') filled, count_if(trim(source) <> '' and not regexp_full_match(trim(source), '[0-9]+')) other, count(source) n from h
  union all select 'lease_own' col, count_if(trim(lease_own) <> '') filled, count_if(trim(lease_own) <> '' and not regexp_full_match(trim(lease_own), '[0-9]+')) other, count(lease_own) n from h
  union all select 'sector' col, count_if(trim(sector) <> '') filled, count_if(trim(sector) <> '' and not regexp_full_match(trim(sector), '[0-9]+')) other, count(sector) n from h)
select 'all_digits' "check", col "column", n from s where filled > 0 and other = 0
"""


def profile_columns(spark: SparkSession, root: str, sector: str = "O") -> DataFrame:
    """Null required columns and all-null contract columns of one sector's history."""
    letter = sector.upper()
    rows = H.sentinel_to_null(H.sector_rows(_history(spark, root), letter))
    rows = rows.withColumns({c: H.blank_to_null(c) for c in H.text_columns(rows)})
    return H.profile_columns(rows, letter)


# Text columns of the history table; survdate is a date, the rest are numbers.
_HISTORY_TEXT = set("realid metcode propname address city county state type1 type2 status surstat g_n rnt_term source lease_own".split())


def _cleaned(c: str) -> str:
    if c in _HISTORY_TEXT:
        return f"nullif(trim({c}), '')"
    return c if c == "survdate" else f"nullif({c}, -1)"


_OFFICE_REQUIRED = ["realid", "survdate", "metcode", "state", "type2", "size"]
PROFILE_COLUMNS_SQL = (
    "with h as (select * from survey_history where upper(trim(sector)) = 'O')\n"
    + "\nunion all ".join(
        [f"select 'null_required' \"check\", '{c}' \"column\", count_if({_cleaned(c)} is null) n from h having count_if({_cleaned(c)} is null) > 0" for c in _OFFICE_REQUIRED]
        + [f"select 'all_null', '{c}', count(*) from h having count({_cleaned(c)}) = 0 and count(*) > 0" for c in HISTORY_COLUMNS["O"]]
    )
)


def learn_metric_ranges(spark: SparkSession, root: str, sector: str = "O") -> DataFrame:
    """Per peer group and metric: learned low and high bounds (exact percentiles)."""
    letter = sector.upper()
    rows = H.sentinel_to_null(H.sector_rows(_history(spark, root), letter))
    rows = rows.withColumn("type2", H.blank_to_null("type2", ("", "--")))
    return H.learn_ranges(rows, letter)


def learn_metric_ranges_approx(spark: SparkSession, root: str, sector: str = "O") -> DataFrame:
    """As learn_metric_ranges, with approximate percentiles for very large histories."""
    letter = sector.upper()
    rows = H.sentinel_to_null(H.sector_rows(_history(spark, root), letter))
    rows = rows.withColumn("type2", H.blank_to_null("type2", ("", "--")))
    return H.learn_ranges(rows, letter, approx=True)


LEARN_METRIC_RANGES_SQL = """
with h as (select trim(metcode) metcode, (2022 - year(survdate)) * 12 + (1 - month(survdate)) back,
  unnest([{'m': 'size', 'v': size, 'w': 120}, {'m': 'year', 'v': year, 'w': 120}, {'m': 'renov', 'v': renov, 'w': 120},
          {'m': 'avrent', 'v': avrent, 'w': 24}, {'m': 'op_exp', 'v': op_exp, 'w': 24}, {'m': 're_tax', 'v': re_tax, 'w': 24},
          {'m': 'free_re', 'v': free_re, 'w': 24}, {'m': 'comm1', 'v': comm1, 'w': 24}], recursive := true)
  from survey_history where upper(trim(sector)) = 'O'),
v as (select * from h where v is not null and v <> -1 and back <= w),
loc as (select metcode, m, any_value(w) w, count(*) n, quantile_cont(v, 0.01) p1, quantile_cont(v, 0.99) p99 from v where metcode is not null group by metcode, m),
fb as (select m, count(*) fn, quantile_cont(v, 0.01) f1, quantile_cont(v, 0.99) f99 from v group by m),
j as (select loc.*, fb.fn, case when n >= 15 * w then p1 else f1 end q1, case when n >= 15 * w then p99 else f99 end q99 from loc join fb using (m))
select metcode, null::varchar type2, m metric,
  case when fn < 5 * w then (case when m = 'avrent' then 0.02 end)
       when m in ('year', 'renov') then least(q1, 1950) when m in ('free_re', 'comm1') then -1 else q1 end lo,
  case when fn < 5 * w then (case when m = 'avrent' then 200.0 end)
       when m in ('year', 'renov') then 2022 else q99 end hi,
  n
from j
"""


def historical_coverage(spark: SparkSession, root: str, sector: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Properties observed per survey period (2019-2021) and per metro a year before."""
    rows = H.sentinel_to_null(H.sector_rows(_history(spark, root), sector.upper()))
    return H.historical_coverage(rows, Period.parse(period))


def historical_coverage_approx(spark: SparkSession, root: str, sector: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """historical_coverage with approximate distinct counts for very large histories."""
    rows = H.sentinel_to_null(H.sector_rows(_history(spark, root), sector.upper()))
    return H.historical_coverage(rows, Period.parse(period), approx=True)


HISTORICAL_COVERAGE_SQL = """
with h as (select realid, trim(metcode) metcode,
  cast(date_trunc('month', survdate + (case when day(survdate) > 15 then interval 1 month else interval 0 month end)) as date) period,
  case when avail = -1 then null else avail end avail, case when avrent = -1 then null else avrent end avrent
  from survey_history where upper(trim(sector)) = 'O')
select 'year' scope, null::varchar metcode, period,
  count(distinct case when avail is not null then realid end) vac_props, count(distinct case when avrent is not null then realid end) rent_props
from h where year(period) between 2019 and 2021 group by period
union all
select 'metro', metcode, period, count(distinct case when avail is not null then realid end), count(distinct case when avrent is not null then realid end)
from h where period = date '2021-07-01' and metcode is not null group by metcode, period
"""


HISTORICAL_STAGE = "historical"


def coverage_histogram(spark: SparkSession, root: str, sector: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Metros per coverage bucket for the historical stage (vacancy coverage)."""
    cov = historical_coverage(spark, root, sector, period).filter(F.col("scope") == "metro")
    counts = cov.select(F.lit(HISTORICAL_STAGE).alias("stage"), "metcode", F.col("vac_props").alias("props"))
    metros = read_table(spark, root, "geo").select(F.trim("metro").alias("metcode"))
    return H.coverage_histogram(counts, metros, [HISTORICAL_STAGE])


COVERAGE_HISTOGRAM_SQL = """
with h as (select realid, trim(metcode) metcode,
  cast(date_trunc('month', survdate + (case when day(survdate) > 15 then interval 1 month else interval 0 month end)) as date) period,
  case when avail = -1 then null else avail end avail from survey_history where upper(trim(sector)) = 'O'),
c as (select metcode, count(distinct case when avail is not null then realid end) props from h
      where period = date '2021-07-01' and metcode is not null group by metcode),
allm as (select distinct trim(metro) metcode from geo union select metcode from c),
f as (select allm.metcode, coalesce(c.props, 0) props from allm left join c using (metcode)),
b as (select case when props = 0 then '0' when props <= 5 then '1-5' when props <= 20 then '6-20'
                  when props <= 50 then '21-50' when props <= 100 then '51-100' else '100+' end bucket from f),
g as (select * from (values ('0'), ('1-5'), ('6-20'), ('21-50'), ('51-100'), ('100+')) t(bucket))
select 'historical' stage, g.bucket, count(b.bucket) metros from g left join b using (bucket) group by g.bucket
"""


def update_phase_history(spark: SparkSession, root: str) -> DataFrame:
    """Retail phase rows with the lowest phase's sizes replaced by current sizes."""
    sizes = repair_retail_history_sizes(spark, root)
    return H.update_phase_history(read_table(spark, root, "retail_phases"), sizes).select("id", "phase", "totsize", "na_size", "a_size")


UPDATE_PHASE_HISTORY_SQL = """
with r as (select realid, case when a_size = -1 then 0 else a_size end a, case when n_size = -1 then 0 else n_size end n,
             case when tot_size = -1 then null else tot_size end t from survey_history where upper(trim(sector)) = 'R'),
s as (select realid, sum(distinct a) a_size, sum(distinct n) n_size, max(t) largest from r group by realid),
m as (select r.realid, max(r.t) mt from r join s using (realid) where r.t = s.a_size + s.n_size group by r.realid),
z as (select s.realid id, a_size za, n_size zn, coalesce(mt, largest) zt from s left join m using (realid)),
p as (select id, nullif(phase, -1) phase, nullif(totsize, -1) totsize, nullif(na_size, -1) na_size, nullif(a_size, -1) a_size
      from retail_phases),
l as (select id, min(phase) lowest from p group by id),
j as (select p.*, z.id is not null has, (p.phase is null or p.phase = l.lowest) low, zt, zn, za
      from p left join l using (id) left join z using (id))
select id, phase,
  case when has and low then coalesce(zt, totsize) else totsize end totsize,
  case when has and low then coalesce(zn, na_size) else na_size end na_size,
  case when has and low then coalesce(za, a_size) else a_size end a_size
from j
"""
