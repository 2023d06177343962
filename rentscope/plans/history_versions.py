"""The snapshot store and the merged history, kept in versions month by month."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.dates import reporting_period
from rentscope.operators import history as H
from rentscope.operators import maintenance as M
from rentscope.sources.store import scratch_path
from rentscope.sources.tables import materialize, read_table
from rentscope.sources.versions import VersionedTable, part_name

#: Parts of the stored history; a month rewrites those with a building that it brings.
HISTORY_PARTS = 64


def schema_of(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def _periods(snapshots: DataFrame) -> list:
    """All months with snapshots, in order."""
    return [r.period for r in snapshots.select("period").distinct().orderBy("period").collect()]


def add_month(store: VersionedTable, month: DataFrame, failed: DataFrame) -> int:
    """Adds whole (sector, period) parts of snapshots as one version of the store.

    Rows of other parts that are not linked to history and equal a row of ``failed`` in
    its columns (``sector``, ``period`` and others) leave the store in the same version;
    only their parts are written anew.
    """
    by = ["sector", "period"]
    part = part_name(*by)
    failed = materialize(failed.distinct())
    affected = failed.join(month.select(*by).distinct(), by, "left_anti").select(part.alias("part")).distinct()
    affected = [r.part for r in affected.collect()]
    touched = store.read(parts=affected)
    kept = touched.where("linked").unionByName(touched.where("not linked").join(failed, failed.columns, "left_anti"))
    return store.write(kept.unionByName(month, allowMissingColumns=True), part, emptied=affected)


def snapshot_store_versions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """What each version of a snapshot store holds, when all months are added in order.

    ``folder`` keeps the store; by default it is a new one under the shared folder.
    """
    snapshots = read_table(spark, root, "snapshots").withColumn("period", F.col("period").cast("date"))
    store = VersionedTable(spark, folder or scratch_path(spark, f"snapshot-versions-{uuid.uuid4().hex}"), schema_of(snapshots))
    master = read_table(spark, root, "properties")
    found = [snapshots.limit(0).select(F.lit(0).cast("long").alias("version"), "sector", "period", F.lit(0).cast("long").alias("rows"), "size")]
    for period in _periods(snapshots):
        failed = M.admission_reason(store.read().where("not linked"), master).where("reason is not null").select("sector", "period", "property_id")
        version = add_month(store, snapshots.where(F.col("period") == F.lit(period)), failed)
        held = store.read(version).groupBy("sector", "period").agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
        found.append(held.select(F.lit(version).cast("long").alias("version"), "sector", "period", "rows", "size"))
    return reduce(DataFrame.unionByName, found)


SNAPSHOT_STORE_VERSIONS_SQL = """
with v as (select period p, row_number() over (order by period) "version" from (select distinct period from snapshots)),
s as (select s.*, not linked and (m.property_id is null
      or not coalesce(lower(trim(building_status)) = 'existing', false)
      or not coalesce(case sector when 'O' then lower(trim(category)) in ('office', 'government')
           when 'I' then lower(trim(category)) in ('industrial', 'life_science') when 'R' then lower(trim(category)) = 'retail' end, false)
      or (sector = 'R' and (coalesce(trim(retail_center_type) <> '', false) or subcategory is null))
      or coalesce(is_condo, false) or coalesce(owner_occupied, false)) failed
  from snapshots s left join properties m using (property_id))
select "version", sector, period, count(*) "rows", sum(size) size
from v join s on s.period = v.p or (s.period < v.p and not failed) group by all
"""


def merge_month(store: VersionedTable, month: DataFrame) -> DataFrame:
    """Merges a month's buildings (``realid``, ``survdate``, ``propname``, ``size``) into the stored history.

    The newest name and size of each building replace those on its earlier rows;
    then its rows are added. Parts of the store without such a building keep their
    files. Returns ``realid``, ``changed_rows``, ``added_rows`` and ``total_rows``.
    """
    part = F.pmod(F.xxhash64("realid"), F.lit(HISTORY_PARTS)).cast("string")
    newest = F.max_by(F.struct(F.col("propname").alias("new_name"), F.col("size").alias("new_size")), F.struct("survdate", "size", "propname"))
    newest = month.groupBy("realid").agg(newest.alias("new")).select("realid", "new.*")
    touched = [r.part for r in newest.select(part.alias("part")).distinct().collect()]
    name, size = F.coalesce("new_name", "propname"), F.coalesce("new_size", "size")
    changed = ~name.eqNullSafe(F.col("propname")) | ~size.eqNullSafe(F.col("size"))
    earlier = store.read(parts=touched).join(newest.withColumn("brought", F.lit(True)), "realid", "left")
    earlier = earlier.select("realid", name.alias("propname"), size.alias("size"), "brought", changed.cast("int").alias("changed"), F.lit(0).alias("added"))
    added = month.select("realid", "propname", "size", F.lit(True).alias("brought"), F.lit(0).alias("changed"), F.lit(1).alias("added"))
    merged = earlier.unionByName(added)
    report = materialize(merged.where("brought").groupBy("realid").agg(F.sum("changed").alias("changed_rows"), F.sum("added").alias("added_rows"), F.count("*").alias("total_rows")))
    store.write(merged, part)
    return report


def incremental_history_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """What each month of linked snapshots changes in the survey history, merged month by month.

    ``folder`` keeps the merged history, one version for each month; by default it is a
    new one under the shared folder.
    """
    history = H.sentinel_to_null(read_table(spark, root, "survey_history").select("realid", "propname", "size"))
    snapshots = read_table(spark, root, "snapshots").where("linked").withColumn("period", F.col("period").cast("date"))
    snapshots = snapshots.select("period", F.concat("sector", "entity_id").alias("realid"), "survdate", "propname", "size")
    store = VersionedTable(spark, folder or scratch_path(spark, f"merged-history-{uuid.uuid4().hex}"), schema_of(history))
    store.write(history, F.pmod(F.xxhash64("realid"), F.lit(HISTORY_PARTS)).cast("string"))
    found = [snapshots.limit(0).select("period", "realid", *[F.lit(0).cast("long").alias(c) for c in ("changed_rows", "added_rows", "total_rows")])]
    for period in _periods(snapshots):
        report = merge_month(store, snapshots.where(F.col("period") == F.lit(period)))
        found.append(report.select(F.lit(period).alias("period"), "realid", "changed_rows", "added_rows", "total_rows"))
    return reduce(DataFrame.unionByName, found)


CODES_SCHEMA = "sector string, column string, value string, period date, n bigint"
CODE_COLUMNS = ("type2", "status", "surstat", "metcode")


def count_codes(history: DataFrame) -> DataFrame:
    """Rows per sector, code column, value and survey period; the state of a metro counts as a code 'metro|state'."""
    clean = lambda c: F.when(~F.lower(F.trim(c)).isin("", "--", "none"), F.lower(F.trim(c)))
    values = {c: clean(c) for c in CODE_COLUMNS} | {"state_by_metro": F.concat(clean("metcode"), F.lit("|"), clean("state"))}
    codes = F.explode(F.array(*[F.struct(F.lit(name).alias("column"), value.alias("value")) for name, value in values.items()])).alias("code")
    rows = history.select("sector", reporting_period("survdate").alias("period"), codes)
    return rows.where("code.value is not null").groupBy("sector", "code.column", "code.value", "period").agg(F.count("*").alias("n"))


def new_codes(codes: DataFrame) -> DataFrame:
    """Every code with the period in which its sector first has it; ``initial`` if there was nothing earlier to compare with."""
    first = codes.groupBy("sector", "column", "value").agg(F.min(F.struct("period", "n")).alias("first"))
    start = codes.groupBy("sector").agg(F.min("period").alias("start"))
    return first.join(start, "sector").select("sector", "column", "value", F.col("first.period").alias("first_period"), "first.n", (F.col("first.period") == F.col("start")).alias("initial"))


def record_codes(store: VersionedTable, history: DataFrame) -> int:
    """Stores the codes of the periods in ``history``, in place of what the store has for them."""
    return store.write(count_codes(history), part_name("period"))


def first_seen_codes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """When each code of the survey history first appeared, and how often it did then.

    ``folder`` keeps the codes of every period, so that a later month is compared with
    them alone; by default it is a new one under the shared folder.
    """
    store = VersionedTable(spark, folder or scratch_path(spark, f"codes-{uuid.uuid4().hex}"), CODES_SCHEMA)
    record_codes(store, read_table(spark, root, "survey_history"))
    return new_codes(store.read())


FIRST_SEEN_CODES_SQL = """
with h as (select sector, date_trunc('month', survdate + (case when day(survdate) > 15 then interval 1 month else interval 0 month end))::date period,
    lower(trim(type2)) type2, lower(trim(status)) status, lower(trim(surstat)) surstat, lower(trim(metcode)) metcode, lower(trim(state)) state from survey_history),
c as (unpivot h on type2, status, surstat, metcode into name "column" value "value"),
v as (select sector, period, "column", "value" from c where "value" not in ('', '--', 'none')
  union all select sector, period, 'state_by_metro', metcode || '|' || state from h where metcode not in ('', '--', 'none') and state not in ('', '--', 'none')),
f as (select *, min(period) over (partition by sector, "column", "value") first_period, min(period) over (partition by sector) s from v)
select sector, "column", "value", first_period, count(*) n, first_period = s initial from f where period = first_period group by all
"""
