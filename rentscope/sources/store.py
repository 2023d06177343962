"""Sinks of the monthly jobs: the snapshot store, the history export by metro,
and the stop conditions checked before anything is written.

Writes replace whole partitions (dynamic partition overwrite), so rerunning
a period, or restarting after a failure, leaves the store as if the period
had been written once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.contracts import REQUIRED_HISTORY_COLUMNS
from rentscope.functions.text import lower_trim
from rentscope.operators import history as H
from rentscope.settings import SECTORS, Period
from rentscope.sources.tables import materialize, shared_folder

SNAPSHOT_PARTITIONS = ("sector", "period")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder for intermediate output under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}"


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_snapshot(rows: DataFrame, store: str) -> None:
    """Store rows as (sector, period) partitions of ``store``.

    The rows are first written to a staging folder inside the store (hidden
    from readers by its leading underscore); the partitions they cover are
    then replaced from the staged copy. A run stopped before the replace
    leaves every stored period as it was; the staging folder made by this
    call is removed afterwards.
    """
    spark = rows.sparkSession
    staging = f"{store.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    rows.write.mode("error").parquet(staging)
    staged = spark.read.parquet(staging)
    try:
        # No repartition by (sector, period): a month is written by all tasks in
        # parallel instead of by one task per partition value.
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*SNAPSHOT_PARTITIONS).parquet(store)
    finally:
        _delete(spark, staging)


def remove_snapshot_rows(spark: SparkSession, store: str, removed: DataFrame) -> None:
    """Rewrite the partitions of ``store`` that hold rows of ``removed`` without them.

    ``removed`` has the columns sector, period and entity_id. A partition that
    loses all its rows stays as an empty one, so later reads still find it.
    """
    keys = [*SNAPSHOT_PARTITIONS, "entity_id"]
    rows = spark.read.option("mergeSchema", True).parquet(store).withColumn("period", F.col("period").cast("date"))
    affected = rows.join(removed.select(*keys), keys, "left_semi").select(*SNAPSHOT_PARTITIONS).distinct()
    kept = materialize(rows.join(affected, list(SNAPSHOT_PARTITIONS), "left_semi").join(removed.select(*keys), keys, "left_anti"))
    emptied = affected.join(kept.select(*SNAPSHOT_PARTITIONS).distinct(), list(SNAPSHOT_PARTITIONS), "left_anti").collect()
    write_snapshot(kept, store)
    for part in emptied:
        none = kept.limit(0).drop(*SNAPSHOT_PARTITIONS)
        none.write.mode("overwrite").parquet(f"{store.rstrip('/')}/sector={part['sector']}/period={part['period']}")


def read_snapshots(spark: SparkSession, store: str, before: Period | None = None) -> DataFrame:
    """Stored snapshot rows; with ``before`` only periods earlier than it, so
    rerunning an old month never sees later months."""
    df = spark.read.option("mergeSchema", True).parquet(store).withColumn("period", F.col("period").cast("date"))
    if before is not None:
        df = df.filter(F.col("period") < F.lit(before.first_day))
    return df


def export_layout(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """History rows in export layout, and the count of rows left out.

    Rows with a blank metro are omitted. Survey dates are written as
    MM/DD/YYYY. Rows are range-partitioned on (metro, id, date) and sorted
    inside each partition, so the files of a metro are in id order and a
    large metro is split over several tasks instead of one.
    """
    metro = F.trim(F.col("metcode"))
    has_metro = metro.isNotNull() & (metro != "")
    kept = (
        rows.filter(has_metro)
        .select(metro.alias("metcode"), "realid", F.col("survdate").alias("_date"), "avail", "avrent")
        .repartitionByRange("metcode", "realid", "_date")
        .sortWithinPartitions("metcode", "realid", "_date")
        .select("metcode", "realid", F.date_format("_date", "MM/dd/yyyy").alias("survdate"), "avail", "avrent")
    )
    omitted = rows.agg(F.count_if(~has_metro | metro.isNull()).alias("omitted_blank_metro"))
    return kept, omitted


def write_by_metro(export: DataFrame, path: str) -> None:
    """One folder per metro; a rerun overwrites the previous export."""
    export.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("metcode").option("header", True).csv(path)


def stop_conditions(listings: DataFrame, history: DataFrame, letter: str) -> DataFrame:
    """Failed stop conditions for a sector's run: (check, column, value).

    'no_links' when no listing of the sector carries a link list or direct
    id; 'missing_column' per required history column that is absent;
    'all_digits' per text history column holding only digits.
    """
    spark = listings.sparkSession
    name = SECTORS[letter].name
    links = listings.filter(lower_trim("feed_sector") == name).agg(
        F.count_if(F.col("link_ids").isNotNull() | F.col("direct_id").isNotNull()).alias("_n")
    )
    no_links = links.filter(F.col("_n") == 0).select(F.lit("no_links").alias("check"), F.lit("*").alias("column"), F.lit(0).cast("bigint").alias("value"))
    missing = [c for c in REQUIRED_HISTORY_COLUMNS if c not in history.columns]
    missing_df = spark.createDataFrame([(c,) for c in missing], "column string").select(
        F.lit("missing_column").alias("check"), "column", F.lit(0).cast("bigint").alias("value")
    )
    digits = H.check_types(H.sector_rows(history, letter)).select("check", "column", F.col("n").alias("value"))
    return no_links.unionByName(missing_df).unionByName(digits)
