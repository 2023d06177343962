"""Current state of every listed space, maintained from listing deliveries read
as a stream.

Each micro-batch is reduced to its latest row per space and upserted into a
keyed state table. The table is partitioned by a hash bucket of the space id,
and a batch rewrites only the buckets it touches (dynamic partition
overwrite). The upsert keeps, per space, the greatest ``loaded_at`` (ties: the
smallest status, nulls last, then the smallest row), which is associative and
idempotent: batches may arrive in any order and size, and a batch replayed
after a restart from the stream's checkpoint changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.common import first_per_key
from rentscope.sources.feed import LISTINGS_DDL
from rentscope.sources.store import scratch_path
from rentscope.sources.tables import read_table

STATE_COLUMNS = ["space_id", "property_id", "loaded_at", "status", "available_size", "ask_min"]
# Hash buckets of the state table; a batch rewrites only the buckets it touches.
STATE_BUCKETS = 64
# Delivery files taken into one batch, since each batch rewrites nearly all buckets.
FILES_PER_BATCH = 1000


def latest_rows(df: DataFrame) -> DataFrame:
    """One row per space: greatest loaded_at, then smallest status (nulls last),
    then the smallest row; exact repeats count once."""
    return first_per_key(df.select(*STATE_COLUMNS), ["space_id"], [("loaded_at", "desc"), ("status", "asc", "nulls_last")])


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("space_id"), F.lit(STATE_BUCKETS)).cast("int")


@dataclass
class LatestStateSink:
    """Upserts micro-batches into the state table at ``path``."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """The state table; empty before the first batch is committed."""
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            return spark.createDataFrame([], LISTINGS_STATE_DDL)
        return spark.read.parquet(self.path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = latest_rows(batch).withColumn("bucket", _bucket())
        touched = updates.select("bucket").distinct()
        current = self.read(spark).join(F.broadcast(touched), "bucket", "left_semi")
        merged = latest_rows(current.select(*STATE_COLUMNS).unionByName(updates.select(*STATE_COLUMNS))).withColumn("bucket", _bucket())
        # Stage the merged buckets first: the overwrite must not read the files it replaces.
        staging = f"{self.path.rstrip('/')}_staging/{batch_id}-{uuid.uuid4().hex}"
        merged.write.mode("overwrite").parquet(staging)
        try:
            spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path)
        finally:
            jvm = spark.sparkContext._jvm
            p = jvm.org.apache.hadoop.fs.Path(staging)
            p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


LISTINGS_STATE_DDL = "space_id STRING, property_id STRING, loaded_at TIMESTAMP_NTZ, status STRING, available_size DOUBLE, ask_min STRING, bucket INT"


def run_latest_state(spark: SparkSession, source: str, state_path: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Process every delivery file of ``source`` (a Parquet file, or a folder of
    them) into the state table and return the table. Rerunning with the same
    checkpoint resumes after the last committed batch."""
    stream = spark.readStream.schema(LISTINGS_DDL).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    sink = LatestStateSink(state_path)
    query = (
        stream.select(*STATE_COLUMNS)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.read(spark).select(*STATE_COLUMNS)


def listing_stream_latest_state(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Latest state of every space after streaming all listing deliveries."""
    base = work_dir or scratch_path(spark, f"listing-state-{uuid.uuid4().hex}")
    # As a pattern, since Spark streams a plain path only if it is a folder.
    return run_latest_state(spark, f"{root.rstrip('/')}/listing[s].parquet", f"{base}/state", f"{base}/checkpoint")


def listing_latest_state_batch(spark: SparkSession, root: str) -> DataFrame:
    """The same state computed in one batch, for comparison."""
    return latest_rows(read_table(spark, root, "listings"))


LISTING_STREAM_LATEST_STATE_SQL = """
select space_id, property_id, loaded_at, status, available_size, ask_min from (
  select *, row_number() over (partition by space_id order by loaded_at desc, status asc nulls last,
    property_id, available_size, ask_min) rn
  from (select distinct space_id, property_id, loaded_at, status, available_size, ask_min from listings))
where rn = 1
"""
