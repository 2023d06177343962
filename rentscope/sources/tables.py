"""Readers for the delivered tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy;
Catalyst pushes the filters and column selections of the jobs into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.settings import Period


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def month_feed(listings: DataFrame, period: Period) -> DataFrame:
    """Rows delivered in calendar month M of the period (by ``loaded_at``).

    Written as a range on the raw timestamp so the predicate reaches the
    Parquet scan as a pushed filter.
    """
    start = period.first_day
    end = period.shift(1).first_day
    return listings.filter(
        (F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("loaded_at") < F.lit(end).cast("timestamp_ntz"))
    )


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate data that the driver and all executors reach.

    This is the folder that the cluster names in ``spark.checkpoint.dir``. Without
    one it is a folder under the warehouse directory, and outside local mode that
    must not be a machine's own disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if folder.startswith(("file:", "/")) and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share; the warehouse is on a local disk")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return a frame
    that reads it back.

    A reliable checkpoint survives executor loss and cuts the logical plan, so
    stages that reuse a result many times (the claim rounds of linking, the
    roll-ups of one feed) analyse and optimise small plans.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
