"""The monthly listing feed: explicit schema, ingest with quarantine, and the
partitioned store of cleaned feeds.

The feed of period (Y, M) is every listing delivered in calendar month M. A
space may be delivered several times; the latest delivery is its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.text import lower_trim, unwrap_oid
from rentscope.operators.common import first_per_key
from rentscope.settings import Period
from rentscope.sources.tables import month_feed

# Delivered listing columns and their types.
LISTINGS_DDL = (
    "space_id STRING, property_id STRING, direct_id STRING, match_id STRING, link_ids STRING, "
    "metro_options STRING, submarket_options STRING, survey_date DATE, loaded_at TIMESTAMP_NTZ, "
    "name STRING, address STRING, city STRING, county STRING, state STRING, zip STRING, fips STRING, "
    "park STRING, metro STRING, submarket BIGINT, lon DOUBLE, lat DOUBLE, category STRING, "
    "subcategory STRING, building_status STRING, occupancy_type STRING, retail_center_type STRING, "
    "retail_type STRING, feed_sector STRING, is_anchor BOOLEAN, is_condo BOOLEAN, "
    "property_owner_occupied BOOLEAN, space_owner_occupied BOOLEAN, is_sublease BOOLEAN, "
    "is_vacant BOOLEAN, size DOUBLE, rentable_size DOUBLE, office_size DOUBLE, industrial_size DOUBLE, "
    "retail_size DOUBLE, park_size DOUBLE, park_size_rank INT, park_anchor_size DOUBLE, "
    "park_nonanchor_size DOUBLE, year_built INT, month_built INT, year_renovated INT, "
    "completion_date DATE, floors DOUBLE, buildings DOUBLE, dock_doors DOUBLE, dockhigh_doors DOUBLE, "
    "drivein_doors DOUBLE, rail_doors DOUBLE, ceiling_min DOUBLE, ceiling_max DOUBLE, space_type STRING, "
    "status STRING, title STRING, floor STRING, suite STRING, available_size DOUBLE, "
    "space_industrial_size DOUBLE, space_office_size DOUBLE, available_date DATE, vacate_date DATE, "
    "ask_min STRING, ask_max STRING, contract_min STRING, contract_max STRING, ask_period STRING, "
    "ask_unit STRING, contract_period STRING, contract_unit STRING, expense_period STRING, "
    "expense_unit STRING, cam_period STRING, cam_unit STRING, rent_basis STRING, "
    "occupancy_expense DOUBLE, lease_expense DOUBLE, cam DOUBLE, tax_amount DOUBLE, tax_year INT, "
    "free_months DOUBLE, allowance DOUBLE, term_months DOUBLE, commission_pct DOUBLE, "
    "commission_text STRING, term_text STRING"
)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered listings with the explicit schema (no inference pass)."""
    return spark.read.schema(LISTINGS_DDL).parquet(path)


def latest_delivery(df: DataFrame) -> DataFrame:
    """One row per space: the greatest ``loaded_at``; a tie takes the smallest
    status (nulls last), then the smallest whole row, so the pick does not
    depend on row order. Exact repeats collapse to one row.
    """
    return first_per_key(df, ["space_id"], [("loaded_at", "desc"), ("status", "asc", "nulls_last")])


def ingest_feed(listings: DataFrame, period: Period, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The month's feed, one row per space, and its quarantine.

    Property ids are trimmed and unwrapped from ``{"$oid": ...}``; rows whose
    id is then null go to the quarantine with reason ``missing_property_id``.
    Category and status are trimmed and lower-cased. All other columns are
    kept as delivered; ``columns`` limits them, so the scan reads only those.
    """
    month = month_feed(listings, period)
    if columns is not None:
        keep = ["space_id", "property_id", "loaded_at", "status", "category"]
        month = month.select(*keep, *[c for c in columns if c not in keep])
    rows = month.withColumns(
        {
            "property_id": unwrap_oid("property_id"),
            "category": lower_trim("category"),
            "status": lower_trim("status"),
        }
    )
    usable = F.col("property_id").isNotNull()
    quarantine = rows.filter(~usable).withColumn("reason", F.lit("missing_property_id"))
    return latest_delivery(rows.filter(usable)), quarantine


def write_feed(feed: DataFrame, root: str, period: Period) -> None:
    """Store a cleaned feed under ``root`` partitioned by month.

    Dynamic partition overwrite replaces only the month being written, so a
    rerun of one month leaves the others untouched.
    """
    (
        feed.withColumn("month", F.lit(str(period)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(root)
    )
