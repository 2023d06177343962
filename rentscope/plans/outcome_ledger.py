"""What became of every property of a month's feed, kept in a ledger that reports read.

Each property is judged as an office, an industrial and a retail building. A sector's
failure to link it says little, since most buildings belong to one sector, so it counts
only if all three sectors agree.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.text import lower_trim
from rentscope.operators import eligibility as E
from rentscope.operators import linkage as L
from rentscope.plans.feed_linkage import _month_rows, link_properties
from rentscope.settings import DEFAULT_PERIOD, SECTORS, Period
from rentscope.sources.store import scratch_path
from rentscope.sources.tables import materialize, read_table
from rentscope.sources.versions import VersionedTable

LEDGER_SCHEMA = "period date, property_id string, office string, industrial string, retail string, outcome string"
FINDING_SCHEMA = "period date, property_id string, sector string, realid string, finding string"
_NAMES = [preset.name for preset in SECTORS.values()]


def sector_failures(rows: DataFrame, history: DataFrame, period: Period) -> tuple[DataFrame, DataFrame]:
    """The first failure of every property in each sector, and findings on its links.

    Returns (``property_id``, ``sector``, ``linked_failure``, ``later_failure``; both null if
    the sector takes the property) and (``property_id``, ``sector``, ``realid``, ``finding``).
    Findings are 'several_links' for properties whose candidates left a choice, and
    'linked_unfinished' for linked buildings that do not exist yet.
    """
    rows = materialize(rows)
    competitive = materialize(E.competitive_reason(L.latest_per_property(rows), rows))
    failures, findings = [], []
    for letter, preset in SECTORS.items():
        linked = link_properties(rows, history, letter)
        link = L.diagnose_unlinked(linked.props, linked.links, linked.newest, period.year).where("reason != 'recent_construction'")
        _, emptied = E.filter_space_types(rows, preset)
        later = competitive.join(emptied.withColumnRenamed("reason", "emptied"), "property_id", "left").select("property_id", F.coalesce("reason", "emptied").alias("later"))
        found = later.join(link.withColumnRenamed("reason", "link"), "property_id", "left")
        # Stored for each sector; in one go, every task would sort and join for all three at once.
        failures.append(materialize(found.select("property_id", F.lit(preset.name).alias("sector"), F.col("link").alias("linked_failure"), F.when(F.col("link").isNull(), F.col("later")).alias("later_failure"))))
        status = lower_trim("building_status")
        kinds = F.array_compact(F.array(F.when(F.col("ambiguous"), "several_links"), F.when(F.col("realid").isNotNull() & (status != "") & (status != "existing"), "linked_unfinished")))
        findings.append(linked.props.select("property_id", "building_status").join(linked.links, "property_id").select("property_id", F.lit(preset.name).alias("sector"), "realid", F.explode(kinds).alias("finding")))
    return reduce(DataFrame.unionByName, failures), reduce(DataFrame.unionByName, findings)


def agree(failures: DataFrame) -> DataFrame:
    """One row per property: each sector's failure, and the ``outcome`` on which they agree.

    'kept' if any sector takes the property; else the failure after linking, if there is
    one; else the reason why no sector links it, or 'no_live_link' if the reasons differ.
    """
    own = [F.max(F.when(F.col("sector") == name, F.coalesce("linked_failure", "later_failure"))).alias(name) for name in _NAMES]
    votes = failures.groupBy("property_id").agg(
        *own,
        F.bool_or(F.coalesce("linked_failure", "later_failure").isNull()).alias("kept"),
        F.min("later_failure").alias("later"),
        F.min("linked_failure").alias("least"),
        F.max("linked_failure").alias("most"),
    )
    common = F.when(F.col("least") == F.col("most"), F.col("least")).otherwise("no_live_link")
    return votes.select("property_id", *_NAMES, F.when(F.col("kept"), "kept").otherwise(F.coalesce("later", common)).alias("outcome"))


def ledger(spark: SparkSession, folder: str) -> tuple[VersionedTable, VersionedTable]:
    """The stored outcomes and findings of all months under ``folder``."""
    return VersionedTable(spark, f"{folder}/outcomes", LEDGER_SCHEMA), VersionedTable(spark, f"{folder}/findings", FINDING_SCHEMA)


def record_month(spark: SparkSession, root: str, period: Period, folder: str) -> None:
    """Judges the month's feed and stores it in the ledger, in place of an earlier run of the same month."""
    failures, findings = sector_failures(_month_rows(spark, root, period), read_table(spark, root, "survey_history"), period)
    for table, rows in zip(ledger(spark, folder), (agree(failures), findings)):
        table.write(rows.withColumn("period", F.lit(period.first_day)), F.lit(str(period)), emptied=[str(period)])


def property_outcome_ledger(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD, folder: str | None = None) -> DataFrame:
    """What became of every property of the month's feed in each sector and on the whole.

    ``folder`` keeps the ledger; by default it is a new one under the shared folder.
    """
    period = Period.parse(period)
    folder = folder or scratch_path(spark, f"outcome-ledger-{uuid.uuid4().hex}")
    record_month(spark, root, period, folder)
    return ledger(spark, folder)[0].read(parts=[str(period)]).drop("period")


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Properties and their share per month and outcome, from the stored ledger alone."""
    counts = outcomes.groupBy("period", "outcome").agg(F.count("*").alias("properties"))
    total = outcomes.groupBy("period").agg(F.count("*").alias("_all"))
    return counts.join(total, "period").select("period", "outcome", "properties", (F.col("properties") / F.col("_all")).alias("share"))
