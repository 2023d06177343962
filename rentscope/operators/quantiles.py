"""Exact quantiles of groups of any size.

``percentile`` keeps all values of a group in one task. Here only the counts of distinct
values are ranked, and a group is ranked in blocks of neighbouring values, so that even
one group with all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks for each factor of e between values.
BLOCKS_PER_FACTOR = 64


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """``keys``, ``n`` (non-null values) and ``q``, the quantile for each share, interpolated as by ``percentile``.

    Rows with a null key or value take no part.
    """
    keys = list(keys)
    block = F.floor(F.signum("_value") * F.log1p(F.abs("_value")) * BLOCKS_PER_FACTOR).alias("_block")
    counts = rows.select(*keys, F.col(value).cast("double").alias("_value")).na.drop().groupBy(*keys, "_value").agg(F.count("*").alias("_count")).select("*", block)
    every = Window.partitionBy(*keys)
    earlier = every.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy(*keys, "_block").agg(F.sum("_count").alias("_sum"))
    blocks = blocks.select(*keys, "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"), F.sum("_sum").over(every).alias("n"))
    inside = Window.partitionBy(*keys, "_block").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_upto", F.sum("_count").over(inside)).join(blocks, [*keys, "_block"]).withColumn("_upto", F.col("_upto") + F.col("_before"))

    place = [(F.col("n") - 1) * F.lit(share) for share in shares]
    at = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("_value")))
    found = ranked.groupBy(*keys, "n").agg(*[at(f(p)).alias(f"_{name}{i}") for i, p in enumerate(place) for name, f in (("low", F.floor), ("high", F.ceil))])
    between = [
        F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}")).otherwise((F.ceil(p) - p) * F.col(f"_low{i}") + (p - F.floor(p)) * F.col(f"_high{i}"))
        for i, p in enumerate(place)
    ]
    return found.select(*keys, "n", F.array(*between).alias("q"))
