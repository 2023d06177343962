"""Results must not depend on how Spark partitions the work."""

from __future__ import annotations

import pytest

import support
from rentscope.plans import entity_rollup, feed_linkage


@pytest.mark.parametrize("query", [feed_linkage.feed_link_decisions, entity_rollup.rollup_lease_metrics])
def test_same_result_under_other_shuffle_partitions(spark, small, query):
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results.append(support.spark_rows(query(spark, small))[1])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]
