"""Exact quantiles against Spark's percentile."""

import random

from pyspark.sql import functions as F

from rentscope.operators.quantiles import exact_quantiles


def test_equals_percentile(spark):
    rnd = random.Random(1)
    rows = [("one", 7.0), ("none", None), (None, 1.0)]
    rows += [("wide", rnd.choice([-1, 1]) * 10 ** rnd.uniform(-3, 9)) for _ in range(3000)]
    rows += [("tied", float(rnd.randrange(5))) for _ in range(1000)]
    df = spark.createDataFrame(rows, "k string, v double")
    shares = [0.0, 0.01, 0.5, 0.99, 1.0]
    found = {r.k: (r.n, r.q) for r in exact_quantiles(df, ["k"], "v", shares).collect()}
    expected = df.where("k is not null and v is not null").groupBy("k").agg(F.count("*").alias("n"), F.percentile("v", F.array(*map(F.lit, shares))).alias("q")).collect()
    assert found == {r.k: (r.n, r.q) for r in expected}
