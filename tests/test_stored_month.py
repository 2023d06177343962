"""A commercial month is written in full, and writing it again changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rentscope.contracts import StopCondition
from rentscope.operators import history as H
from rentscope.operators import maintenance as M
from rentscope.plans import monthly_jobs as mj
from rentscope.settings import Period


@pytest.fixture(scope="module")
def tables(spark, small, tmp_path_factory):
    """The small tables with one history row per id, so that structural values cannot vary."""
    root = tmp_path_factory.mktemp("tables")
    for name in os.listdir(small):
        if name != "survey_history.parquet":
            os.symlink(f"{small}/{name}", root / name)
    history = spark.read.parquet(f"{small}/survey_history.parquet")
    history.groupBy("realid").agg(F.min(F.struct(*[c for c in history.columns if c != "realid"])).alias("r")).select("realid", "r.*").select(*history.columns).write.parquet(str(root / "survey_history.parquet"))
    return str(root)


def _stored(spark, out, letter):
    rows = spark.read.parquet(f"{out}/merged_history/{letter}/2022-07").select("realid", "survdate", "size", "avail", "origin")
    return sorted(map(str, rows.collect()))


def test_month_can_be_written_again(spark, tables, tmp_path):
    run = mj.run_commercial(spark, tables, "2022-07")
    mj.write_commercial(run, str(tmp_path))
    first = {letter: _stored(spark, tmp_path, letter) for letter in "OIR"}
    mj.write_commercial(run, str(tmp_path))
    assert {letter: _stored(spark, tmp_path, letter) for letter in "OIR"} == first
    delivered = H.sector_rows(spark.read.parquet(f"{tables}/survey_history.parquet"), "O").count()
    accepted = run.entities.filter("letter = 'O'").count()
    built = mj.construction_snapshot(run, spark.read.parquet(f"{tables}/snapshots.parquet").filter("period < date '2022-07-01'")).filter("sector = 'O'").count()
    snapshots = spark.read.parquet(f"{tables}/snapshots.parquet")
    earlier = snapshots.filter("period < date '2022-07-01'")
    failed = {(r.sector, r.entity_id) for r in M.revalidate_snapshots(snapshots, spark.read.parquet(f"{tables}/properties.parquet"), Period.parse("2022-07")).collect()}
    past = [r for r in earlier.collect() if r.linked or (r.sector, r.entity_id) not in failed]
    assert len(first["O"]) == delivered + sum(r.sector == "O" for r in past) + accepted + built and accepted > 0
    assert failed and len(past) < earlier.count()
    stored = mj.snapshot_store(run, str(tmp_path)).read().filter("period < date '2022-07-01'").collect()
    assert sorted((r.sector, str(r.period), r.entity_id) for r in stored) == sorted((r.sector, str(r.period), r.entity_id) for r in past)


def test_update_returns_the_whole_history(spark, tables, tmp_path):
    found = mj.commercial_monthly_update(spark, tables, "2022-07")
    counts = {(r.sector, r.origin): r["count"] for r in found.groupBy("sector", "origin").count().collect()}
    history = spark.read.parquet(f"{tables}/survey_history.parquet")
    assert all(counts[letter, "history"] == H.sector_rows(history, letter).count() for letter in "OIR")
    assert all(counts[letter, "snapshot"] > 0 for letter in "OIR") and counts["O", "current"] > 0


def test_varying_history_stops_before_anything_is_written(spark, small, tmp_path):
    with pytest.raises(StopCondition):
        mj.write_commercial(mj.run_commercial(spark, small, "2022-07"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
