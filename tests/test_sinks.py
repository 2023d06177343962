"""Round trips of the stores: snapshot partitions and the streaming
latest-state table, including a rerun and a replayed batch."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

import support
from rentscope.settings import Period
from rentscope.sources import store
from rentscope.streaming import latest_state as S


def _rows(df):
    return support.spark_rows(df)[1]


def test_snapshot_write_replaces_only_its_period(spark, small, tmp_path):
    snaps = spark.read.parquet(f"{small}/snapshots.parquet")
    target = str(tmp_path / "store")
    store.write_snapshot(snaps, target)
    before = _rows(store.read_snapshots(spark, target).select(*snaps.columns))
    july = snaps.filter((F.col("sector") == "O") & (F.col("period") == F.lit(dt.date(2022, 7, 1))))
    store.write_snapshot(july, target)
    store.write_snapshot(july, target)
    after = store.read_snapshots(spark, target).select(*snaps.columns)
    assert _rows(after) == before == _rows(snaps)
    earlier = store.read_snapshots(spark, target, before=Period(2022, 7))
    assert earlier.filter(F.col("period") >= F.lit(dt.date(2022, 7, 1))).count() == 0
    assert not any(p.name != "_staging" and p.name.startswith("_") for p in Path(target).iterdir())


def test_stream_state_equals_batch_state_after_restart_and_replay(spark, small, tmp_path):
    listings = spark.read.parquet(f"{small}/listings.parquet")
    source = tmp_path / "deliveries"
    # Three delivery files in an order unrelated to loaded_at.
    for i in range(3):
        listings.filter(F.pmod(F.xxhash64("space_id", "loaded_at"), F.lit(3)) == i).coalesce(1).write.parquet(str(source / f"part{i}"))
    files = sorted(source.glob("part*/*.parquet"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for n, f in enumerate(files):
        (flat / f"delivery{n}.parquet").write_bytes(f.read_bytes())
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    first = _rows(S.run_latest_state(spark, str(flat), state, ckpt, max_files_per_trigger=1))
    expected = _rows(S.latest_rows(listings))
    assert first == expected
    # A rerun finds nothing new; replaying the last batch (its commit removed) changes nothing.
    assert _rows(S.run_latest_state(spark, str(flat), state, ckpt, max_files_per_trigger=1)) == expected
    commits = sorted((p for p in (Path(ckpt) / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    checksum = last.with_name(f".{last.name}.crc")
    if checksum.exists():
        checksum.unlink()
    assert _rows(S.run_latest_state(spark, str(flat), state, ckpt, max_files_per_trigger=1)) == expected


def test_stream_reads_tables_in_one_file_and_in_parts(spark, small, tmp_path):
    listings = spark.read.parquet(f"{small}/listings.parquet")
    listings.repartition(3).write.parquet(str(tmp_path / "listings.parquet"))
    expected = _rows(S.latest_rows(listings))
    assert _rows(S.listing_stream_latest_state(spark, str(tmp_path))) == expected
    assert _rows(S.listing_stream_latest_state(spark, small)) == expected
