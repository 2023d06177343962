"""The versioned table, and the jobs that keep history in it."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rentscope.plans import history_versions as HV
from rentscope.sources.tables import read_table
from rentscope.sources.versions import VersionedTable, part_name

SCHEMA = "k string, v int"


def _rows(table, version=None):
    return sorted(tuple(r) for r in table.read(version).collect())


def test_versions_stay_readable_and_can_be_restored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    assert _rows(table) == [] and table.versions() == []
    table.write(spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], SCHEMA), part_name("k"))
    table.write(spark.createDataFrame([("b", 3), ("c", 4)], SCHEMA), part_name("k"))
    table.write(spark.createDataFrame([], SCHEMA), part_name("k"), emptied=["a"])
    assert [_rows(table, v) for v in (1, 2, 3)] == [[("a", 1), ("a", 1), ("b", 2)], [("a", 1), ("a", 1), ("b", 3), ("c", 4)], [("b", 3), ("c", 4)]]
    assert table.parts(1)["a"] == table.parts(2)["a"]  # an untouched part keeps its files
    assert table.restore(1) == 4 and _rows(table) == _rows(table, 1)


def test_stopped_write_changes_nothing(spark, tmp_path):
    """The write fails after one of its two parts has been written."""
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    table.write(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), part_name("k"))
    broken = spark.createDataFrame([("a", 5), ("b", 6)], SCHEMA).coalesce(1).withColumn("v", F.when(F.col("k") == "b", F.raise_error("stopped").cast("int")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        table.write(broken, part_name("k"))
    assert table.versions() == [1] and _rows(table) == [("a", 1), ("b", 2)]


def test_two_writes_cannot_take_the_same_version(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA)
    rows = spark.createDataFrame([("a", 1)], SCHEMA)
    table.write(rows, part_name("k"))
    monkeypatch.setattr(VersionedTable, "versions", lambda self: [])
    with pytest.raises(FileExistsError):
        table.write(rows, part_name("k"))


def _merged(history, snapshots):
    """The same merge, building by building."""
    known = lambda x: None if x == -1 else x
    rows = defaultdict(list)
    for r in history:
        rows[r.realid].append((r.propname, known(r.size)))
    months = defaultdict(list)
    for r in snapshots:
        if r.linked:
            months[r.period, r.sector + r.entity_id].append(r)
    order = lambda x: (x is not None, x if x is not None else 0)
    out = []
    for (period, realid), new in sorted(months.items()):
        last = max(new, key=lambda r: (r.survdate, order(r.size), order(r.propname)))
        own = rows[realid]
        after = [(last.propname if last.propname is not None else n, last.size if last.size is not None else s) for n, s in own]
        out.append((period, realid, sum(a != b for a, b in zip(own, after)), len(new), len(own) + len(new)))
        rows[realid] = after + [(r.propname, r.size) for r in new]
    return out, sorted(map(str, ((i, *x) for i, r in rows.items() for x in r)))


def test_incremental_merge_equals_one_in_memory(spark, odd, tmp_path):
    tables = [read_table(spark, odd, t).collect() for t in ("survey_history", "snapshots")]
    report, rows = _merged(*tables)
    found = HV.incremental_history_merge(spark, odd, str(tmp_path / "h")).collect()
    assert sorted(map(tuple, found)) == report
    store = VersionedTable(spark, str(tmp_path / "h"), "realid string, propname string, size double")
    assert sorted(str(tuple(r)) for r in store.read().collect()) == rows


def test_month_touches_only_parts_with_its_buildings(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "h"), "realid string, propname string, size double")
    rows = spark.createDataFrame([(f"O{i}", "old", 1.0) for i in range(500)], store.schema)
    store.write(rows, F.pmod(F.xxhash64("realid"), F.lit(HV.HISTORY_PARTS)).cast("string"))
    month = spark.createDataFrame([("O7", dt.date(2022, 7, 1), "new", None)], "realid string, survdate date, propname string, size double")
    assert [tuple(r) for r in HV.merge_month(store, month).collect()] == [("O7", 1, 1, 2)]
    before, after = store.parts(1), store.parts(2)
    assert sum(before[p] != after[p] for p in before) == 1
