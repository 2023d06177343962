"""Readers of delivered text files. The files are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from rentscope.contracts import StopCondition
from rentscope.sources.readers import convert_history, read_feed_csv, read_history_files, rescued_values


def test_history_files_align_by_name_across_separators(spark, tmp_path):
    (tmp_path / "AB.csv").write_text("RealID, survdate ,Metcode\nO1,2021-01-05,AB\nO2,2021-02-05,AB\n")
    (tmp_path / "CD.csv").write_text("metcode\trealid\textra\nCD\tO3\tx\n")
    (tmp_path / "notes.txt").write_text("not a history file\n")
    df = read_history_files(spark, str(tmp_path))
    rows = sorted((r.realid, r.metcode, r.survdate, r.extra) for r in df.collect())
    assert rows == [("O1", "AB", "2021-01-05", None), ("O2", "AB", "2021-02-05", None), ("O3", "CD", None, "x")]


def test_feed_csv_keeps_na_as_text(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text("space_id,ask_min,size\ns1,NA,100\ns2,,\n")
    df = read_feed_csv(spark, str(path), "space_id string, ask_min string, size double")
    assert sorted((r.space_id, r.ask_min, r.size) for r in df.collect()) == [("s1", "NA", 100.0), ("s2", None, None)]


def test_values_that_do_not_convert_are_kept_beside_their_row(spark, tmp_path):
    (tmp_path / "AB.csv").write_text('realid,survdate,propname,size,avail\nO1,01/05/2021,"The ""Old"" Mill,\nEast",0,see O7 \nO2,13/45/2021,--,1.5E3,-1\n')
    rows = convert_history(read_history_files(spark, str(tmp_path)), ["realid", "survdate", "propname", "size", "avail"])
    found = {r.realid: (r.survdate, r.propname, r["size"], r.avail) for r in rows.collect()}
    assert found == {"O1": (dt.date(2021, 1, 5), 'The "Old" Mill,\nEast', None, None), "O2": (None, None, 1500.0, None)}
    assert sorted((r.file.split("/")[-1], r.column, r.text) for r in rescued_values(rows).collect()) == [("AB.csv", "avail", "see O7 "), ("AB.csv", "survdate", "13/45/2021")]


def test_a_file_without_a_required_column_stops_the_load(spark, tmp_path):
    (tmp_path / "AB.csv").write_text("realid,survdate\nO1,01/05/2021\n")
    (tmp_path / "CD.csv").write_text("realid,size\nO2,5\n")
    with pytest.raises(StopCondition, match="CD.csv"):
        convert_history(read_history_files(spark, str(tmp_path)), ["realid", "survdate"])
