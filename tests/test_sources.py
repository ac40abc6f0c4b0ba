"""CSV exports read as text, header mapping and gate enforcement, on small
files and tables built here (the names and values are made up for the tests)."""

from __future__ import annotations

import pytest
from menulytics.sources.sinks import write_csv


def test_csv_sink_joins_arrays(spark, tmp_path):
    df = spark.createDataFrame([(1, ["a", "b"])], "id int, tags array<string>")
    assert write_csv(df, str(tmp_path / "out")) == 1
    assert spark.read.option("header", True).csv(str(tmp_path / "out")).collect()[0].tags == "a, b"


def test_csv_sink_counts_records_not_lines(spark, tmp_path):
    rows = [(1, 'say "hi"\nthen, go'), (2, "plain")]
    assert write_csv(spark.createDataFrame(rows, "id int, note string"), str(tmp_path / "out")) == 2
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(str(tmp_path / "out"))
    assert sorted((int(r.id), r.note) for r in back.collect()) == rows


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path, monkeypatch):
    from menulytics.sources import sinks
    monkeypatch.setattr(sinks, "CSV_RECORDS_PER_FILE", 2)
    rows = spark.createDataFrame([(i, f"two\nlines {i}") for i in range(5)], "id long, note string").coalesce(1)
    assert sinks.write_csv(rows, str(tmp_path / "notes")) == 5
    assert len(list((tmp_path / "notes").glob("*.csv"))) == 3
