"""The streaming jobs converge to their batch definitions whatever the batch
boundaries, and a restart over new files neither loses nor repeats input."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from menulytics import reports
from menulytics.sources.tables import SCHEMAS, TABLES
from menulytics.streaming.bookings import ingest_bookings
from tests.conftest import ts

STREAMED = {"order_lines": "ingested_at", "bookings": "updated_at"}


def _split(src: str, folder: str, table: str, order: str, parts: int = 3) -> list[str]:
    """Write ``table`` as ``parts`` single files in arrival order; return their paths."""
    data = pq.read_table(f"{src}/{table}.parquet").sort_by(order)
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/{table}_part{i + 1}.parquet"
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def staged(data_dir, tmp_path_factory):
    """The odd sample with streamed tables split by arrival into three files;
    the last file of each is held back in a side folder."""
    src = f"{data_dir}/odd"
    folder = str(tmp_path_factory.mktemp("streams"))
    held = str(tmp_path_factory.mktemp("held"))
    for table in TABLES:
        if table not in STREAMED:
            shutil.copyfile(f"{src}/{table}.parquet", f"{folder}/{table}.parquet")
    late = {}
    for table, order in STREAMED.items():
        paths = _split(src, folder, table, order)
        late[table] = shutil.move(paths[-1], f"{held}/{paths[-1].rsplit('/', 1)[1]}")
    return src, folder, late


@pytest.fixture(scope="module")
def split_all(data_dir, tmp_path_factory):
    """The odd sample with the streamed tables split into three files each."""
    src = f"{data_dir}/odd"
    folder = str(tmp_path_factory.mktemp("split-all"))
    for table in TABLES:
        if table not in STREAMED:
            shutil.copyfile(f"{src}/{table}.parquet", f"{folder}/{table}.parquet")
    for table, order in STREAMED.items():
        _split(src, folder, table, order)
    return src, folder


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bookings_stream(spark, staged, tmp_path):
    src, folder, late = staged
    out = str(tmp_path / "bookings")
    ingest_bookings(spark, folder, out, max_files_per_trigger=1)
    shutil.copyfile(late["bookings"], f"{folder}/{late['bookings'].rsplit('/', 1)[1]}")
    final = ingest_bookings(spark, folder, out, max_files_per_trigger=1)
    assert _same(final, reports.ingest_bookings_batch(spark, src))


def _check_daily(spark, src, got):
    """The totals equal those of the current lines at current prices."""
    lines = reports.clean_order_lines(spark, src)
    priced = reports.price_lines(spark, src).join(lines.select("order_id", "line_no", "order_ts"),
                                                     ["order_id", "line_no"])
    expected = {}
    for r in priced.collect():
        key = (r.site_id, r.order_ts.date())
        e = expected.setdefault(key, [0, 0, 0.0, 0.0])
        e[0] += 1
        e[1] += r.qty
        e[2] += r.line_revenue or 0.0
        e[3] += r.line_gp or 0.0
    rows = {(r.site_id, r.sale_date): r for r in got.collect()}
    assert set(rows) == set(expected)
    for key, (n, units, revenue, gp) in expected.items():
        r = rows[key]
        assert (r.lines, r.units) == (n, units)
        assert r.revenue == pytest.approx(revenue, abs=1e-6) and r.gross_profit == pytest.approx(gp, abs=1e-6)


def test_stream_reads_a_table_stored_as_part_files(spark, data_dir, tmp_path):
    src, folder = f"{data_dir}/odd", tmp_path / "tables"
    spark.read.parquet(f"{src}/bookings.parquet").repartition(3).write.parquet(str(folder / "bookings.parquet"))
    for table in ("sites", "staff_roster"):
        shutil.copyfile(f"{src}/{table}.parquet", folder / f"{table}.parquet")
    final = ingest_bookings(spark, str(folder), str(tmp_path / "out"), max_files_per_trigger=2)
    assert _same(final, reports.ingest_bookings_batch(spark, src))


def _arrive(spark, folder, name, *lines):
    """Add a file of till lines: (line_no, order time, item, quantity, arrival day)."""
    rows = [(1, 7, no, time, None, item, qty, None, None, ts(f"2024-03-{day:02}")) for no, time, item, qty, day in lines]
    spark.createDataFrame(rows, SCHEMAS["order_lines"]).coalesce(1).write.parquet(f"{folder}/order_lines_{name}.parquet")
