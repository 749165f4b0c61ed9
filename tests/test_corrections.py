"""Exports that land again, whole or corrected, and what that moves."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import DataFrameWriter

import adpulse.operators.history as history_module
from adpulse.operators.history import apply_exports, latest_delivery, read_history
from adpulse.plans.corrections import load_corrections
from adpulse.sources.tables import FB
from tests.test_streams_outbox import SCHEMA, rows_of

COLUMNS = list(FB.columns)


def kept(spark, root):
    return sorted((r.export_id, r.date.day, r.cost) for r in read_history(spark, f"{root}/history", COLUMNS).collect())


def test_corrected_export_with_as_many_rows_replaces_the_old_figures(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    load = lambda rows: apply_exports(spark, spark.createDataFrame(rows, SCHEMA), root, COLUMNS)
    load([rows_of(1, 7, 1, 10), rows_of(1, 7, 2, 20), rows_of(1, 7, None, 5)])
    load([rows_of(2, 7, 2, 25), rows_of(2, 7, 3, 30)])
    assert load([rows_of(1, 7, None, 5), rows_of(1, 7, 2, 20), rows_of(1, 7, 1, 10)])["exports"] == 0  # the same in another order
    assert load([rows_of(1, 7, 1, 99), rows_of(1, 7, 2, 20), rows_of(1, 7, None, 5)])["exports"] == 1
    assert kept(spark, root) == [(1, 1, 99), (2, 2, 25), (2, 3, 30)]

    # The correction no longer has the 2nd and the 3rd, and the run stops once.
    with monkeypatch.context() as m:
        m.setattr(history_module, "catch_up", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load([rows_of(2, 7, 4, 40)])
    stats = load([rows_of(2, 7, 4, 40)])
    assert [d.day for d in stats["touched_dates"]] == [2, 3, 4]
    assert kept(spark, root) == [(1, 1, 99), (1, 2, 20), (2, 4, 40)]


def test_a_load_reads_only_the_dates_it_touches(spark, tmp_path, monkeypatch):
    """The plan that rebuilds history filters the date partitions of the deliveries."""
    root, plans = str(tmp_path), []

    def latest(rows):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            rows.explain()
        plans.append(out.getvalue())
        return latest_delivery(rows)

    monkeypatch.setattr(history_module, "latest_delivery", latest)
    for export, days in ((1, range(1, 9)), (2, [9])):
        apply_exports(spark, spark.createDataFrame([rows_of(export, 7, d, d) for d in days], SCHEMA), root, COLUMNS)
    assert "PartitionFilters: [date#" in plans[-1].replace("isnotnull(", "") and "2025-03-09" in plans[-1]
    assert "2025-03-08" not in plans[-1]


def test_history_takes_rows_from_where_deliveries_keep_them(spark, tmp_path, monkeypatch):
    """Only what arrives is shuffled; dates go from the deliveries to history file by file."""
    shuffled, write = [], history_module.write_partitioned

    def spy(df, path, *args, by_date=False, **more):
        shuffled.append((path.rsplit("/", 1)[-1], not by_date))
        write(df, path, *args, by_date=by_date, **more)

    monkeypatch.setattr(history_module, "write_partitioned", spy)
    for export in (1, 2):
        apply_exports(spark, spark.createDataFrame([rows_of(export, 7, 1, export)], SCHEMA), str(tmp_path), COLUMNS)
    assert shuffled == [("deliveries", True), ("history", False)] * 2
    assert kept(spark, str(tmp_path)) == [(2, 1, 2)]


def test_rows_are_not_sorted_before_they_are_written(spark, tmp_path, monkeypatch):
    """Spark plans no sort of the rows that go to deliveries and history; it would spill on large loads."""
    plans, parquet = {}, DataFrameWriter.parquet

    def spy(writer, path, *args, **more):
        if "cost" in writer._df.columns:
            writer._df.select("cost", "date").createOrReplaceTempView("rows_to_write")
            plans[path.rsplit("/", 1)[-1]] = spark.sql("EXPLAIN INSERT INTO kept_by_date SELECT * FROM rows_to_write").first()[0]
        parquet(writer, path, *args, **more)

    spark.sql("CREATE TABLE kept_by_date (cost bigint, date date) USING parquet PARTITIONED BY (date)")
    try:
        monkeypatch.setattr(DataFrameWriter, "parquet", spy)
        apply_exports(spark, spark.createDataFrame([rows_of(1, 7, d, d) for d in (1, 2)], SCHEMA), str(tmp_path), COLUMNS)
    finally:
        spark.sql("DROP TABLE kept_by_date")
    assert set(plans) == {"deliveries", "history"}
    assert all("InsertInto" in p and "Sort [date" not in p for p in plans.values())


def test_published_rows_that_a_correction_moves(spark, tmp_path):
    rows = [rows_of(1, 7, 1, 10), rows_of(1, 7, 2, 20), rows_of(2, 8, 3, 30), rows_of(2, 8, 4, 40), rows_of(3, 8, 6, 5)]
    again = [rows_of(2, 8, 3, 60), rows_of(2, 8, 4, 40)]
    df = lambda r: spark.createDataFrame(r, SCHEMA)
    got = load_corrections(spark, FB, df(rows), df(again), str(tmp_path)).collect()
    assert sorted((r.date.day, r.dmc3, r.cost_before, r.cost_after, r.cost_pct_after) for r in got) == [
        (3, "TOTAL", 30.0, 60.0, 200.0), (3, "Tivi", 30.0, 60.0, 200.0),
        (4, "TOTAL", 40.0, 40.0, pytest.approx(-100 / 3)), (4, "Tivi", 40.0, 40.0, pytest.approx(-100 / 3))]
    assert load_corrections(spark, FB, df(rows[:3] + rows[4:] + again[1:]), df([]), f"{tmp_path}/none").isEmpty()
    assert {r.date for r in got} == {dt.date(2025, 3, 3), dt.date(2025, 3, 4)}
