"""Whole tables replaced by versions: there is always one to read."""

from pyspark.sql import functions as F

from adpulse.operators.versions import make_current, publish_version, read_current


def test_readers_always_find_a_whole_version(spark, tmp_path):
    root = str(tmp_path)
    table = lambda cost: spark.range(3).select(F.lit(cost).alias("cost"), F.expr("date_add(date'2025-03-01', int(id))").alias("date"))
    costs = lambda df: sorted((r.date.day, r.cost) for r in df.collect())
    first = publish_version(table(1), root)
    reader = read_current(spark, root)
    publish_version(table(2).where("date > '2025-03-01'"), root, "second")
    assert costs(read_current(spark, root)) == [(2, 2), (3, 2)]
    assert costs(reader) == [(1, 1), (2, 1), (3, 1)] and reader.columns == ["cost", "date"]
    make_current(spark, root, first)
    assert costs(read_current(spark, root)) == [(1, 1), (2, 1), (3, 1)]
