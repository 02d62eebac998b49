"""Stores that keep every write apart: repeats, failed attempts, and dates taken from the last write."""

from __future__ import annotations

import os

from pyspark.sql.types import DateType, LongType, StructField, StructType

from pricepulse.sources import writes

ROWS = StructType([StructField("n", LongType()), StructField("date", DateType())])


def days(spark, *rows):
    return spark.createDataFrame(list(rows), "n long, day string").selectExpr("n", "cast(day as date) as date")


def values(df):
    return sorted((r.n, str(r.date)) for r in df.collect())


def test_a_write_counts_once_and_only_when_finished(spark, scratch):
    assert values(writes.read(spark, scratch, ROWS)) == []
    first = days(spark, (1, "2026-03-01"))
    assert writes.add(first, scratch, 0)
    assert not writes.add(days(spark, (9, "2026-03-09")), scratch, 0)
    # Made up for the test: an attempt that was cut off, and a second one that finished.
    first.write.parquet(f"{scratch}/write=1-cut")
    os.remove(f"{scratch}/write=1-cut/_SUCCESS")
    first.write.parquet(f"{scratch}/write=0-zz")
    assert values(writes.read(spark, scratch, ROWS)) == [(1, "2026-03-01")]
    assert writes.add(days(spark, (2, "2026-03-02")), scratch, 1)
    assert sorted((r.n, r.batch_id) for r in writes.read(spark, scratch, ROWS).collect()) == [(1, 0), (2, 1)]
    assert values(writes.read(spark, scratch, ROWS, before=1)) == [(1, "2026-03-01")]
    assert values(writes.read_latest(spark, scratch, ROWS)) == [(2, "2026-03-02")]


def test_each_date_comes_from_the_last_write_that_holds_it(spark, scratch):
    writes.replace_dates(days(spark, (1, "2026-03-01"), (2, "2026-03-02")), scratch)
    writes.replace_dates(days(spark, (3, "2026-03-02"), (4, "2026-03-03")), scratch)
    assert values(writes.read_dates(spark, scratch, ROWS)) == [(1, "2026-03-01"), (3, "2026-03-02"), (4, "2026-03-03")]
    assert values(writes.read_dates(spark, scratch, ROWS, before=1)) == [(1, "2026-03-01"), (2, "2026-03-02")]


def test_numbers_are_claimed_once(spark, scratch):
    assert [writes.claim(spark, scratch) for _ in range(3)] == [0, 1, 2]
