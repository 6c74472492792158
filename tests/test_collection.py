"""A collection that is rewritten while files keep landing: every document is read once at any time."""

import os

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from saleslane.sources import collection as C

SCHEMA = StructType([StructField("n", LongType())])


def land(spark, table, first, last, files=4):
    spark.range(first, last, numPartitions=files).toDF("n").write.mode("append").parquet(C.landed_folder(table))


def numbers(spark, table):
    return sorted(r["n"] for r in C.read_collection(spark, table, SCHEMA).collect())


def test_readers_follow_the_switch_and_old_files_may_go(spark, tmp_path):
    table = str(tmp_path / "sales")
    assert numbers(spark, table) == [] and C.compact_collection(spark, table, SCHEMA) is None
    land(spark, table, 0, 50, files=20)
    opened_before = C.read_collection(spark, table, SCHEMA)
    C.compact_collection(spark, table, SCHEMA)
    assert opened_before.count() == 50
    assert len(C.read_collection(spark, table, SCHEMA).inputFiles()) == 1

    land(spark, table, 50, 60)
    assert numbers(spark, table) == list(range(60))
    C.compact_collection(spark, table, SCHEMA)
    replaced = C.replaced_files(spark, table)
    assert len(replaced) == 24 + 1
    for file in replaced:
        os.remove(file.removeprefix("file://"))
    assert numbers(spark, table) == list(range(60))
    land(spark, table, 60, 61)
    assert numbers(spark, table) == list(range(61))


def test_a_failed_rewrite_changes_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "sales")
    land(spark, table, 0, 9)
    monkeypatch.setattr(C, "SWITCH_SCHEMA", "number")  # fails at the last step
    with pytest.raises(Exception):
        C.compact_collection(spark, table, SCHEMA)
    monkeypatch.undo()
    assert numbers(spark, table) == list(range(9)) and C.replaced_files(spark, table) == []


def test_files_of_a_stream_are_compacted(spark, tmp_path):
    source, table = str(tmp_path / "source"), str(tmp_path / "sales")
    for first in (0, 10):
        spark.range(first, first + 10).toDF("n").coalesce(2).write.mode("append").parquet(source)
        rows = spark.readStream.schema(SCHEMA).parquet(source)
        writer = rows.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True)
        writer.start(C.landed_folder(table)).awaitTermination()
        C.compact_collection(spark, table, SCHEMA)
        assert numbers(spark, table) == list(range(first + 10))
