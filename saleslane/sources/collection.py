"""A landed collection that can be rewritten while a stream appends to it and readers read it.

The table's folder holds three things::

    landed/          many small files, appended by the streaming job
    versions/<id>/   rewritten copies: ``rows`` in few large files, and ``covers``, the landed files they hold
    current/         one row for every switch to a new copy

Readers take the rows of the latest switch and the landed files that it does
not cover, so every document is read once at any time.  A rewrite that fails
before its switch changes nothing for readers.  Files that no reader needs any
more are listed by ``replaced_files``; the store's expiry rule or an operator
removes them.  One rewrite may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TARGET_FILE_BYTES = 128 * 1024 * 1024
SWITCH_SCHEMA = "number long, version string"


def landed_folder(table: str) -> str:
    """Where the streaming job appends."""
    return f"{table.rstrip('/')}/landed"


def _version_folder(table: str, version: str, part: str) -> str:
    return f"{table.rstrip('/')}/versions/{version}/{part}"


def _files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of a folder's data files: what Spark's own planning lists for a scan.  None before anything landed."""
    try:
        return sorted(spark.read.schema("_ string").parquet(folder).inputFiles())
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def latest_switch(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """Number and version of the latest switch; (0, None) while readers use the landed files only."""
    switches = _files(spark, f"{table.rstrip('/')}/current")
    if not switches:
        return 0, None
    return tuple(spark.read.schema(SWITCH_SCHEMA).parquet(*switches).orderBy(F.desc("number")).first())


def _covered(spark: SparkSession, table: str, version: str | None) -> set[str]:
    if version is None:
        return set()
    return {r["file"] for r in spark.read.schema("file string").parquet(_version_folder(table, version, "covers")).collect()}


def _sources(spark: SparkSession, table: str) -> tuple[int, list[str], list[str]]:
    """The latest switch's number, the files that hold the current documents, and every landed file they stand for."""
    number, version = latest_switch(spark, table)
    covered = _covered(spark, table, version)
    new = [f for f in _files(spark, landed_folder(table)) if f not in covered]
    rows = _files(spark, _version_folder(table, version, "rows")) if version else []
    return number, rows + new, sorted(covered | set(new))


def read_collection(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Every document of the table once: the current copy and what has landed since."""
    _, files, _ = _sources(spark, table)
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def compact_collection(spark: SparkSession, table: str, schema: StructType, target_file_bytes: int = TARGET_FILE_BYTES) -> str | None:
    """Rewrite all current documents into files of about ``target_file_bytes``, then switch readers to them.

    Returns the new version, or None for an empty table.  Documents are dealt
    over the new files at random, so their sizes are even whatever landed.
    """
    number, files, landed = _sources(spark, table)
    if not files:
        return None
    sizes = spark.read.format("binaryFile").load(files).select("length")
    n_files = max(1, -(-sizes.agg(F.sum("length")).first()[0] // target_file_bytes))
    version = uuid.uuid4().hex
    spark.read.schema(schema).parquet(*files).repartition(n_files).write.parquet(_version_folder(table, version, "rows"))
    spark.createDataFrame([(f,) for f in landed], "file string").coalesce(1).write.parquet(_version_folder(table, version, "covers"))
    # Both are complete; from this one row on, readers use them.
    spark.createDataFrame([(number + 1, version)], SWITCH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table.rstrip('/')}/current")
    return version


def replaced_files(spark: SparkSession, table: str) -> list[str]:
    """Landed files and files of earlier copies that no new reader opens."""
    _, version = latest_switch(spark, table)
    if version is None:
        return []
    switches = spark.read.schema(SWITCH_SCHEMA).parquet(f"{table.rstrip('/')}/current")
    earlier = [r["version"] for r in switches.where(F.col("version") != version).collect()]
    old_rows = [f for v in earlier for f in _files(spark, _version_folder(table, v, "rows"))]
    return sorted(_covered(spark, table, version)) + old_rows
