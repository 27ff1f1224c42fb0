"""Versions of a set of stored tables that change over together.

Each build writes its tables to a folder of its own and then adds one record that names
them all. The latest record says which version is current. Readers look it up
once and read that version's files to the end, whatever is published meanwhile. Nothing is
ever overwritten, so an earlier version can be made current again; folders that no
one needs any more are for their owner to remove.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from povlens.sources.io import write_parquet

_RECORD = "event long, version long, paths map<string, string>"


def _records(spark: SparkSession, root: str) -> list:
    try:
        records = spark.read.schema(_RECORD).parquet(f"{root}/records")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return records.orderBy("event").collect()


def _add_record(spark: SparkSession, root: str, version: int, paths: Mapping[str, str], event: int) -> None:
    # One row makes one file, which appears under its name when it is complete.
    spark.createDataFrame([(event, version, dict(paths))], _RECORD).coalesce(1).write.mode("append").parquet(f"{root}/records")


def publish_paths(spark: SparkSession, root: str, paths: Mapping[str, str]) -> int:
    """Makes tables that are already written the current version; returns its number. One publisher at a time."""
    records = _records(spark, root)
    version = 1 + max((r["version"] for r in records), default=0)
    _add_record(spark, root, version, paths, len(records) + 1)
    return version


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> int:
    """Writes the tables and makes them the current version; a failure on the way changes nothing for readers."""
    folder = f"{root}/v={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    for name, table in tables.items():
        write_parquet(table, f"{folder}/{name}")
    return publish_paths(spark, root, {name: f"{folder}/{name}" for name in tables})


def restore(spark: SparkSession, root: str, version: int) -> None:
    """Makes an earlier version current again."""
    records = _records(spark, root)
    paths = next((r["paths"] for r in records if r["version"] == version), None)
    if paths is None:
        raise ValueError(f"{root} has no version {version}")
    _add_record(spark, root, version, paths, len(records) + 1)


def version_paths(spark: SparkSession, root: str, version: int | None = None) -> dict[str, str]:
    """Folders of all tables of one version, the current one by default; empty if there is none."""
    records = [r for r in _records(spark, root) if version in (None, r["version"])]
    return dict(records[-1]["paths"]) if records else {}


def open_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """All tables of one version, the current one by default."""
    return {name: spark.read.parquet(path) for name, path in version_paths(spark, root, version).items()}


def sql_on_version(spark: SparkSession, root: str, text: str, version: int | None = None) -> DataFrame:
    """Runs a SELECT statement in which the tables of one version go by their names."""
    tables = ", ".join(f"{name} AS (SELECT * FROM parquet.`{path}`)" for name, path in version_paths(spark, root, version).items())
    return spark.sql(f"WITH {tables} SELECT * FROM (\n{text}\n)")


def list_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per version and table: version, table_name, row_count, filled (non-NULL cells) and current."""
    records = _records(spark, root)
    parts = [spark.createDataFrame([], "version int, table_name string, row_count long, filled long, current boolean")]
    for version, paths in {r["version"]: r["paths"] for r in records}.items():
        for name, path in sorted(paths.items()):
            table = spark.read.parquet(path)
            filled = sum((F.count(F.col(f"`{c}`")) for c in table.columns), F.lit(0))
            counts = table.agg(F.count("*").alias("row_count"), filled.alias("filled"))
            place = [F.lit(version).cast("int").alias("version"), F.lit(name).alias("table_name")]
            parts.append(counts.select(*place, "row_count", "filled", F.lit(version == records[-1]["version"]).alias("current")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
