"""Scans and sinks: Parquet tables, CSV text, stored catalog tables.

Paths always come from the caller. Readers return lazy DataFrames, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens a raw CSV export may use for a missing value; each becomes NULL.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NaN", "null", "None")

# Further markers that common CSV readers also treat as missing by default.
MORE_MISSING_TOKENS: tuple[str, ...] = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "NULL",
    "n/a",
    "nan",
)

# Columns that carry the input order of a Parquet scan.
ORDER_FILE = "_input_file"
ORDER_ROW = "_input_row"


def table_path(root: str, name: str) -> str:
    """Location of one named Parquet table inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the table `name` from a folder holding one Parquet table per name."""
    return spark.read.parquet(table_path(root, name))


def with_input_order(df: DataFrame) -> DataFrame:
    """Adds the scan's file path and row position within that file.

    Must be applied directly on a Parquet scan, before any shuffle: it is the
    only record of "first in input order" once rows are distributed.
    """
    return df.withColumns(
        {ORDER_FILE: F.col("_metadata.file_path"), ORDER_ROW: F.col("_metadata.row_index")}
    )


def input_order() -> Column:
    """Sortable struct of the input order columns (file path, then row)."""
    return F.struct(F.col(ORDER_FILE), F.col(ORDER_ROW))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _csv_options(quote_all: bool = False) -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "quoteAll": "true" if quote_all else "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "emptyValue": '""',
    }


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Overwrites a CSV folder: a header row, quotes doubled, NULL as an empty field.

    Empty strings are written as `""` so they read back as empty, not NULL. With
    `quote_all` every field has quotes and NULLs are `""` too, for readers that expect it.
    """
    df.write.mode("overwrite").options(**_csv_options(quote_all)).csv(path)


_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a CSV folder written by :func:`write_csv` back with a declared schema.

    An unquoted empty field is NULL; a quoted empty field is the empty string.
    """
    df = (
        spark.read.schema(schema)
        .options(
            header="true",
            quote='"',
            escape='"',
            multiLine="true",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            nullValue="",
            emptyValue=_EMPTY_MARK,
            mode="FAILFAST",
        )
        .csv(path)
    )
    fixed = {
        f.name: F.when(F.col(f"`{f.name}`") == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f"`{f.name}`"))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(fixed) if fixed else df


class MissingColumnsError(ValueError):
    """A raw file lacks a column the jobs require."""


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Points the catalog table `name` at the Parquet folder `path`, so reruns never double rows.

    A table with the same columns changes over in one step; only one whose columns
    changed is dropped and created anew.
    """
    location = path.replace("'", "\\'")
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def store_table(df: DataFrame, name: str, path: str) -> None:
    """Creates or replaces a stored table: writes `df` to `path`, then registers it."""
    write_parquet(df, path)
    register_table(df.sparkSession, name, path)


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns {missing}")
