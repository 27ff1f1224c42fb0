"""Checks of the raw exports against their declared schemas.

Runs on Parquet footers only (`df.schema`), so it costs no data scan and can
guard every build before any job starts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from povlens.catalog import INDICATOR_ID_FIELDS, POVERTY_ESTIMATES_SCHEMA, YEAR_COLUMN_PATTERN

PROBLEM_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("found_type", T.StringType()),
    ]
)


class SchemaMismatchError(ValueError):
    """A required raw column is missing or has another type."""


def _check(table: str, schema: T.StructType, required: dict[str, T.DataType], extra_ok) -> list[tuple]:
    found = {f.name: f.dataType for f in schema.fields}
    rows: list[tuple] = []
    for name, dtype in required.items():
        if name not in found:
            rows.append((table, name, "missing", None))
        elif found[name] != dtype:
            rows.append((table, name, "type", found[name].simpleString()))
    for name, dtype in found.items():
        if name not in required and not extra_ok(name):
            rows.append((table, name, "extra", dtype.simpleString()))
    return rows


def poverty_estimates_problems(schema: T.StructType) -> list[tuple]:
    required = {f.name: f.dataType for f in POVERTY_ESTIMATES_SCHEMA.fields}
    return _check("poverty_estimates", schema, required, lambda _n: False)


def indicator_series_problems(schema: T.StructType) -> list[tuple]:
    rx = re.compile(YEAR_COLUMN_PATTERN)
    required: dict[str, T.DataType] = {f.name: f.dataType for f in INDICATOR_ID_FIELDS.fields}
    years = [f.name for f in schema.fields if rx.match(f.name)]
    required.update({y: T.DoubleType() for y in years})
    rows = _check("indicator_series", schema, required, lambda _n: False)
    if not years:
        rows.append(("indicator_series", "y????", "missing", None))
    return rows


def year_columns(df: DataFrame) -> list[str]:
    """The wide export's year columns: every column named y and four digits."""
    rx = re.compile(YEAR_COLUMN_PATTERN)
    return [c for c in df.columns if rx.match(c)]


def raw_schema_problems(spark: SparkSession, poverty: DataFrame, series: DataFrame) -> DataFrame:
    """One row per schema problem of the two raw exports; empty when both match."""
    rows = poverty_estimates_problems(poverty.schema) + indicator_series_problems(series.schema)
    return spark.createDataFrame(rows, PROBLEM_SCHEMA)


def _raise_fatal(rows: list[tuple]) -> None:
    fatal = [r for r in rows if r[2] in ("missing", "type")]
    if fatal:
        raise SchemaMismatchError(f"raw exports do not match their declared schemas: {fatal}")


def assert_poverty_schema(poverty: DataFrame) -> None:
    _raise_fatal(poverty_estimates_problems(poverty.schema))


def assert_series_schema(series: DataFrame) -> None:
    _raise_fatal(indicator_series_problems(series.schema))


def assert_raw_schemas(poverty: DataFrame, series: DataFrame) -> None:
    """Stops a build when a required column is missing or mistyped; extras pass."""
    _raise_fatal(poverty_estimates_problems(poverty.schema) + indicator_series_problems(series.schema))
