"""Small raw exports built inside the tests, in the declared schemas.

All names, codes and values here are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from povlens.catalog import INDICATOR_REVISIONS_SCHEMA, POVERTY_ESTIMATES_SCHEMA, indicator_series_schema

YEARS = (2010, 2011, 2013, 2015)


def poverty_rows(rows: list[dict]) -> list[tuple]:
    """Full 42-column survey rows from partial dicts; unspecified columns are NULL
    except the ones the tables promise never to be NULL."""
    defaults = {
        "reporting_level": "national",
        "survey_coverage": "national",
        "welfare_type": "consumption",
        "reporting_pop": 1000.9,
        "poverty_line": 2.0,
        "reporting_year": 2011,
    }
    out = []
    for r in rows:
        full = {**defaults, **r}
        out.append(tuple(full.get(f.name) for f in POVERTY_ESTIMATES_SCHEMA.fields))
    return out


def write_poverty(spark: SparkSession, folder: str, rows: list[dict]) -> None:
    df = spark.createDataFrame(poverty_rows(rows), POVERTY_ESTIMATES_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "poverty_estimates.parquet"))


def write_series(spark: SparkSession, folder: str, rows: list[tuple], years=YEARS) -> None:
    """rows: (country_name, country_code, indicator_name, indicator_code, *values per year)."""
    df = spark.createDataFrame(rows, indicator_series_schema(list(years)))
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "indicator_series.parquet"))


def write_revisions(spark: SparkSession, folder: str, rows: list[tuple], name: str = "indicator_revisions.parquet") -> None:
    df = spark.createDataFrame(rows, INDICATOR_REVISIONS_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))
