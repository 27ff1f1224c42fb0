"""Building, storing and exporting the tables.

The build writes each stage once as a Parquet table and reads it back for
the stages that depend on it, so the long indicator table and the cleaned
surveys are computed once (not once per topic) and every later stage's
lineage starts at a durable file.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from povlens.catalog import POVERTY_ESTIMATES_SCHEMA
from povlens.plans import indicators as ind
from povlens.plans import surveys as sv
from povlens.plans.revisions import apply_revisions, latest_revisions
from povlens.plans.versions import publish_paths
from povlens.session import materialize
from povlens.sources.io import (
    register_table,
    read_csv,
    read_table,
    with_input_order,
    write_csv,
    write_parquet,
)
from povlens.sources.validation import assert_poverty_schema, assert_raw_schemas, assert_series_schema

STORED_TABLES = ("country_indicators", "poverty_surveys", "region")


@dataclass
class RawExports:
    """The raw exports, read from a folder holding one Parquet table per name.

    With `validate=True` (the default) the two main exports are checked against
    their declared schemas whenever read; the check reads only file footers.
    """

    spark: SparkSession
    root: str
    validate: bool = True

    def poverty_estimates(self) -> DataFrame:
        df = read_table(self.spark, self.root, "poverty_estimates")
        if self.validate:
            assert_poverty_schema(df)
        return df

    def poverty_in_order(self) -> DataFrame:
        return with_input_order(self.poverty_estimates())

    def indicator_series(self) -> DataFrame:
        df = read_table(self.spark, self.root, "indicator_series")
        if self.validate:
            assert_series_schema(df)
        return df

    def indicator_revisions(self) -> DataFrame:
        return read_table(self.spark, self.root, "indicator_revisions")

    def revisions_in_order(self) -> DataFrame:
        return with_input_order(self.indicator_revisions())

    def series_meta(self) -> DataFrame:
        return read_table(self.spark, self.root, "series_meta")


@dataclass
class Derived:
    """Derived tables of one set of raw exports.

    Each is planned from the scans, so Catalyst prunes what it needs. Only the
    short list of places is written once, as both dimensions and the list of
    surveyed economies come from it.
    """

    raw: RawExports

    @cached_property
    def places(self) -> DataFrame:
        return materialize(sv.places(self.raw.poverty_in_order()))

    def surveys_clean(self) -> DataFrame:
        return sv.surveys_clean(self.raw.poverty_estimates())

    def region_dimension(self) -> DataFrame:
        return sv.region_dimension(self.places)

    def country_dimension(self) -> DataFrame:
        return sv.country_dimension(self.places)

    def indicators_long(self) -> DataFrame:
        return ind.indicators_long(self.raw.indicator_series())

    def indicators_in_scope(self) -> DataFrame:
        return ind.in_scope_from_series(self.raw.indicator_series(), self.places)

    def country_indicators(self) -> DataFrame:
        return ind.country_indicators(self.indicators_in_scope(), self.country_dimension(), self.region_dimension())

    def revised_country_indicators(self) -> DataFrame:
        """The wide table with the latest revision of every cell applied."""
        revised, _unmatched = apply_revisions(self.indicators_in_scope(), latest_revisions(self.raw.indicator_revisions()))
        return ind.country_indicators(revised, self.country_dimension(), self.region_dimension())

    def poverty_surveys(self) -> DataFrame:
        return sv.poverty_surveys(self.surveys_clean(), self.country_dimension(), self.region_dimension())


def build_tables(spark: SparkSession, raw: RawExports, out_dir: str, quarantine: bool = False) -> dict[str, str]:
    """Writes every entity and analytical table under `out_dir`; returns name -> path.

    Fails on the first error (schema mismatch, NULL cast, write failure). With
    `quarantine=True`, rows that would break or drop out of the builds are first
    written with their reasons to `survey_quarantine`, and rows lacking a survey
    year or population are kept out of `surveys_clean` instead of failing it.
    """
    poverty, series = raw.poverty_estimates(), raw.indicator_series()
    assert_raw_schemas(poverty, series)
    paths: dict[str, str] = {}

    def put(name: str, df: DataFrame, **kw) -> DataFrame:
        path = f"{out_dir}/{name}"
        write_parquet(df, path, **kw)
        paths[name] = path
        return spark.read.parquet(path)

    d = Derived(raw)
    fit = sv.rows_fit_for_clean(poverty) if quarantine else poverty
    first = {
        "surveys_clean": sv.surveys_clean(fit),
        "region_dimension": d.region_dimension(),
        "country_dimension": d.country_dimension(),
        "indicators_long": ind.indicators_long(series),
        "indicators_in_scope": d.indicators_in_scope(),
    }
    if quarantine:
        first["survey_quarantine"] = sv.quarantine_reasons(poverty)
    done = write_concurrently(first, put)
    clean, region, country, in_scope = (
        done["surveys_clean"],
        done["region_dimension"],
        done["country_dimension"],
        done["indicators_in_scope"],
    )
    second = {t: ind.topic_table(in_scope, t) for t in ("demography", "economy", "education", "employment", "health")}
    second.update(
        {
            "survey": sv.survey(clean),
            "decile": sv.decile_for_export(sv.decile(clean)),
            "life_expectancy": ind.life_expectancy(in_scope),
            "population": ind.population(in_scope),
            "country_indicators": ind.country_indicators(in_scope, country, region),
            "poverty_surveys": sv.poverty_surveys(clean, country, region),
        }
    )
    write_concurrently(second, put)
    return paths


def write_concurrently(tables: dict[str, DataFrame], put, threads: int = 8) -> dict[str, DataFrame]:
    """Runs independent table writes as concurrent Spark jobs; returns name -> read-back.

    Each write is its own job, so small tables no longer wait for each other;
    the first failure is raised after all writes have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(threads, len(tables))) as pool:
        futures = {name: pool.submit(put, name, df) for name, df in tables.items()}
    return {name: f.result() for name, f in futures.items()}


def build_warehouse(
    spark: SparkSession, raw: RawExports, out_dir: str, database: str | None = None, quarantine: bool = False
) -> DataFrame:
    """Builds every table and stores country_indicators, poverty_surveys and
    region, replacing earlier versions (reruns never double rows). Returns
    (table_name, row_count, column_count) per stored table.

    Every build writes to a folder of its own, `out_dir`/v=<time>, and is then published
    as one version of all three tables (see `plans.versions`), so a failed build leaves
    the stored tables as they were. The catalog's tables of the same names change over
    one after another; read a version where all three must fit together. Folders of
    earlier builds stay until their owner removes them."""
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    paths = build_tables(spark, raw, f"{out_dir}/v={version}", quarantine)
    prefix = f"{database}." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    sources = {
        "country_indicators": paths["country_indicators"],
        "poverty_surveys": paths["poverty_surveys"],
        "region": paths["region_dimension"],
    }
    publish_paths(spark, out_dir, sources)
    for name, path in sources.items():
        register_table(spark, prefix + name, path)
    return stored_table_shapes(spark, [prefix + n for n in STORED_TABLES])


def stored_table_shapes(spark: SparkSession, names: list[str]) -> DataFrame:
    parts = []
    for name in names:
        t = spark.table(name)
        parts.append(
            t.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name.split(".")[-1]).alias("table_name"),
                "row_count",
                F.lit(len(t.columns)).alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Writes each table as a header CSV folder and returns (table_name,
    row_count) counted from what reads back with the table's schema."""
    def put(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}"
        write_csv(df, path)
        return read_csv(spark, path, df.schema)

    backs = write_concurrently(tables, put)
    parts = [
        back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, back in backs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entity_tables(d: Derived) -> dict[str, DataFrame]:
    """The topic and survey entity tables, as written by the CSV export.

    The long in-scope rows and the cleaned surveys feed seven and two tables;
    each is checkpointed once so the raw exports are read once, not per table.
    """
    in_scope = materialize(d.indicators_in_scope())
    clean = materialize(d.surveys_clean())
    tables = {t: ind.topic_table(in_scope, t) for t in ("demography", "economy", "education", "employment", "health")}
    tables["life_expectancy"] = ind.life_expectancy(in_scope)
    tables["population"] = ind.population(in_scope)
    tables["region_dimension"] = d.region_dimension()
    tables["country_dimension"] = d.country_dimension()
    tables["survey"] = sv.survey(clean)
    tables["decile"] = sv.decile_for_export(sv.decile(clean))
    return tables


def store_partitioned_by_year(ci: DataFrame, path: str) -> DataFrame:
    """Writes the wide table with one folder per year and returns rows per year
    read back from the folders.

    Rows are range-partitioned on (year, country) before the write, so each
    task writes few year folders and a large year is split across tasks.
    """
    n = int(ci.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    write_parquet(ci.repartitionByRange(n, "year", "country_code"), path, partition_by=["year"])
    back = ci.sparkSession.read.parquet(path)
    return back.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def read_partitioned_indicators(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Reads the year-partitioned wide table (one year alone when given) in table order."""
    from povlens.catalog import COUNTRY_IDS, wide_measure_columns

    df = spark.read.parquet(path)
    if year is not None:
        df = df.where(F.col("year") == F.lit(year))
    return df.select(*COUNTRY_IDS, *[F.col(f"`{c}`") for c in wide_measure_columns()])


def load_csv_exports(spark: SparkSession, poverty_csv: str, series_csv: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Loads both raw exports from CSV text with their declared types.

    Every missing-value token becomes NULL (never NaN), text keeps its spaces,
    and a header lacking a required column stops the load. With `out_dir`
    the typed tables are written as Parquet and read back from there.
    """
    from povlens.catalog import INDICATOR_ID_FIELDS, YEAR_COLUMN_PATTERN
    from povlens.sources.csv_text import read_csv_typed

    tables = {
        "poverty_estimates": read_csv_typed(spark, poverty_csv, POVERTY_ESTIMATES_SCHEMA),
        "indicator_series": read_csv_typed(spark, series_csv, INDICATOR_ID_FIELDS, YEAR_COLUMN_PATTERN),
    }
    if out_dir:

        def put(name: str, df: DataFrame) -> DataFrame:
            write_parquet(df, f"{out_dir}/{name}")
            return spark.read.parquet(f"{out_dir}/{name}")

        tables = write_concurrently(tables, put)
    return tables


def apply_revisions_to_stored(spark: SparkSession, table: str, revisions: DataFrame, base: str) -> DataFrame:
    """Upserts the latest revisions into the stored long table `table`.

    The revised table is written as a new version under `base` and the catalog
    name is pointed at it; revisions matching no row go to a side table
    `<base>/unmatched/v=<n>`. Applying the same feed again yields the same
    values. Returns the unmatched revisions.
    """
    current = spark.table(table)
    location = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r[0] == "Location"]
    path = location[0][1] if location else ""
    version = int(path.rsplit("v=", 1)[1]) + 1 if "/v=" in path else 1
    revised, unmatched = apply_revisions(current, latest_revisions(revisions))
    new_path = f"{base}/v={version}"
    write_parquet(revised, new_path)
    write_parquet(unmatched, f"{base}/unmatched/v={version}")
    register_table(spark, table, new_path)
    return spark.read.parquet(f"{base}/unmatched/v={version}")
