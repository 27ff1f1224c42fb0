"""Survey export files ingested as they arrive in a folder.

The stream itself only lists new files. Each micro-batch checks the footer
schema of its files: one that lacks a required column or has a wrong type is
rejected as a whole and reported, never half-loaded. The others are read and
cleaned (see `surveys_clean`) and written to a folder named by the batch
id, with overwrite, so a batch re-run after a failure replaces its own
output and a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from povlens.catalog import POVERTY_ESTIMATES_SCHEMA
from povlens.plans.surveys import surveys_clean
from povlens.sources.validation import poverty_estimates_problems

_FILE = "__source_file"


def survey_file_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The path of each row's file; none of the files' columns are read."""
    reader = spark.readStream.schema(POVERTY_ESTIMATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{glob}").select(F.col("_metadata.file_path").alias(_FILE))


def _ingest_batch(base: str):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = [r[0] for r in batch.select(_FILE).distinct().collect()]
        rejected = []
        for path in files:
            fatal = [p for p in poverty_estimates_problems(spark.read.parquet(path).schema) if p[2] != "extra"]
            if fatal:
                rejected.append((batch_id, path, ", ".join(f"{p[1]}: {p[2]}" for p in fatal)))
        good = sorted(set(files) - {r[1] for r in rejected})
        rows = spark.read.schema(POVERTY_ESTIMATES_SCHEMA).parquet(*good) if good else spark.createDataFrame([], POVERTY_ESTIMATES_SCHEMA)
        surveys_clean(rows).write.mode("overwrite").parquet(f"{base}/table/batch={batch_id}")
        report = spark.createDataFrame(rejected, "batch_id long, file_path string, problems string")
        report.write.mode("overwrite").parquet(f"{base}/rejected/batch={batch_id}")

    return ingest


def read_ingested(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned survey table: every accepted row of every processed file."""
    return spark.read.parquet(f"{base}/table").drop("batch")


def read_rejected(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/rejected").drop("batch")


def ingest_survey_files(
    spark: SparkSession,
    folder: str,
    glob: str,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Processes every survey file not yet seen and returns the cleaned table."""
    query = (
        survey_file_stream(spark, folder, glob, max_files_per_trigger)
        .writeStream.foreachBatch(_ingest_batch(base))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_ingested(spark, base)
