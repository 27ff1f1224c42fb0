"""The revision feed read as a stream.

Two jobs:

* `maintain_latest_revisions` keeps a table of the latest value per
  (economy, indicator, year). A streaming aggregation holds, per cell, the
  winning revision and the set of revision ids seen, so late rows still win
  when their publication time is latest and redeliveries never count twice.
  Each micro-batch writes only the cells it changed; the table is read by
  taking every cell from the newest batch that touched it (merge on read),
  and every few batches the changes are folded into a compacted snapshot.
  A micro-batch therefore costs in proportion to its own changes, not to
  the size of the table.
* `revisions_per_day` counts distinct revisions, economies and withdrawals
  per publication day. Redeliveries are dropped by a watermarked
  deduplication on the revision id (46 days, above the feed's 45-day lateness
  bound); each micro-batch writes its per-(day, economy) counts as one part.

Progress lives in a checkpoint under the given base folder. Every
micro-batch writes to a folder named by its batch id with overwrite, so a
batch re-run after a failure replaces its own output: a restart neither
loses nor double counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from povlens.catalog import INDICATOR_REVISIONS_SCHEMA
from povlens.plans.revisions import LATEST_COLUMNS, REV_KEY

LATENESS_BOUND = "46 days"

_LATEST_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("revision_id", T.LongType()),
        T.StructField("revisions", T.LongType()),
    ]
)


def revision_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed as a stream of Parquet files arriving in `folder` (oldest first)."""
    reader = spark.readStream.schema(INDICATOR_REVISIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{glob}")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _resolve(spark: SparkSession, base: str, upto: int | None = None) -> DataFrame | None:
    """The maintained table as of micro-batch `upto` (or the newest): the latest
    compacted snapshot plus every later batch's changed cells, each cell taken
    from the newest batch that touched it."""
    snapshots = _read_or_none(spark, f"{base}/snapshot")
    snap_id = None
    if snapshots is not None:
        ids = snapshots.select("upto").distinct()
        if upto is not None:
            ids = ids.where(F.col("upto") <= upto)
        snap_id = ids.agg(F.max("upto")).first()[0]
    parts = []
    if snap_id is not None:
        parts.append(
            snapshots.where(F.col("upto") == snap_id).drop("upto").withColumn("batch", F.lit(snap_id).cast("long"))
        )
    updates = _read_or_none(spark, f"{base}/updates")
    if updates is not None:
        later = updates.withColumn("batch", F.col("batch").cast("long"))
        if snap_id is not None:
            later = later.where(F.col("batch") > snap_id)
        if upto is not None:
            later = later.where(F.col("batch") <= upto)
        parts.append(later)
    if not parts:
        return None
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = merged.groupBy(*REV_KEY).agg(
        F.max_by(F.struct(*[c for c in LATEST_COLUMNS if c not in REV_KEY]), "batch").alias("row")
    )
    return newest.select(*REV_KEY, *[F.col(f"row.{c}").alias(c) for c in LATEST_COLUMNS if c not in REV_KEY])


def read_latest_table(spark: SparkSession, base: str) -> DataFrame:
    """The maintained latest-revision table as of the last processed micro-batch."""
    table = _resolve(spark, base)
    return table if table is not None else spark.createDataFrame([], _LATEST_SCHEMA)


def cell_winners(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per cell the winning revision (latest publication
    time, ties to the larger id) and the distinct revision ids seen."""
    rank = F.struct("published_at", "revision_id")
    return stream.groupBy(*REV_KEY).agg(
        F.max_by(F.struct("value", "published_at", "revision_id"), rank).alias("w"),
        F.collect_set("revision_id").alias("ids"),
    )


COMPACT_EVERY = 20


def _upsert_latest(base: str, compact_every: int = COMPACT_EVERY):
    """Per micro-batch: write only the cells the batch changed (merge on read);
    every `compact_every` batches fold all changes into a snapshot."""

    def upsert(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        changed = updates.select(
            *REV_KEY, "w.value", "w.published_at", "w.revision_id", F.size("ids").cast("long").alias("revisions")
        )
        changed.write.mode("overwrite").parquet(f"{base}/updates/batch={batch_id}")
        if batch_id > 0 and batch_id % compact_every == 0:
            snapshot = _resolve(spark, base, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{base}/snapshot/upto={batch_id}")

    return upsert


def maintain_latest_revisions(
    spark: SparkSession,
    folder: str,
    glob: str,
    base: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Processes every feed file not yet seen and returns the maintained table."""
    stream = revision_stream(spark, folder, glob, max_files_per_trigger)
    query = (
        cell_winners(stream)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_latest(base, compact_every))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest_table(spark, base)


def first_deliveries(stream: DataFrame, lateness: str = LATENESS_BOUND) -> DataFrame:
    """Drops redelivered revisions; rows later than the watermark are copies."""
    return (
        stream.withColumn("__event_time", F.col("published_at").cast("timestamp"))
        .withWatermark("__event_time", lateness)
        .dropDuplicatesWithinWatermark(["revision_id"])
    )


def _write_day_part(base: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(F.to_date("published_at").alias("day"), "country_code").agg(
            F.count(F.lit(1)).alias("revisions"),
            F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("withdrawn"),
        )
        part.write.mode("overwrite").parquet(f"{base}/parts/batch={batch_id}")

    return write


def read_day_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-day counts summed over all committed micro-batch parts."""
    parts = _read_or_none(spark, f"{base}/parts")
    if parts is None:
        parts = spark.createDataFrame([], "day date, country_code string, revisions long, withdrawn long")
    start = F.col("day").cast("timestamp_ntz")
    return parts.groupBy("day").agg(
        F.sum("revisions").cast("long").alias("revisions"),
        F.count_distinct("country_code").alias("economies"),
        F.sum("withdrawn").cast("long").alias("withdrawn"),
    ).select(
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        "revisions",
        "economies",
        "withdrawn",
    )


def revisions_per_day(
    spark: SparkSession,
    folder: str,
    glob: str,
    base: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Processes every feed file not yet seen and returns the per-day counts."""
    stream = first_deliveries(revision_stream(spark, folder, glob, max_files_per_trigger))
    query = (
        stream.writeStream.foreachBatch(_write_day_part(base))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_day_counts(spark, base)
