"""Quality rules for documents: plain counts, and likeness to trusted text.

A document's hashed one- and two-word sequences are scored by how much more often
they occur in trusted documents than their count in the whole corpus lets expect.
The mean of these log-ratios, free of the document's length, is compared with a
fixed threshold. Where trusted text is too scarce to expect a sequence in it, its
absence says little and counts for little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from povlens.llm.rows import stored, texts_of

BUCKETS = 1 << 15
TRUSTED_ROWS = 20_000
THRESHOLD = -0.06
# Added to the found and the expected count of each bucket.
PRIOR = 32

_SPACE = r" \t-\r"


def words_of(text: Column) -> Column:
    """The stretches of a text between ASCII white space."""
    return F.array_remove(F.split(text, f"[{_SPACE}]+"), "")


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash. Sorted by it, repeated ones are neighbours;
    their positions, in order, each add the words that the one before did not cover.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(ordered: Column) -> Column:
        pairs = F.filter(F.arrays_zip(ordered.alias("a"), F.slice(ordered, 2, F.size(ordered)).alias("b")), lambda x: x["a"]["w"] == x["b"]["w"])
        at = F.array_distinct(F.concat(F.transform(pairs, lambda x: x["a"]["i"]), F.transform(pairs, lambda x: x["b"]["i"])))
        return F.transform(F.array(F.sort_array(at)), covered)[0]

    def count(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            F.transform(F.array(ordered), repeated)[0]
        )

    return F.transform(F.array(windows), count)[0]


def measure(texts: DataFrame) -> DataFrame:
    """Adds `words`, and n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    return texts.withColumn("words", words_of(F.col("text"))).select(
        *texts.columns,
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def _sequences(worded: DataFrame, buckets: int, *kept: str) -> DataFrame:
    """A row for each word: `one`, its bucket, and `two`, that of it and the next word (NULL after the last)."""
    pairs = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("next"))
    bucket = lambda *of: F.pmod(F.xxhash64(*of), F.lit(buckets)).cast("int")
    return worded.select(*kept, F.explode_outer(pairs).alias("at")).select(
        *kept,
        F.when(F.col("at.word").isNotNull(), bucket("at.word")).alias("one"),
        F.when(F.col("at.next").isNotNull(), bucket("at.word", "at.next")).alias("two"),
    )


def trusted_ratios(documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, rows: int = TRUSTED_ROWS) -> DataFrame:
    """One row with `ratios`: for each bucket, log of its count in trusted text over the one expected from all documents.

    The corpus side counts every document. The trusted side is fitted on at most
    `rows` of the ids in `trusted`, picked by hash, so it can always be broadcast.
    """
    picked = trusted.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    marked = texts_of(documents).join(F.broadcast(picked.withColumn("trusted", F.lit(1))), "doc_id", "left")
    seen = _sequences(marked.select("trusted", words_of(F.col("text")).alias("words")), buckets, "trusted")
    counts = stored(
        seen.select("trusted", F.explode(F.array("one", "two")).alias("bucket"))
        .dropna(subset="bucket")
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted"))
    )
    total = counts.agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted")).first()
    expected = F.col("n") * F.lit((total["n_trusted"] or 0) / (total["n"] or 1))
    ratio = F.coalesce(F.log((F.col("n_trusted") + PRIOR) / (expected + PRIOR)), F.lit(0.0))
    every = documents.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    ordered = F.sort_array(F.collect_list(F.struct("bucket", ratio.alias("ratio"))))
    return every.agg(ordered.alias("by_bucket")).select(F.col("by_bucket.ratio").alias("ratios"))


def judge_quality(
    documents: DataFrame,
    trusted: DataFrame,
    threshold: float = THRESHOLD,
    buckets: int = BUCKETS,
    trusted_rows: int = TRUSTED_ROWS,
    row_col: str | None = None,
) -> DataFrame:
    """One row per input row: doc_id, the counts, base_failed, score, kept and row.

    `trusted` lists the doc_ids of known good documents. A document fails the base
    rules with under 50 words or with over half of its words in repeated
    three-word windows; all others are kept if their score reaches `threshold`.
    NULL and empty texts have no words and fail. Without any trusted document,
    scores are 0 and the base rules decide alone. Repeated rows are judged each
    for itself and other columns are left out. `row` numbers the input rows, or
    repeats `row_col`.
    """
    ratios = stored(trusted_ratios(documents, trusted, buckets, trusted_rows)).scalar()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    row = F.monotonically_increasing_id() if row_col is None else F.col(row_col)
    texts = documents.select(row.alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    measured = measure(texts)
    # A task sums up each of its documents before the shuffle, which moves one row for each.
    ratio = lambda bucket: F.coalesce(F.get(ratios, F.col(bucket)), F.lit(0.0))
    scored = (
        _sequences(measured, buckets, "row", "doc_id", *counts)
        .groupBy("row")
        .agg(*[F.first(c).alias(c) for c in ("doc_id", *counts)], F.sum(ratio("one") + ratio("two")).alias("total"))
        .withColumn("score", F.col("total") / F.greatest(2 * F.col("n_words") - 1, F.lit(1)))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        scored.drop("total")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.round("score", 9) >= threshold))
    )
