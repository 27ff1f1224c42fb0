"""Finding credentials in texts: fixed forms, and strings that look drawn at random.

Two character Markov models are trained on the corpus itself: one on the long
tokens that a fixed form already marks as secrets, one on all other long tokens.
A token joins the secrets if the first model explains it far better.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from povlens.llm.rows import texts_of

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_-]{16,}={0,2}"

KINDS = ["assign", "access", "hex", "random"]
MASK = "<secret>"

# Letters of either case, one sign for all digits, one for the rest.
_SIGNS = 28
# Odds of about 1,000 to 1 that a token is random.
LEAST_RATIO = 7.0
_BLOCK = 256


def _let(value: Column, then) -> Column:
    """`then` of a value that is computed once, however often `then` uses it."""
    return F.transform(F.array(value), then)[0]


def running_sum(values: Column) -> Column:
    """Sums of an array's first one, two, ... numbers; in blocks, so that long arrays aren't copied for each."""

    def sums(array: Column) -> Column:
        start = F.array(F.lit(0).cast("long"))
        return F.aggregate(array, start, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def joined(blocks: Column) -> Column:
        before = sums(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(
                blocks,
                F.slice(before, 1, F.size(blocks)),
                lambda block, base: F.transform(F.slice(block, 2, F.size(block)), lambda x: x + base),
            )
        )

    starts = lambda array: F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_BLOCK))
    return _let(values, lambda array: _let(F.transform(starts(array), lambda i: sums(F.slice(array, i, _BLOCK))), joined))


def _matches(text: Column, pattern: str, kind: str, keep=lambda match: F.lit(True), group: int = 0) -> Column:
    """Spans of a pattern in code points, end exclusive; `keep` sees the text of `group`."""

    def spans(found: Column) -> Column:
        sizes = F.transform(found["match"], lambda x: F.length(x).cast("long"))
        gaps = F.transform(F.slice(found["gap"], 1, F.size(found["match"])), lambda x: F.length(x).cast("long"))
        ends = running_sum(F.zip_with(sizes, gaps, lambda a, b: a + b))
        every = F.arrays_zip(ends.alias("end"), sizes.alias("size"), found["tested"].alias("tested"))
        return F.transform(
            F.filter(every, lambda x: keep(x["tested"])),
            lambda x: F.struct(
                (x["end"] - x["size"]).alias("start"), F.lit(KINDS.index(kind)).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind")
            ),
        )

    found = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("tested"),
        F.split(text, pattern).alias("gap"),
    )
    nothing = F.array().cast("array<struct<start: bigint, order: int, end: bigint, kind: string>>")
    return F.when(text.rlike(pattern), _let(found, spans)).otherwise(nothing)


def _transitions(token: Column) -> Column:
    """Numbers of the pairs of neighbouring signs in a token."""

    def sign(char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code.between(97, 122), code - 97).when(code.between(48, 57), 26).otherwise(27)

    signs = F.transform(F.array_remove(F.split(F.lower(token), ""), ""), sign)
    return _let(signs, lambda s: F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)), lambda a, b: a * _SIGNS + b))


def train_ratios(documents: DataFrame, text_col: str = "text") -> list[float]:
    """For each pair of signs, log of its probability in random strings over that in ordinary ones.

    All long tokens of all documents are samples. Those that hold a key or digest
    of fixed form are labelled random, the others ordinary. Only the
    784 counts reach the driver. Every pair counts once more than seen, so
    that random strings are uniform where no sample says otherwise.
    """
    tokens = documents.select(F.explode(F.regexp_extract_all(text_col, F.lit(TOKEN), F.lit(0))).alias("token"))
    counted = (
        tokens.select(F.col("token").rlike(f"{ACCESS}|{HEX}").alias("random"), F.explode(_transitions(F.col("token"))).alias("pair"))
        .groupBy("pair")
        .agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary"))
    )
    counts = {row["pair"]: (row["random"], row["ordinary"]) for row in counted.collect()}
    table = [[counts.get(pair, (0, 0))[side] + 1 for pair in range(_SIGNS**2)] for side in (0, 1)]
    chance = [
        [side[k] / sum(side[k // _SIGNS * _SIGNS :][:_SIGNS]) for k in range(_SIGNS**2)] for side in table
    ]
    return [round(log(random / ordinary), 4) for random, ordinary in zip(*chance, strict=True)]


def _looks_random(token: Column, ratios: list[float]) -> Column:
    known = F.lit(ratios)
    return F.aggregate(_transitions(token), F.lit(0.0), lambda total, pair: total + F.get(known, pair)) >= LEAST_RATIO


def find_secrets(documents: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and `spans`, ordered by start and kind.

    A span has kind, start and end, in code points, end exclusive. Kinds are
    `assign` (a password, token or key with its value of 6 or more characters),
    `access` (access key ids), `hex` (24 or more hexadecimal digits) and `random`
    (tokens that the models in `ratios` tell from ordinary ones). Kinds may overlap.
    NULL and empty texts have no spans, and other columns are left out.
    """
    text = F.col("text")
    spans = F.concat(
        _matches(text, ASSIGN, "assign", lambda value: F.length(value) >= 6, group=2),
        _matches(text, ACCESS, "access"),
        _matches(text, HEX, "hex"),
        _matches(text, TOKEN, "random", lambda token: _looks_random(token, ratios)),
    )
    ordered = F.transform(F.sort_array(spans), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return texts_of(documents, id_col, text_col).select("doc_id", ordered.alias("spans"))


def span_digests(found: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256 (of all spans but `random`) and all `spans` as text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )


def mask_secrets(text: Column, ratios: list[float]) -> Column:
    """The text with `<secret>` for each secret; what names an assigned value stays. NULL stays NULL."""

    def masked(found: Column) -> Column:
        hidden = F.transform(found["match"], lambda x: F.when(_looks_random(x, ratios), F.lit(MASK)).otherwise(x))
        return F.array_join(F.flatten(F.zip_with(found["gap"], hidden, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")

    found = F.struct(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)).alias("match"), F.split(text, TOKEN).alias("gap"))
    text = F.when(text.rlike(TOKEN), _let(found, masked)).otherwise(text)
    text = F.regexp_replace(text, f"{ACCESS}|{HEX}", MASK)
    named, value = ASSIGN.rsplit("(", 1)
    return F.regexp_replace(text, f"({named})({value[:-2]}{{6,}})", f"$1{MASK}")
