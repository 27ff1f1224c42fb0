"""Allow and block rules for page addresses, looked up by their rarest word."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host, path, verdict): holds for the host and its subdomains where the path starts so.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Path segments of pages that hold forms, baskets and listings instead of text.
FUNCTION_SEGMENTS = ["login", "signin", "signup", "register", "logout", "cart", "checkout", "account", "search", "admin"]

_BREAK = "[^A-Za-z0-9]+"
RULE_FIELDS = "name string, pattern string, verdict string, listed boolean, words array<string>"


def site_rule(host: str, path: str, verdict: str) -> tuple:
    """A rule for a host, its subdomains and one start of the path.

    The last word of the path is no key, as an address may carry on with it.
    """
    whole = re.sub("[A-Za-z0-9]*$", "", host + path) if path else host
    return host + path, f"^(?:[^/]*\\.)?{re.escape(host + path)}", verdict, True, [w for w in re.split(_BREAK, whole) if w]


def segment_rule(segment: str, verdict: str = "block") -> tuple:
    """A rule for all addresses with a certain path segment; every listed site goes before it."""
    return f"/{segment}", f"/{re.escape(segment)}(?:/|$)", verdict, False, [w for w in re.split(_BREAK, segment) if w]


def default_rules(spark: SparkSession) -> DataFrame:
    rules = [site_rule(*rule) for rule in SITE_RULES] + [segment_rule(segment) for segment in FUNCTION_SEGMENTS]
    return spark.createDataFrame(rules, RULE_FIELDS)


def _host(url: Column) -> Column:
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def _path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: page_id, host, path, rule, verdict and pattern_rule.

    Each rule is filed under the one of its words that the fewest addresses
    hold. The words of an address fetch the rules filed under them, and only
    those rules' regular expressions run on it. Of the site rules that fit, the
    longest decides and is named in `rule`; otherwise the longest other rule that
    fits, named in `pattern_rule`; otherwise the verdict is `allow`. An address
    that is NULL or has no `://` has an empty host and path, and no site rule fits
    it. Other columns are left out, repeated rows stay repeated.
    """
    url = F.col(url_col)
    split = pages.select(F.col(id_col).alias("page_id"), _host(url).alias("host"), _path(url).alias("path"))
    # The empty word stands for rules without a word of their own: every address has it.
    words = F.array_distinct(F.concat(F.split(F.concat("host", "path"), _BREAK), F.array(F.lit(""))))
    worded = split.withColumn("row", F.monotonically_increasing_id()).withColumn("word", F.explode(words))

    keyed = rules.withColumn("word", F.explode(F.array_distinct(F.concat("words", F.array(F.lit(""))))))
    seen = worded.join(keyed.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    # A word that no address holds is the rarest of all; the empty one is only for want of others.
    rarity = F.struct(F.col("word") == "", F.coalesce("n", F.lit(0)), F.col("word"))
    filed = (
        keyed.join(seen, "word", "left")
        .groupBy("name", "pattern", "verdict", "listed")
        .agg(F.min_by("word", rarity).alias("word"))
    )
    fits = (worded["word"] == filed["word"]) & F.rlike(F.concat("host", "path"), F.col("pattern"))
    fitting = F.when(F.col("name").isNotNull(), F.struct("listed", F.length("name").alias("size"), "name", "verdict"))
    return (
        worded.join(filed, fits, "left")
        .groupBy("row", "page_id", "host", "path")
        .agg(F.max(fitting).alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            F.when(F.col("best.listed"), F.col("best.name")).alias("rule"),
            F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
            F.when(~F.col("best.listed"), F.col("best.name")).alias("pattern_rule"),
        )
    )
