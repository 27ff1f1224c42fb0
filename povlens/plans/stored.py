"""Questions answered from the stored tables, and a look at their first rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from povlens.operators.profile import summarize
from povlens.plans import analytics as an
from povlens.session import materialize


def _cells(rows: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per row and column: `keep`, column_name, text_value and number_value."""
    kinds = dict(rows.dtypes)
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(f"`{c}`") if kinds[c] == "string" else F.lit(None).cast("string")).alias("text_value"),
            (F.lit(None) if kinds[c] == "string" else F.col(f"`{c}`")).cast("double").alias("number_value"),
        )
        for c in names
    ]
    return rows.select(*keep, F.inline(F.array(*cells)))


def _numbered(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Adds position = 1, 2, ...; only for results of a few hundred rows at most."""
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def warehouse_answers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The five analytical questions, answered from country_indicators, poverty_surveys and region.

    One row per question, answer row (`position`, in the answer's order) and column.
    """
    ci, ps, region = tables["country_indicators"], tables["poverty_surveys"], tables["region"]
    down = lambda c: F.col(c).desc_nulls_last()
    up = lambda c: F.col(c).asc_nulls_last()
    statistics = materialize(an.regional_statistics(ci))
    profile = summarize(statistics).drop("column_type")
    listed = F.array(*map(F.lit, statistics.columns))
    answers = {
        "regional_gdp_unemployment": (an.regional_gdp_unemployment(ci), [up("year")]),
        "regional_inequality": (an.regional_inequality(ps, ci, region), [down("average_gini"), up("region_name")]),
        "health_spending_increases": (
            an.health_spending_increases(ci), [down("expenditure_increase"), up("country_name"), up("year")]
        ),
        "decile_ratio": (
            an.decile_ratio(ps), [down("top_to_bottom_ratio"), up("country_name"), up("survey_year"), up("poverty_line")]
        ),
        "regional_profile": (profile, [F.array_position(listed, F.col("column_name"))]),
    }
    parts = []
    for question, (rows, order) in answers.items():
        described = F.col("column_name") if question == "regional_profile" else F.lit(None).cast("string")
        parts.append(_cells(_numbered(rows, order), rows.columns, [F.lit(question).alias("question"), "position", described.alias("of")]))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    # A profile gives all bounds as text; those of number columns are taken as numbers from the statistics.
    ranges = _cells(statistics, statistics.columns, []).groupBy(F.col("column_name").alias("of"))
    ranges = ranges.agg(F.min("number_value").alias("low"), F.max("number_value").alias("high"))
    bound = F.when(F.col("column_name") == "min", F.col("low")).when(F.col("column_name") == "max", F.col("high"))
    return out.join(ranges, "of", "left").select(
        "question",
        "position",
        "column_name",
        F.when(bound.isNull(), F.col("text_value")).alias("text_value"),
        F.coalesce(bound, "number_value").alias("number_value"),
    )


def warehouse_preview(tables: Mapping[str, DataFrame], rows: int = 5) -> DataFrame:
    """The first rows of both wide tables, one row per table, position and column.

    country_indicators is ordered by year and economy, poverty_surveys by economy, survey
    year and then all its other columns; NULLs come last.
    """
    parts = []
    for name, first in {"country_indicators": ["year", "country_code"], "poverty_surveys": ["country_code", "survey_year"]}.items():
        table = tables[name]
        order = [F.col(f"`{c}`").asc_nulls_last() for c in [*first, *(c for c in table.columns if c not in first)]]
        top = _numbered(table.orderBy(*order).limit(rows), order)
        parts.append(_cells(top, table.columns, [F.lit(name).alias("table_name"), "position"]))
    return parts[0].union(parts[1])
