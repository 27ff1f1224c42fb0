"""Indicator catalog, survey key and declared schemas.

Every job reads its indicator codes, topic membership and output column
names from here, so one table drives the whole build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Indicator:
    code: str
    topic: str
    column: str  # column name in the wide country_indicators table


# The 34 kept development-indicator codes: (code, topic, wide column name).
# Topic tables name health's spending `expenditure`; the wide table calls it
# `expenditure_health` because education's `expenditure` merges first.
INDICATORS: tuple[Indicator, ...] = tuple(
    Indicator(code, topic, column)
    for code, topic, column in [
        ("SP.POP.0014.FE.IN", "population", "pop_0-14_female"),
        ("SP.POP.0014.MA.IN", "population", "pop_0-14_male"),
        ("SP.POP.1564.FE.IN", "population", "pop_15-64_female"),
        ("SP.POP.1564.MA.IN", "population", "pop_15-64_male"),
        ("SP.POP.65UP.FE.IN", "population", "pop_65+_female"),
        ("SP.POP.65UP.MA.IN", "population", "pop_65+_male"),
        ("EN.POP.DNST", "demography", "pop_density"),
        ("SP.URB.TOTL", "demography", "urban_pop"),
        ("SP.RUR.TOTL", "demography", "rural_pop"),
        ("SM.POP.NETM", "demography", "net_migration"),
        ("SP.DYN.CDRT.IN", "demography", "death_rate"),
        ("SP.DYN.CBRT.IN", "demography", "birth_rate"),
        ("SP.DYN.LE00.FE.IN", "life_expectancy", "life_expectancy_female"),
        ("SP.DYN.LE00.MA.IN", "life_expectancy", "life_expectancy_male"),
        ("SL.TLF.0714.ZS", "employment", "child_emp"),
        ("SL.UEM.TOTL.NE.ZS", "employment", "unemp"),
        ("SL.EMP.VULN.ZS", "employment", "vulnerable_emp"),
        ("SL.TLF.PART.ZS", "employment", "part_time"),
        ("SL.EMP.MPYR.ZS", "employment", "employers"),
        ("SL.TLF.TOTL.IN", "employment", "labor_force_total"),
        ("SL.TLF.TOTL.FE.ZS", "employment", "labor_force_fem"),
        ("SE.PRM.UNER", "education", "child_out_of_school"),
        ("SE.SEC.PROG.ZS", "education", "progression_to_sec"),
        ("SE.XPD.TOTL.GD.ZS", "education", "expenditure"),
        ("SE.PRE.ENRR", "education", "preprim_enrol"),
        ("SE.PRM.ENRR", "education", "prim_enrol"),
        ("SE.SEC.ENRR", "education", "sec_enrol"),
        ("SE.TER.ENRR", "education", "terti_enrol"),
        ("SH.MED.BEDS.ZS", "health", "hospital_beds"),
        ("SH.MED.PHYS.ZS", "health", "physicians"),
        ("SH.XPD.CHEX.GD.ZS", "health", "expenditure_health"),
        ("NY.GDP.MKTP.CD", "economy", "gdp"),
        ("NY.GDP.DEFL.KD.ZG", "economy", "inflation"),
        ("GC.TAX.TOTL.GD.ZS", "economy", "tax_revenue"),
    ]
)

CODES: tuple[str, ...] = tuple(i.code for i in INDICATORS)
BY_CODE: dict[str, Indicator] = {i.code: i for i in INDICATORS}

# Wide topic tables, in the order the wide table merges them.
WIDE_TOPICS: tuple[str, ...] = ("demography", "economy", "education", "employment", "health")
TOPICS: tuple[str, ...] = WIDE_TOPICS + ("life_expectancy", "population")

# Gender and age band of the long life-expectancy and population tables.
LIFE_GENDER: dict[str, str] = {
    "SP.DYN.LE00.FE.IN": "female",
    "SP.DYN.LE00.MA.IN": "male",
}
POPULATION_BANDS: dict[str, tuple[str, str]] = {
    "SP.POP.0014.FE.IN": ("0-14", "female"),
    "SP.POP.0014.MA.IN": ("0-14", "male"),
    "SP.POP.1564.FE.IN": ("15-64", "female"),
    "SP.POP.1564.MA.IN": ("15-64", "male"),
    "SP.POP.65UP.FE.IN": ("65+", "female"),
    "SP.POP.65UP.MA.IN": ("65+", "male"),
}


def topic_codes(topic: str) -> list[str]:
    """Codes of one topic, sorted by code: the column order of its wide table."""
    return sorted(i.code for i in INDICATORS if i.topic == topic)


def topic_column(code: str) -> str:
    """Column name of a code inside its own topic table."""
    ind = BY_CODE[code]
    return "expenditure" if ind.code == "SH.XPD.CHEX.GD.ZS" else ind.column


def wide_measure_columns() -> list[str]:
    """The 34 measure columns of country_indicators, in table order."""
    cols: list[str] = []
    for topic in WIDE_TOPICS:
        cols += [BY_CODE[c].column for c in topic_codes(topic)]
    cols += ["life_expectancy_female", "life_expectancy_male"]
    cols += [f"pop_{ages}_{gender}" for ages in ("0-14", "15-64", "65+") for gender in ("female", "male")]
    return cols


# Identifier columns that lead the wide country table.
COUNTRY_IDS: tuple[str, ...] = ("year", "country_code", "country_name", "region_code", "region_name")

# Five columns identifying one survey; welfare type and poverty line are not part of it.
SURVEY_KEY: tuple[str, ...] = (
    "country_code",
    "survey_year",
    "survey_acronym",
    "survey_coverage",
    "reporting_level",
)

DECILES: tuple[str, ...] = tuple(f"decile{k}" for k in range(1, 11))

# Columns the cleaned survey table removes.
SURVEY_DROPPED: tuple[str, ...] = (
    "watts",
    "mld",
    "polarization",
    "cpi",
    "ppp",
    "reporting_gdp",
    "is_interpolated",
    "estimation_type",
    "pg",
    "spr",
    "estimate_type",
    "reporting_year",
)

# The seventeen columns of the survey entity table, in its order.
SURVEY_COLUMNS: tuple[str, ...] = (
    "country_code",
    "welfare_type",
    "survey_acronym",
    "survey_comparability",
    "comparable_spell",
    "poverty_line",
    "headcount",
    "poverty_gap",
    "poverty_severity",
    "gini",
    "reporting_pop",
    "reporting_pce",
    "distribution_type",
    "spl",
    "survey_year",
    "survey_coverage",
    "reporting_level",
)

_S, _D, _I, _B = T.StringType(), T.DoubleType(), T.IntegerType(), T.BooleanType()

POVERTY_ESTIMATES_SCHEMA = T.StructType(
    [
        T.StructField("country_code", _S),
        T.StructField("country_name", _S),
        T.StructField("region_code", _S),
        T.StructField("region_name", _S),
        T.StructField("reporting_year", _I),
        T.StructField("reporting_level", _S),
        T.StructField("survey_acronym", _S),
        T.StructField("survey_coverage", _S),
        T.StructField("survey_year", _D),
        T.StructField("welfare_type", _S),
        T.StructField("survey_comparability", _I),
        T.StructField("comparable_spell", _S),
        T.StructField("poverty_line", _D),
        T.StructField("headcount", _D),
        T.StructField("poverty_gap", _D),
        T.StructField("poverty_severity", _D),
        T.StructField("watts", _D),
        T.StructField("mld", _D),
        T.StructField("gini", _D),
        T.StructField("polarization", _D),
    ]
    + [T.StructField(d, _D) for d in DECILES]
    + [
        T.StructField("cpi", _D),
        T.StructField("ppp", _D),
        T.StructField("reporting_pop", _D),
        T.StructField("reporting_gdp", _D),
        T.StructField("reporting_pce", _D),
        T.StructField("is_interpolated", _B),
        T.StructField("distribution_type", _S),
        T.StructField("estimation_type", _S),
        T.StructField("spl", _D),
        T.StructField("spr", _D),
        T.StructField("pg", _D),
        T.StructField("estimate_type", _S),
    ]
)

INDICATOR_ID_FIELDS = T.StructType(
    [
        T.StructField("country_name", _S),
        T.StructField("country_code", _S),
        T.StructField("indicator_name", _S),
        T.StructField("indicator_code", _S),
    ]
)

YEAR_COLUMN_PATTERN = r"^y[0-9]{4}$"


def indicator_series_schema(years: range | list[int]) -> T.StructType:
    """Declared schema of the wide export for a given run of year columns."""
    return T.StructType(list(INDICATOR_ID_FIELDS.fields) + [T.StructField(f"y{y}", _D) for y in years])


INDICATOR_REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("country_code", _S),
        T.StructField("indicator_code", _S),
        T.StructField("year", _I),
        T.StructField("value", _D),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("release", _S),
        T.StructField("note", _S),
    ]
)

SERIES_META_SCHEMA = T.StructType(
    [
        T.StructField(name, _S)
        for name in (
            "series_code",
            "topic",
            "indicator_name",
            "unit_of_measure",
            "periodicity",
            "aggregation_method",
            "long_definition",
            "source",
        )
    ]
)
