"""Column-to-column helpers; every one is a built-in JVM expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str, dtype: str = "int", what: str = "value") -> Column:
    """Truncates toward zero (2011.75 -> 2011, -1.9 -> -1); a NULL raises an error."""
    col = _col(c)
    return F.when(col.isNull(), F.raise_error(F.lit(f"NULL {what} cannot be cast to {dtype}"))).otherwise(
        col.cast("double").cast(dtype)
    )


def extract_number(c: Column | str) -> Column:
    """The first run of digits in a string as an integer; NULL when there is none."""
    return F.regexp_substr(_col(c), F.lit("[0-9]+")).cast("int")


def map_values(c: Column | str, mapping: Mapping[str, object]) -> Column:
    """Recodes through a dictionary; unmapped values become NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def concat_label(*parts: Column | str) -> Column:
    """Joins literals and columns; any NULL part makes the label NULL."""
    return F.concat(*[_col(p) for p in parts])


def difference(a: Column | str, b: Column | str) -> Column:
    return _col(a) - _col(b)


def ratio(a: Column | str, b: Column | str) -> Column:
    """Floating-point division; a zero divisor gives NULL instead of raising."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
