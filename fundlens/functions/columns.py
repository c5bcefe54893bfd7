"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens import config

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asset_class(security_id: str | Column = "security_id") -> Column:
    """Asset class code (EQ, FI, CA) from characters 9-10 of the security id."""
    return F.substring(col(security_id), 9, 2)


def issuer_of(security_id: str | Column = "security_id") -> Column:
    """Issuer id: the first eight characters of a security id."""
    return F.substring(col(security_id), 1, 8)


def lookup(mapping: Mapping, key: str | Column) -> Column:
    """Value of ``key`` in a literal map; null when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), col(key))


def strip_ws(c: str | Column) -> Column:
    """Remove white space (Unicode included) at both ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def parse_decimal(c: str | Column) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    text = col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when either is null or den is 0."""
    return F.try_divide(col(num), col(den))


def month_end(d: str | Column) -> Column:
    return F.last_day(col(d))


def weekday_only(d: str | Column) -> Column:
    """True from Monday to Friday."""
    return F.weekday(col(d)) < 5


def recommendation_label(c: str | Column) -> Column:
    return lookup(config.RECOMMENDATION_LABELS, c)


def price_type_label(c: str | Column) -> Column:
    return lookup(config.PRICE_TYPE_LABELS, c)


def transaction_label(c: str | Column) -> Column:
    return lookup(config.TRANSACTION_TYPES, c)


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    return F.lit(value).cast("date") if not isinstance(value, Column) else value
