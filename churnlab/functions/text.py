"""Cleaning rules for the subscriber profile's free-form category spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm(col: Column | str) -> Column:
    """Trimmed and lower-cased text; null stays null."""
    return F.lower(F.trim(_c(col)))


def clean_gender(col: Column | str) -> Column:
    """female/f -> female, male/m -> male, anything else -> null."""
    v = norm(col)
    return (F.when(v.isin("female", "f"), F.lit("female"))
            .when(v.isin("male", "m"), F.lit("male")))


def clean_yes_no(col: Column | str) -> Column:
    """yes/y -> true, no/n -> false, anything else (blank, null) -> null."""
    v = norm(col)
    return (F.when(v.isin("yes", "y"), F.lit(True))
            .when(v.isin("no", "n"), F.lit(False)))


def clean_payment_method(col: Column | str) -> Column:
    """Trimmed, lower-cased, inner blanks turned into underscores."""
    return F.regexp_replace(norm(col), r"\s+", "_")


def clean_birth_year(col: Column | str, first: int = 1905, last: int = 2010) -> Column:
    """Birth year kept only when plausible."""
    v = _c(col)
    return F.when(v.between(first, last), v)


def parse_amount_text(col: Column | str) -> Column:
    """Amount written as free text -> double; null when blank or unreadable.

    Accepted spellings: ``1234.50``, ``1,234.50`` (thousands commas dropped when
    a decimal point follows), ``1234,50`` (a lone decimal comma) and an optional
    leading ``EUR``.
    """
    v = F.trim(_c(col))
    v = F.trim(F.regexp_replace(v, r"^(?i)EUR\s*", ""))
    with_point = F.regexp_replace(v, ",", "")
    lone_comma = F.regexp_replace(v, ",", ".")
    text = (F.when(v.rlike(r"^-?[0-9]+(,[0-9]+)+\.[0-9]+$"), with_point)
            .when(v.rlike(r"^-?[0-9]+,[0-9]+$"), lone_comma)
            .when(v.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), v))
    return text.try_cast("double")
