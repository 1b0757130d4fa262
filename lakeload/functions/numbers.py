"""Numeric readings of the text columns of the raw zone.

Raw tables store every value as text, so ids arrive zero-padded, with edge
spaces or as placeholders. These expressions give the number a value stands
for, or NULL when it stands for none, without ever failing a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digits_to_long(text: Column, max_digits: int, min_digits: int = 1) -> Column:
    pattern = rf"^[0-9]{{{min_digits},{max_digits}}}\z"
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def id_number(col: Column | str) -> Column:
    """Person id as a number: the trimmed text when it is 1 to 18 ASCII digits."""
    return _digits_to_long(F.trim(F.col(col) if isinstance(col, str) else col), 18)


def dni_value(col: Column | str) -> Column:
    """Identity number as the curated zone stores it.

    Trimmed, dots removed, then 1 to 9 digits; the placeholder 00000000 reads
    as 0. Anything else is NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _digits_to_long(F.replace(F.trim(c), F.lit("."), F.lit("")), 9)


def dni_number(col: Column | str) -> Column:
    """Identity number usable to link persons.

    Trimmed, dots removed, exactly 7 or 8 digits and not all zeros, so the
    placeholder and other fillers take no part in matching.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.replace(F.trim(c), F.lit("."), F.lit(""))
    return F.when(digits.rlike(r"^[0-9]{7,8}\z") & ~digits.rlike(r"^0+\z"), digits.try_cast("bigint"))


def small_int(col: Column | str, max_digits: int = 9) -> Column:
    """Integer code (such as a postal code) from 1 to ``max_digits`` trimmed digits."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), t.try_cast("int"))
