"""Text normalisation for matching and grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented and umlauted vowels and the letter enye, upper case, with the bare
# letters they fold to, position by position.
ACCENTED_UPPER = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑ"
FOLDED_UPPER = "AAAAAEEEEIIIIOOOOOUUUUN"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def squeeze(col: Column | str) -> Column:
    """Trim and collapse inner runs of spaces to one; case and accents kept."""
    return F.regexp_replace(F.trim(_c(col)), " {2,}", " ")


def squeeze_or_null(col: Column | str) -> Column:
    """``squeeze`` that turns an empty result into NULL."""
    s = squeeze(col)
    return F.when(s != "", s)


def town_key(col: Column | str) -> Column:
    """Town of an address: squeezed, lower-cased, NULL when blank."""
    return F.lower(squeeze_or_null(col))


def name_key(col: Column | str) -> Column:
    """Name used to find duplicate persons: upper case, accents folded, squeezed."""
    return squeeze(F.translate(F.upper(_c(col)), ACCENTED_UPPER, FOLDED_UPPER))
