"""Splitting a decoded delimited line into fields.

Rule: fields are separated by the delimiter; a field enclosed in double
quotes may hold the delimiter, and a doubled quote inside it stands for one
quote. An empty field is NULL; the text ``null`` stays text. A line without
quotes is split at its delimiters; any other takes one Java regex scan.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The usual delimiters, whose patterns are compiled once; any other character works too.
DELIMITERS = ("|", ",", ";", "\t")


def _quoted(delimiter: str) -> str:
    return re.escape(delimiter) if delimiter != "\t" else r"\t"


def field_pattern(delimiter: str) -> str:
    """Regex whose successive matches are the fields of a line."""
    d = _quoted(delimiter)
    # Unrolled and possessive, so a long quoted field costs no regex recursion.
    return rf'(?:^|(?<={d}))("[^"]*+(?:""[^"]*+)*+"(?={d}|\z)|[^{d}]*+)'


def _pieces(line: Column, delimiter: str) -> Column:
    """The line's fields as they stand, enclosing quotes included."""
    quoted = F.regexp_extract_all(line, F.lit(field_pattern(delimiter)), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, _quoted(delimiter), -1))


def _raw_fields(line: Column, delimiter: Column | str) -> Column:
    if isinstance(delimiter, str):
        return _pieces(line, delimiter)
    raw = F.when(delimiter == DELIMITERS[0], _pieces(line, DELIMITERS[0]))
    for d in DELIMITERS[1:]:
        raw = raw.when(delimiter == d, _pieces(line, d))
    own = F.replace(F.lit(field_pattern("\x00").replace(_quoted("\x00"), "\x00")), F.lit("\x00"), F.concat(F.lit(r"\Q"), delimiter, F.lit(r"\E")))
    return raw.otherwise(F.regexp_extract_all(line, own, 1))


def split_fields(line: Column, delimiter: Column | str) -> Column:
    """Array of the line's fields; empty fields become NULL.

    ``delimiter`` is one character, given as a literal or a column.
    """

    def clean(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        body = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(f == "", F.lit(None).cast("string")).when(quoted, body).otherwise(f)

    return F.transform(_raw_fields(line, delimiter), clean)


def field_count(line: Column, delimiter: Column | str) -> Column:
    """Number of fields of a line (an empty line has one)."""
    return F.size(_raw_fields(line, delimiter))
