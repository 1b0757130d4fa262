"""Column expressions used across the library (all JVM-side built-ins)."""

from lakeload.functions.numbers import dni_number, dni_value, id_number, small_int
from lakeload.functions.text import name_key, squeeze, squeeze_or_null, town_key
from lakeload.functions.dates import birth_date, is_calendar_date

__all__ = [
    "birth_date",
    "dni_number",
    "dni_value",
    "id_number",
    "is_calendar_date",
    "name_key",
    "small_int",
    "squeeze",
    "squeeze_or_null",
    "town_key",
]
