"""Date handling: process dates (``yyyyMMdd`` text) and birth dates."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_calendar_date(col: Column | str) -> Column:
    """True when the text is eight digits naming a real calendar day."""
    c = _c(col)
    return c.rlike(r"^[0-9]{8}\z") & F.try_to_date(c, "yyyyMMdd").isNotNull() & (
        F.date_format(F.try_to_date(c, "yyyyMMdd"), "yyyyMMdd") == c
    )


def birth_date(col: Column | str) -> Column:
    """A birth date written ``yyyy-MM-dd`` or ``dd/MM/yyyy``, when it is a real date."""
    t = F.trim(_c(col))
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))
    dmy = F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(t, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def validate_process_dates(dates: list[str]) -> list[str]:
    """Check a requested list of process dates and return it unchanged.

    Every date must be a real ``yyyyMMdd`` day and none may repeat. The order
    is the caller's and is kept: it decides which date first receives a key.
    """
    seen: set[str] = set()
    for d in dates:
        if not isinstance(d, str) or len(d) != 8 or not d.isdigit():
            raise ValueError(f"process date {d!r} is not yyyyMMdd")
        try:
            _dt.datetime.strptime(d, "%Y%m%d")
        except ValueError as exc:
            raise ValueError(f"process date {d!r} is not a calendar date") from exc
        if d in seen:
            raise ValueError(f"process date {d} is requested twice")
        seen.add(d)
    return list(dates)
