"""Calendar column expressions and the public-holiday list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listed public holidays, as (month, day, name), observed on the same date every year.
HOLIDAYS: tuple[tuple[int, int, str], ...] = (
    (1, 1, "New Year"),
    (1, 26, "Republic Day"),
    (4, 14, "Ambedkar Jayanti"),
    (5, 1, "Labour Day"),
    (8, 15, "Independence Day"),
    (10, 2, "Gandhi Jayanti"),
    (10, 24, "Diwali"),
    (11, 1, "Andhra Pradesh Statehood Day"),
    (12, 25, "Christmas"),
)

MODE_CODES = {"Bus": 0, "Rail": 1, "Air": 2}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_day_key(d: Column | str) -> Column:
    """month * 100 + day, the key the holiday list is matched on."""
    d = _col(d)
    return F.month(d) * 100 + F.dayofmonth(d)


def is_holiday(d: Column | str, holidays=HOLIDAYS) -> Column:
    """1 when the date is a listed holiday, 0 otherwise, null for a null date."""
    d = _col(d)
    keys = [m * 100 + day for m, day, _ in holidays]
    return F.when(d.isNotNull(), month_day_key(d).isin(keys).cast("int"))


def holiday_name(d: Column | str, holidays=HOLIDAYS) -> Column:
    d = _col(d)
    key = month_day_key(d)
    expr = F.lit(None).cast("string")
    for m, day, name in reversed(holidays):
        expr = F.when(key == m * 100 + day, F.lit(name)).otherwise(expr)
    return expr


def weekday_mon0(d: Column | str) -> Column:
    """Day of week with Monday 0 ... Sunday 6."""
    return F.weekday(_col(d))


def is_weekend(d: Column | str) -> Column:
    return (weekday_mon0(d) >= 5).cast("int")


def month_name(d: Column | str) -> Column:
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    return F.date_format(_col(d), "EEEE")


def date_key(d: Column | str) -> Column:
    """yyyyMMdd as an integer."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """The calendar features of a trip date (ISO week, Monday-0 weekday)."""
    d = _col(d)
    return {
        "year": F.year(d),
        "month_num": F.month(d),
        "day_num": F.dayofmonth(d),
        "dow": weekday_mon0(d),
        "is_weekend": is_weekend(d),
        "quarter": F.quarter(d),
        "week_of_year": F.weekofyear(d),
        "is_holiday": is_holiday(d),
    }


def parse_iso_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; anything else (``2023-02-30``,
    ``31-12-2024``, ``TBD``, blank) is null. Only text with white space around it is trimmed."""
    raw = _col(c)
    c = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return (F.when(raw.rlike(r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"), raw.try_cast("date"))
            .when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd")))
