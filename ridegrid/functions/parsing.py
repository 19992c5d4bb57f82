"""Parsers for the free-text fields of the rail and flight feeds.

Each parser is a native column expression, so a whole table is parsed inside
whole-stage code generation rather than row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.functions.text import strip_ws

_INT = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_or_null(text: Column) -> Column:
    t = strip_ws(text)
    return F.when(t.rlike(_INT), t.try_cast("long"))


def duration_minutes(c: Column | str) -> Column:
    """``2h 30min`` -> 150, ``2h`` -> 120, ``45min`` -> 45.

    Text with an ``h`` whose parts are not whole numbers (``2h 50m``) is null;
    text with neither ``h`` nor ``min`` (``45m``) and null are 0. Text in the usual
    form needs no trimming, which saves most of the time.
    """
    raw = _col(c)
    usual = (F.substring_index(raw, "h", 1).try_cast("long") * 60
             + F.coalesce(F.replace(F.substring_index(raw, "h", -1), F.lit("min"), F.lit("")).try_cast("long"), F.lit(0)))
    s = F.lower(strip_ws(F.coalesce(_col(c), F.lit("none"))))
    parts = F.split(s, "h", -1)
    hours = _int_or_null(F.get(parts, 0))
    rest = strip_ws(F.replace(F.coalesce(F.get(parts, 1), F.lit("")), F.lit("min"), F.lit("")))
    mins = F.when(rest == "", F.lit(0).cast("long")).otherwise(_int_or_null(rest))
    only_min = _int_or_null(F.replace(s, F.lit("min"), F.lit("")))
    return (F.when(raw.rlike(r"^[0-9]{1,9}h( [0-9]{1,9}min)?\z"), usual)
            .when(s.contains("h"), hours * 60 + mins)
            .when(s.contains("min"), only_min)
            .otherwise(F.lit(0))).cast("double")


def stop_count(c: Column | str) -> Column:
    """``non-stop`` (any case) -> 0, ``2 stops`` -> 2, ``2+ stops`` and null -> 0."""
    raw = _col(c)
    s = F.lower(strip_ws(F.coalesce(raw, F.lit("none"))))
    first = F.get(F.split(s, r"\s+"), 0)
    n = F.when(first.rlike(_INT), first.try_cast("int"))
    return (F.when(raw == "non-stop", F.lit(0))
            .when(raw.rlike(r"^[0-9] stops?\z"), F.substring(raw, 1, 1).try_cast("int"))
            .when(s.contains("non"), F.lit(0)).otherwise(F.coalesce(n, F.lit(0)))).cast("int")


def strict_clock_minutes(c: Column | str) -> Column:
    """Minutes since midnight of strict ``H:MM``/``HH:MM`` text (hours 0-23,
    minutes 0-59); anything else, such as ``03:13 29 Apr``, is null."""
    s = _col(c)
    pattern = r"^(\d{1,2}):(\d{2})$"
    h = F.substring_index(s, ":", 1).try_cast("int")
    mi = F.substring_index(s, ":", -1).try_cast("int")
    ok = s.rlike(pattern) & (h < 24) & (mi < 60)
    return F.when(ok, h * 60 + mi).cast("int")


def loose_clock_minutes(c: Column | str) -> Column:
    """Clock text split at ``:``; hours * 60 + minutes when both parts are whole
    numbers (no range check, seconds ignored), else null."""
    parts = F.split(strip_ws(_col(c)), ":", -1)
    h = _int_or_null(F.get(parts, 0))
    m = _int_or_null(F.get(parts, 1))
    return (h * 60 + m).cast("int")


def journey_minutes(dep: Column, arr: Column) -> Column:
    """Arrival minus departure, plus a day when negative; null if either is null."""
    d = arr - dep
    return F.when(d < 0, d + 1440).otherwise(d).cast("int")


def class_tokens(c: Column | str) -> Column:
    """Comma list of coach classes to trimmed tokens (duplicates kept)."""
    return F.transform(F.split(_col(c), ",", -1), lambda t: strip_ws(t))


def pipe_count(c: Column | str) -> Column:
    """Number of ``|`` separators; blank or null text gives 0."""
    c = _col(c)
    return F.when(c.isNull() | (strip_ws(c) == ""), F.lit(0)).otherwise(
        F.length(c) - F.length(F.replace(c, F.lit("|"), F.lit("")))).cast("int")


WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def running_day_flags(c: Column | str) -> dict[str, Column]:
    """``runs_mon`` ... ``runs_sun`` by case-blind substring, then
    ``runs_weekday`` (any Mon-Fri), ``runs_weekend`` (Sat or Sun) and
    ``runs_daily`` (all seven)."""
    s = F.lower(F.coalesce(_col(c), F.lit("")))
    flags = {f"runs_{d}": s.contains(d).cast("int") for d in WEEKDAYS}
    wk = [flags[f"runs_{d}"] for d in WEEKDAYS[:5]]
    we = [flags[f"runs_{d}"] for d in WEEKDAYS[5:]]
    flags["runs_weekday"] = F.greatest(*wk)
    flags["runs_weekend"] = F.greatest(*we)
    flags["runs_daily"] = F.least(*(flags[f"runs_{d}"] for d in WEEKDAYS))
    return flags


# Train type rules: the first rule whose keyword occurs in the upper-cased
# train name decides the type; names matching none are Express.
TRAIN_TYPE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Rajdhani", ("RAJDHANI",)),
    ("Shatabdi", ("SHATABDI",)),
    ("Duronto", ("DURONTO",)),
    ("Garib_Rath", ("GARIB RATH",)),
    ("Superfast", ("SUPERFAST", "SF ")),
    ("Intercity", ("INTERCITY",)),
    ("Local", ("PASSENGER", "MEMU", "DMU", "EMU", "PASS")),
)
DEFAULT_TRAIN_TYPE = "Express"


def train_type(c: Column | str, rules=TRAIN_TYPE_RULES, default: str = DEFAULT_TRAIN_TYPE) -> Column:
    n = F.upper(F.coalesce(_col(c), F.lit("")))
    expr = F.lit(default)
    for label, words in reversed(rules):
        cond = None
        for w in words:
            cond = n.contains(w) if cond is None else (cond | n.contains(w))
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr
