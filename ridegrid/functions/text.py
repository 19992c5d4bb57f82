"""Text column expressions used by the cleaners.

All are native Spark expressions, so they stay on the JVM and need no Python
workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a general-purpose strip understands it: ASCII spaces, tabs and
# line breaks, every Unicode separator (no-break space included) and the
# information separators U+001C..U+001F and U+0085.
_WS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                        0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.btrim(_col(c), F.lit(_WS))


def title_case(c: Column | str) -> Column:
    """Strip, then upper-case each letter that starts the text or follows a
    non-letter and lower-case every other letter; null stays null.

    ``kurnool-HYDERABAD`` gives ``Kurnool-Hyderabad`` and ``IndiGo`` gives
    ``Indigo``. Spark's ``initcap`` capitalises only after a space, so a space
    is first put after every non-letter, ``initcap`` runs, and each such
    (non-letter, space) pair is taken back to the non-letter. Most names hold only
    plain letters, spaces and hyphens; for these a hyphen is all that needs a space,
    which takes a fraction of the time. Most have nothing to strip either.
    """
    def plain(name: Column) -> Column:
        return F.replace(F.initcap(F.replace(name, F.lit("-"), F.lit("- "))), F.lit("- "), F.lit("-"))

    text = strip_ws(c)
    spaced = F.regexp_replace(text, r"(\P{L})", "$1 ")
    return F.when(_col(c).rlike(r"^[A-Za-z][A-Za-z -]*(?<! )\z"), plain(_col(c))).when(
        text.rlike("^[A-Za-z -]*$"), plain(text)).otherwise(
        F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1"))


# Decimal notation only; a cast alone would also take 12d or 0x1p3 for numbers.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c: Column | str) -> Column:
    """Trimmed text to double; unparsable text and NaN become null.

    Only text that is no number as it stands is trimmed, as trimming takes most of the time.
    """
    raw, text = _col(c), strip_ws(c)
    return F.when(raw.rlike(DECIMAL), raw.try_cast("double")).when(text.rlike(DECIMAL), text.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Map a double NaN to null, leaving other values alone."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def normalize_header(name: str, dash_to_underscore: bool = False) -> str:
    """Column header to the cleaned form: trimmed, lower case, spaces to ``_``."""
    out = name.strip().lower().replace(" ", "_")
    if dash_to_underscore:
        out = out.replace("-", "_")
    return out


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
