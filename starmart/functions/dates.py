"""Date and time rules, as ``Column -> Column`` expressions.

Dates are matched with regular expressions and assembled with
``try_make_timestamp_ntz``, so parsing never depends on the session time
zone, the timestamp type setting or the legacy parser policy, and an
impossible date (30 February, hour 24) gives null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names; the first three letters are accepted as the short form.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

_Y = "[0-9]{4}"
_N = "[0-9]{1,2}"
_NAME = "[A-Za-z]+"

# Separators between the parts of a written date; a T only between digits.
DATE_SEPARATORS = r"[-/ :,]+|(?<=[0-9])T(?=[0-9])"

# Date forms tried in order; the first one that gives a valid date wins.
# Each entry: name, whole-value pattern, and the positions (among the parts
# split at DATE_SEPARATORS) of year, month, day and, for timed forms, hour,
# minute and second. A month written as a name is marked by a negative
# position (-1 for part 0). Month-first precedes day-first.
DATE_FORMATS = (
    ("y-M-d", rf"^{_Y}-{_N}-{_N}\z", (0, 1, 2)),
    ("y-M-d H:m:s", rf"^{_Y}-{_N}-{_N} {_N}:{_N}:{_N}\z", (0, 1, 2, 3, 4, 5)),
    ("y-M-d'T'H:m:s", rf"^{_Y}-{_N}-{_N}T{_N}:{_N}:{_N}\z", (0, 1, 2, 3, 4, 5)),
    ("y/M/d", rf"^{_Y}/{_N}/{_N}\z", (0, 1, 2)),
    ("M/d/y", rf"^{_N}/{_N}/{_Y}\z", (2, 0, 1)),
    ("d/M/y", rf"^{_N}/{_N}/{_Y}\z", (2, 1, 0)),
    ("y Month d", rf"^{_Y} {_NAME} {_N}\z", (0, -2, 2)),
    ("Month y d", rf"^{_NAME} {_Y} {_N}\z", (1, -1, 2)),
    ("d Month y", rf"^{_N} {_NAME} {_Y}\z", (2, -2, 0)),
    ("Month d, y", rf"^{_NAME} {_N}, {_Y}\z", (2, -1, 1)),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_lookup() -> Column:
    """Map from lower-case month name, full or first three letters, to its number."""
    pairs = []
    for i, full in enumerate(MONTHS, start=1):
        pairs += [F.lit(full), F.lit(i)]
        if full[:3] != full:
            pairs += [F.lit(full[:3]), F.lit(i)]
    return F.create_map(*pairs)


def month_number(name: Column) -> Column:
    """Month number of an English month name, full or three letters; else null."""
    return F.try_element_at(_month_lookup(), F.lower(name))


def make_timestamp_checked(
    year: Column, month: Column, day: Column,
    hour: Column | None = None, minute: Column | None = None, second: Column | None = None,
) -> Column:
    """Build a timestamp without zone; null when any part is null or out of range."""
    hour = F.lit(0) if hour is None else hour
    minute = F.lit(0) if minute is None else minute
    second = F.lit(0) if second is None else second
    # make_timestamp rolls second 60 over into the next minute; treat it as invalid.
    in_range = (second >= 0) & (second < 60)
    return F.when(
        in_range,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(16,6)")),
    )


def parse_mixed_dates(c: Column | str, formats=DATE_FORMATS) -> Column:
    """Parse a date whose written form varies by row; failures give null.

    Forms are tried in order and the first valid date wins, so ``02/03/2001``
    is 3 February and ``13/02/2001`` is 13 February. The result is a
    ``timestamp_ntz`` at midnight unless the text carries a time. The text
    is split into its parts once; each form then only checks its shape.
    """
    text = _col(c).cast("string")
    parts = F.split(text, DATE_SEPARATORS, -1)

    def part(i: int) -> Column:
        if i < 0:
            return month_number(F.get(parts, -i - 1))
        return F.get(parts, i).try_cast("int")

    candidates = [
        F.when(text.rlike(pattern), make_timestamp_checked(*[part(i) for i in positions]))
        for _name, pattern, positions in formats
    ]
    return F.coalesce(*candidates)


# Time of day as 24-hour H:M:S text.
TIME_OF_DAY = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def assemble_timestamp(
    year: Column | str, month: Column | str, day: Column | str, time_of_day: Column | str
) -> Column:
    """Build a sale's local instant from text year, month, day and ``H:M:S``.

    Any part that is null, not an integer or out of range gives null.
    """
    t = _col(time_of_day).cast("string")
    hour = F.regexp_extract(t, TIME_OF_DAY, 1).try_cast("int")
    minute = F.regexp_extract(t, TIME_OF_DAY, 2).try_cast("int")
    second = F.regexp_extract(t, TIME_OF_DAY, 3).try_cast("int")
    return F.when(
        t.rlike(TIME_OF_DAY),
        make_timestamp_checked(
            _col(year).cast("string").try_cast("int"),
            _col(month).cast("string").try_cast("int"),
            _col(day).cast("string").try_cast("int"),
            hour, minute, second,
        ),
    )


def interval_seconds(iv: Column) -> Column:
    """Length of a day-time interval in seconds, as a double."""
    return (
        F.extract(F.lit("DAY"), iv).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), iv).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), iv).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), iv).cast("double")
    )
