"""Text cleaning rules, each a ``Column -> Column`` expression.

Every rule is a native Spark expression so it runs inside whole-stage code
generation on the executors; none of them evaluates Python per row. Each rule
maps null to null unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markets the business trades in: ISO country codes and country names.
COUNTRY_CODES = ("GB", "US", "DE")
COUNTRIES = ("Germany", "United Kingdom", "United States")

# Card providers accepted in the cards dimension.
CARD_PROVIDERS = (
    "American Express",
    "Diners Club / Carte Blanche",
    "Discover",
    "JCB 15 digit",
    "JCB 16 digit",
    "Maestro",
    "Mastercard",
    "VISA 13 digit",
    "VISA 16 digit",
    "VISA 19 digit",
)

# Typo seen in country codes of the buyer records, and its repair.
COUNTRY_CODE_FIXES = {"GGB": "GB"}

# Leading or trailing white space: Unicode white space plus the ASCII
# separator controls that Python's str.strip also removes.
STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# Sentinel texts that mark a missing value anywhere inside a cell.
SENTINEL = r"N/A|NULL"
# A generated code: 4+ upper-case letters and digits with at least one of each.
JUNK_CHARS = r"^[A-Z0-9]{4,}\z"
# Plain ASCII digits only.
DIGITS = r"^[0-9]+\z"
# A lower-case 8-4-4-4-12 hex UUID anywhere in the text.
UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Cast to text and remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c).cast("string"), STRIP, "")


def is_junk(text: Column) -> Column:
    """True when already-stripped text is a sentinel or a random code."""
    return (
        text.rlike(SENTINEL)
        | (text.rlike(JUNK_CHARS) & text.rlike("[A-Z]") & text.rlike("[0-9]"))
    )


def null_junk(c: Column | str) -> Column:
    """Trim a value and null it when it is a sentinel or a random code.

    Sentinels (``N/A``, ``NULL``) match anywhere and case-sensitively, so
    ``ANNULLED`` is nulled and ``null`` is kept. A random code is 4 or more
    characters of ``A-Z0-9`` holding at least one letter and one digit.
    Empty text stays empty.
    """
    text = strip_text(c)
    return F.when(is_junk(text), F.lit(None).cast("string")).otherwise(text)


def normalize_phone(c: Column | str) -> Column:
    """Replace ``+40``..``+49`` dialling codes by ``0``, then drop ``()-`` and spaces."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"\+4[0-9]", "0"), r"[() \-]", "")


def normalize_address(c: Column | str) -> Column:
    """Put an address on one line (newline to comma) and upper-case it."""
    return F.upper(F.translate(_col(c), "\n", ","))


def digits_of(c: Column | str) -> Column:
    """All ASCII digits of the text, in order."""
    return F.regexp_replace(_col(c).cast("string"), "[^0-9]", "")


def normalize_card_number(c: Column | str, min_digits: int = 6) -> Column:
    """Keep only the digits of a card number; null when fewer than ``min_digits``."""
    d = digits_of(c)
    return F.when(F.length(d) >= min_digits, d)


def split_fused_column(
    fused: Column | str, number: Column | str, expiry: Column | str
) -> tuple[Column, Column]:
    """Recover number and expiry from a cell holding ``"<number> <expiry>"``.

    When the fused cell splits on single spaces into exactly two parts, the
    first part replaces the number if it is all digits, and the second part
    replaces the expiry if it starts with a digit. Otherwise each keeps its
    existing value.
    """
    parts = F.split(_col(fused), " ", -1)
    two = _col(fused).isNotNull() & (F.size(parts) == 2)
    p1 = F.get(parts, 0)
    p2 = F.get(parts, 1)
    new_number = F.when(two & p1.rlike(DIGITS), p1).otherwise(_col(number))
    new_expiry = F.when(two & p2.rlike("^[0-9]"), p2).otherwise(_col(expiry))
    return new_number, new_expiry


def strip_noise(c: Column | str, noise: str = "ee") -> Column:
    """Delete every literal occurrence of ``noise``, left to right."""
    return F.replace(_col(c), F.lit(noise), F.lit(""))


def extract_integer(c: Column | str) -> Column:
    """Join all digits of a text into one int; null without digits or beyond int."""
    return digits_of(c).try_cast("int")


def allow_list(c: Column | str, values: Iterable[str]) -> Column:
    """Keep a value only if it equals one of ``values`` exactly."""
    col = _col(c)
    return F.when(col.isin(list(values)), col)


def remap_values(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole values by ``mapping``; other values pass through."""
    col = _col(c)
    out = col
    for old, new in mapping.items():
        out = F.when(col == F.lit(old), F.lit(new)).otherwise(out)
    return out


def valid_uuid(c: Column | str) -> Column:
    """Keep a value only if it contains a lower-case hex UUID."""
    col = _col(c)
    return F.when(col.rlike(UUID), col)


def digits_only(c: Column | str) -> Column:
    """Keep non-empty text made only of ASCII digits; no range check."""
    col = _col(c).cast("string")
    return F.when(col.rlike(DIGITS), col)
