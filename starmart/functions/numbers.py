"""Number parsing rules: prices and weights, as ``Column -> Column`` expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and surrounding white space.
PLAIN_DECIMAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\z"
# A number (exponent allowed), optional spaces, then a unit ending the value.
WEIGHT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*(kg|g|ml|oz)\z"
# A multipack such as 12x100g: count, x, size, unit; no spaces or decimals.
MULTIPACK = r"^([0-9]+)x([0-9]+)(kg|g)\z"

# Kilograms per unit; ounces use the 35.274 oz per kg conversion.
OUNCES_PER_KG = 35.274


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: Column | str, currency: str = "£", type_: str = "decimal(12,2)") -> Column:
    """Turn price text such as ``£12.34`` into an exact decimal.

    Every currency sign is removed; what is left must be a plain decimal
    number, or the result is null. Thousands separators, other currency signs
    and exponents give null. Extra decimals are rounded half up by the cast.
    """
    text = F.replace(_col(c).cast("string"), F.lit(currency), F.lit(""))
    number = F.regexp_extract(text, PLAIN_DECIMAL, 1)
    return F.when(text.rlike(PLAIN_DECIMAL), number.try_cast(type_))


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 decimals from its exact binary value, ties to even.

    ``DecimalFormat`` formats the exact binary expansion with HALF_EVEN
    rounding, which is what Python's ``round(x, 2)`` does; Spark's ``round``
    and ``bround`` first move to a decimal and can differ on values such as
    ``0.125`` or ``2.675``.
    """
    return F.call_function("format_number", x, F.lit("0.00")).try_cast("double")


def multipack_weight(c: Column | str) -> Column:
    """Kilograms of a multipack such as ``12x100g`` or ``2x3kg``; null for anything else.

    The count and the size must be whole numbers with no spaces; the product
    is taken first, then grams are converted, then the result is rounded to
    2 places. ``12 x 100g``, ``2x1.5kg``, ``2x3x4g`` and ``6x330ml`` give null.
    """
    text = _col(c).cast("string")
    n = F.regexp_extract(text, MULTIPACK, 1).try_cast("double")
    size = F.regexp_extract(text, MULTIPACK, 2).try_cast("double")
    unit = F.regexp_extract(text, MULTIPACK, 3)
    kg = F.when(text.rlike(MULTIPACK), F.when(unit == "kg", n * size).otherwise(n * size / 1000.0))
    return round_half_even_2(kg)


def weight_to_kg(c: Column | str) -> Column:
    """Convert weight text with a unit into kilograms, rounded to 2 places.

    ``kg`` as is; ``g`` and ``ml`` divided by 1000; ``oz`` divided by 35.274.
    Multipacks ``<n>x<size>g`` or ``<n>x<size>kg`` multiply first. Units are
    case-sensitive; anything else, such as ``1KG``, ``2lb``, ``500mg``,
    ``6x330ml`` or ``12 x 100g``, gives null.
    """
    text = _col(c).cast("string")
    pack_n = F.regexp_extract(text, MULTIPACK, 1).try_cast("double")
    pack_size = F.regexp_extract(text, MULTIPACK, 2).try_cast("double")
    pack_unit = F.regexp_extract(text, MULTIPACK, 3)
    value = F.regexp_extract(text, WEIGHT, 1).try_cast("double")
    unit = F.regexp_extract(text, WEIGHT, 2)
    kg = (
        F.when(text.rlike(MULTIPACK) & (pack_unit == "kg"), pack_n * pack_size)
        .when(text.rlike(MULTIPACK) & (pack_unit == "g"), pack_n * pack_size / 1000.0)
        .when(text.rlike(WEIGHT) & (unit == "kg"), value)
        .when(text.rlike(WEIGHT) & unit.isin("g", "ml"), value / 1000.0)
        .when(text.rlike(WEIGHT) & (unit == "oz"), value / OUNCES_PER_KG)
    )
    return round_half_even_2(kg)
