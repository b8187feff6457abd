"""Column rules: pure ``Column -> Column`` expressions used by the cleaning plans."""

from starmart.functions.dates import (
    DATE_FORMATS,
    assemble_timestamp,
    interval_seconds,
    parse_mixed_dates,
)
from starmart.functions.numbers import (
    multipack_weight,
    parse_price,
    round_half_even_2,
    weight_to_kg,
)
from starmart.functions.text import (
    CARD_PROVIDERS,
    COUNTRIES,
    COUNTRY_CODE_FIXES,
    COUNTRY_CODES,
    allow_list,
    digits_only,
    extract_integer,
    is_junk,
    normalize_address,
    normalize_card_number,
    normalize_phone,
    null_junk,
    remap_values,
    split_fused_column,
    strip_noise,
    strip_text,
    valid_uuid,
)

__all__ = [
    "CARD_PROVIDERS",
    "COUNTRIES",
    "COUNTRY_CODES",
    "COUNTRY_CODE_FIXES",
    "DATE_FORMATS",
    "allow_list",
    "assemble_timestamp",
    "digits_only",
    "extract_integer",
    "interval_seconds",
    "is_junk",
    "multipack_weight",
    "normalize_address",
    "normalize_card_number",
    "normalize_phone",
    "null_junk",
    "parse_mixed_dates",
    "parse_price",
    "remap_values",
    "round_half_even_2",
    "split_fused_column",
    "strip_noise",
    "strip_text",
    "valid_uuid",
    "weight_to_kg",
]
