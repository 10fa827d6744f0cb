"""Column-level functions: every one maps Columns to a Column and runs in the JVM."""
from modaflow.functions.columns import (
    SIZES,
    MONTHS,
    category_first_word,
    date_from_parts,
    fold_accents,
    id_from_uri_regex,
    id_from_uri_tail,
    month_name_to_number,
    parse_brl,
    parse_decimal,
    parse_iso_timestamp,
    sku_parts,
)
from modaflow.functions.headers import normalize_header, normalize_headers

__all__ = [
    "SIZES", "MONTHS", "category_first_word", "date_from_parts", "fold_accents",
    "id_from_uri_regex", "id_from_uri_tail", "month_name_to_number", "parse_brl",
    "parse_decimal", "parse_iso_timestamp", "sku_parts", "normalize_header",
    "normalize_headers",
]
