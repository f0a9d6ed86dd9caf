"""Column-level helpers: parsing, standardizing and filling raw text values."""

from revlens.functions.parsing import (
    NOT_AVAILABLE,
    fill_blank,
    is_blank,
    parse_decimal,
    parse_int,
    parse_lenient_date,
    parse_rating,
    parse_strict_date,
    standard_brand,
    standardize_words,
    strip_ws,
)

__all__ = [
    "NOT_AVAILABLE",
    "fill_blank",
    "is_blank",
    "parse_decimal",
    "parse_int",
    "parse_lenient_date",
    "parse_rating",
    "parse_strict_date",
    "standard_brand",
    "standardize_words",
    "strip_ws",
]
