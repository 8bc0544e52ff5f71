"""Column expressions shared by the operators. All are native Spark expressions."""

from forecastle.functions.dates import business_day_index, is_weekday, parse_bar_date
from forecastle.functions.symbols import FX_ALIASES, canonical_symbol, nan_to_null

__all__ = [
    "FX_ALIASES",
    "business_day_index",
    "canonical_symbol",
    "is_weekday",
    "nan_to_null",
    "parse_bar_date",
]
