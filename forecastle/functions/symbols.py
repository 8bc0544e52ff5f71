"""Symbol and price value expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency codes that the vendor delivers with a trailing '='; their canonical form drops it.
# Every other symbol, including CHF=, keeps its '='.
FX_ALIASES = ("CAD=", "CNY=", "EUR=", "GBP=", "INR=", "JPY=", "KRW=", "MYR=")


def canonical_symbol(c: str | Column, aliases: tuple[str, ...] = FX_ALIASES) -> Column:
    """Drop the final '=' of the listed codes only; exact, case-sensitive, untrimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*aliases), F.regexp_replace(c, "=$", "")).otherwise(c)


def nan_to_null(c: str | Column) -> Column:
    """Treat NaN as missing; the type stays."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)
