"""Queries over raw vendor bars and their extract runs: symbol forms, dates, deduplication
and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastle.functions import canonical_symbol
from forecastle.operators import clean, quality
from forecastle.operators.items import resolve_items
from forecastle.sources import tables

DAILY_START = "2011-01-17"
DAILY_END = "2026-12-31"


def normalize_fx_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Canonical symbol of every distinct delivered symbol."""
    rics = tables.price_bars(spark, root).select("ric").where(F.col("ric").isNotNull()).distinct()
    return rics.select("ric", canonical_symbol("ric").alias("symbol"))


def keep_allowed_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose canonical symbol is on the modelling allow list (repeats kept)."""
    bars = tables.price_bars(spark, root).where(F.col("ric").isNotNull())
    bars = clean.normalize_symbols(bars)
    kept = clean.keep_symbols(bars, clean.allowed_symbols(tables.symbols(spark, root)))
    return kept.select(
        "symbol", "zdate", "open_px", "high_px", "low_px", "close_px", "extract_id", "landed_at"
    )


def drop_denied_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Bars without the deny-listed contracts; bars with a missing symbol stay."""
    bars = tables.price_bars(spark, root).select("ric", "zdate", "close_px", "extract_id", "landed_at")
    return clean.drop_symbols(bars, clean.denied_symbols(tables.symbols(spark, root)))


def parse_bar_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct date texts with their parsed date (NULL when unparsable) and row counts."""
    return clean.bar_date_table(tables.price_bars(spark, root))


def project_close_series(
    spark: SparkSession, root: str, start: str = DAILY_START, end: str = DAILY_END
) -> DataFrame:
    """Item, date and single-precision close of every bar dated within the range."""
    return clean.project_close_series(tables.price_bars(spark, root), start, end)


def select_item_family(spark: SparkSession, root: str) -> DataFrame:
    """Each listed symbol taken as a request, resolved to the series it stands for."""
    syms = tables.symbols(spark, root)
    return resolve_items(syms.select(F.col("ric").alias("request")), syms)


def panel_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered symbol: bad dates and repeated symbol-date keys."""
    return clean.panel_key_check(tables.price_bars(spark, root))


def dedupe_first_bars(spark: SparkSession, root: str) -> DataFrame:
    """First delivered bar per symbol and date."""
    return clean.dedupe_first_bars(tables.price_bars(spark, root))


def sort_preview(spark: SparkSession, root: str) -> DataFrame:
    """First and last five bars in date order."""
    return clean.sort_preview(tables.price_bars(spark, root))


def run_calendar(spark: SparkSession, root: str, offset_hours: int = 9) -> DataFrame:
    """Per extract run: local run date, previous day, month-ago cutoff, date path and run id."""
    runs = tables.extract_runs(spark, root)
    # From epoch seconds, so that the session's time zone has no say.
    run_id = F.unix_seconds("started_at") + offset_hours * 3600
    run_date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(run_id / 86400).cast("int"))
    return runs.select(
        "extract_id",
        run_date.alias("run_date"),
        F.date_sub(run_date, 1).alias("previous_day"),
        F.add_months(run_date, -1).alias("month_ago"),
        F.date_format(run_date, "yyyy/MM/dd").alias("date_path"),
        run_id.alias("run_id"),
    )


def find_duplicate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-date keys delivered more than once, plain copies told from revisions."""
    return quality.duplicate_bars(tables.price_bars(spark, root))


def symbols_with_missing_prices(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with any bar missing its open, high or low."""
    return quality.symbols_with_missing_prices(tables.price_bars(spark, root))


def profile_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Row count, type and non-NULL count of every raw bar column."""
    return quality.profile_table(tables.price_bars(spark, root))


def bar_quality_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """One quality line per delivered symbol."""
    return quality.bar_quality_by_symbol(tables.price_bars(spark, root))


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Delivered symbols against the symbol reference."""
    return quality.symbol_coverage(tables.price_bars(spark, root), tables.symbols(spark, root))


