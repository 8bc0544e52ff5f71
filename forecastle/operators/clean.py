"""Symbol filters, projections, date parsing and first-delivery deduplication of raw bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastle.functions import FX_ALIASES, canonical_symbol, nan_to_null, parse_bar_date
from forecastle.operators.joins import broadcast_or_distinct

PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px")


def normalize_symbols(
    df: DataFrame, col: str = "ric", out: str = "symbol", aliases: tuple[str, ...] = FX_ALIASES
) -> DataFrame:
    """Add ``out``: the canonical symbol (trailing '=' dropped from the listed FX codes only)."""
    return df.withColumn(out, canonical_symbol(col, aliases))


def allowed_symbols(symbols: DataFrame) -> DataFrame:
    """Single column ``symbol``: symbols on the modelling allow list."""
    return symbols.where(F.col("on_allow_list")).select(F.col("ric").alias("symbol"))


def denied_symbols(symbols: DataFrame) -> DataFrame:
    """Single column ``symbol``: symbols on the deny list."""
    return symbols.where(F.col("on_deny_list")).select(F.col("ric").alias("symbol"))


def keep_symbols(df: DataFrame, allowed: DataFrame, col: str = "symbol") -> DataFrame:
    """Keep rows whose ``col`` equals an allowed symbol exactly; NULL symbols are dropped."""
    allowed = broadcast_or_distinct(allowed.select(F.col("symbol").alias(col)))
    return df.join(allowed, on=col, how="left_semi")


def drop_symbols(df: DataFrame, denied: DataFrame, col: str = "ric") -> DataFrame:
    """Remove rows whose ``col`` equals a denied symbol; rows with a NULL symbol survive.

    An anti join keeps NULL keys, where ``~isin`` would drop them.
    """
    denied = broadcast_or_distinct(denied.select(F.col("symbol").alias(col)))
    return df.join(denied, on=col, how="left_anti")


def bar_date_table(bars: DataFrame) -> DataFrame:
    """One row per distinct non-NULL date text with its parsed date and row count."""
    return (
        bars.where(F.col("zdate").isNotNull())
        .groupBy("zdate")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("zdate", parse_bar_date("zdate").alias("bar_date"), "rows")
    )


def project_close_series(bars: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Item, parsed date and single-precision close within ``[start, end]``; bad dates dropped."""
    single = cast_columns(bars, ["close_px"], "float")
    out = single.select(
        F.col("ric").alias("item_id"),
        parse_bar_date("zdate").alias("timestamp"),
        F.col("close_px").cast("double").alias("target"),
    ).where(F.col("timestamp").isNotNull())
    return filter_dates(out, "timestamp", start, end)


def missing_close(col: str = "close_px") -> Column:
    c = F.col(col)
    return c.isNull() | F.isnan(c)


def delivery_order(close_col: str = "close_px", tie_cols: Sequence[str] = ()) -> Column:
    """Sort key of competing deliveries of one bar: earliest landing, then lowest extract id,
    then highest close with missing closes last. Copies that still tie are told apart by
    ``tie_cols`` the same way (present before missing, then highest), so the pick is
    deterministic."""
    fields = [F.col("landed_at"), F.col("extract_id")]
    for i, c in enumerate([close_col, *tie_cols]):
        fields.append(missing_close(c).cast("int").alias(f"m{i}"))
        fields.append(F.when(~missing_close(c), -F.col(c)).alias(f"v{i}"))
    return F.struct(*fields)


def first_delivered(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    close_col: str = "close_px",
    count_as: str | None = None,
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep, per key, the first delivered row (see ``delivery_order``), with ``columns``.
    ``count_as`` names an optional column with the number of rows that shared the key.

    An aggregate rather than a window: ``min_by`` combines map-side, so a symbol holding a
    large share of all rows never lands whole in one task before it is reduced to one row per
    key.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    aggs = [F.min_by(payload, delivery_order(close_col, tie_cols)).alias("_first")]
    extra = []
    if count_as is not None:
        aggs.append(F.count(F.lit(1)).alias(count_as))
        extra.append(count_as)
    return (
        df.groupBy(*keys)
        .agg(*aggs)
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns], *extra)
    )


def dedupe_first_bars(bars: DataFrame) -> DataFrame:
    """First delivered bar per (ric as delivered, parsed date); NULL ric and bad dates dropped."""
    parsed = bars.where(F.col("ric").isNotNull()).withColumn("bar_date", parse_bar_date("zdate"))
    parsed = parsed.where(F.col("bar_date").isNotNull())
    return first_delivered(
        parsed,
        ["ric", "bar_date"],
        ["open_px", "high_px", "low_px", "close_px", "extract_id", "landed_at"],
        tie_cols=("open_px", "high_px", "low_px"),
    )


def panel_key_check(bars: DataFrame, key: str = "ric") -> DataFrame:
    """Per symbol: rows, rows with a NULL or unparsable date, repeated symbol-date keys and the
    largest number of rows sharing one date. Two partial aggregates, so no group is collected."""
    per_date = (
        bars.withColumn("bar_date", parse_bar_date("zdate"))
        .groupBy(key, "bar_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parsed = F.col("bar_date").isNotNull()
    return per_date.groupBy(key).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(~parsed, F.col("n"))), F.lit(0)).cast("long").alias("bad_dates"),
        (
            F.coalesce(F.sum(F.when(parsed, F.col("n"))), F.lit(0))
            - F.count(F.when(parsed, F.lit(1)))
        ).cast("long").alias("repeated_keys"),
        F.coalesce(F.max(F.when(parsed, F.col("n"))), F.lit(0)).cast("long").alias("max_copies"),
    )


def sort_preview(bars: DataFrame, n: int = 5) -> DataFrame:
    """First and last ``n`` bars by date, symbol (NULL last), landing time and extract id.

    Two top-k scans (``TakeOrderedAndProject``); the table is never fully sorted.
    """
    dated = bars.withColumn("bar_date", parse_bar_date("zdate")).where(F.col("bar_date").isNotNull())
    cols = ["bar_date", "ric", "close_px", "extract_id", "landed_at"]
    asc = [
        F.col("bar_date").asc(),
        F.col("ric").asc_nulls_last(),
        F.col("landed_at").asc(),
        F.col("extract_id").asc(),
        F.col("close_px").asc_nulls_last(),
    ]
    desc = [
        F.col("bar_date").desc(),
        F.col("ric").desc_nulls_first(),
        F.col("landed_at").desc(),
        F.col("extract_id").desc(),
        F.col("close_px").desc_nulls_first(),
    ]
    head = dated.orderBy(*asc).limit(n).select(*cols)
    tail = dated.orderBy(*desc).limit(n).select(*cols)

    def numbered(df: DataFrame, end: str, order: list[Column]) -> DataFrame:
        from pyspark.sql import Window

        w = Window.orderBy(*order)
        return df.select(
            F.lit(end).alias("end"), F.row_number().over(w).cast("int").alias("position"), *cols
        )

    return numbered(head, "head", asc).unionByName(numbered(tail, "tail", desc))


def cast_columns(df: DataFrame, cols: Sequence[str], dtype: str = "float") -> DataFrame:
    """Cast ``cols`` to ``dtype`` (prices to single precision by default); NaN becomes NULL."""
    return df.withColumns({c: nan_to_null(F.col(c).cast(dtype)) for c in cols})


def filter_dates(df: DataFrame, col: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep rows with ``start <= col`` and, when given, ``col <= end``; both bounds inclusive."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end).cast("date"))
    return df
