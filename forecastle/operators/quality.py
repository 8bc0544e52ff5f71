"""Data-quality reports over raw bars and prepared series.

Reports that count distinct values per symbol aggregate twice (first per symbol and value,
then per symbol), so both levels combine map-side and a symbol holding a large share of the
rows is reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastle.functions import canonical_symbol, parse_bar_date
from forecastle.operators.clean import PRICE_COLUMNS, missing_close


def row_counts(
    df: DataFrame, keys: Sequence[str], parts: Sequence[tuple[int, str, Column]] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Rows per key (NULL keys form their own group), with the aggregates ``also`` of the same rows.

    ``parts`` are fold parts, each with its fold, its role and the condition of its rows. Their rows are
    then counted per ``fold``, ``role`` and key without a copy of the rows for each part; parts without
    rows are left out."""
    if not parts:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *also)
    counts = [F.struct(F.lit(k).alias("fold"), F.lit(role).alias("role"), F.count_if(inside).alias("rows")) for k, role, inside in parts]
    per_key = df.groupBy(*keys).agg(F.array(*counts).alias("_parts"), *also)
    return per_key.select("*", F.inline("_parts")).drop("_parts").where("rows > 0")


def find_duplicates(
    bars: DataFrame, keys: Sequence[str] = ("ric", "bar_date"), values: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Keys held by two or more rows: copies, extra rows, distinct value tuples and whether the
    copies disagree. NULL equals NULL and NaN equals NaN when comparing tuples."""
    per_value = bars.groupBy(*keys, F.struct(*values).alias("_values")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    out = per_value.groupBy(*keys).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_values")
    )
    return out.where(F.col("copies") >= 2).select(
        *keys,
        "copies",
        (F.col("copies") - 1).alias("extra_rows"),
        "distinct_values",
        (F.col("distinct_values") > 1).alias("revised"),
    )


def duplicate_bars(raw: DataFrame) -> DataFrame:
    """``find_duplicates`` over (ric as delivered, parsed date); NULL ric and bad dates left out."""
    keyed = raw.where(F.col("ric").isNotNull()).withColumn("bar_date", parse_bar_date("zdate"))
    return find_duplicates(keyed.where(F.col("bar_date").isNotNull()))


def symbols_with_missing_prices(
    raw: DataFrame, cols: Sequence[str] = ("open_px", "high_px", "low_px")
) -> DataFrame:
    """Symbols with at least one bar missing (NULL or NaN) any of ``cols``, with the row count."""
    missing = None
    for c in cols:
        m = missing_close(c)
        missing = m if missing is None else (missing | m)
    return (
        raw.where(F.col("ric").isNotNull() & missing)
        .groupBy("ric")
        .agg(F.count(F.lit(1)).alias("rows_missing"))
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, Spark type name, non-NULL count (NaN counts
    as present) and the table's row count. One aggregate pass."""
    dtypes = df.dtypes
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{name}`")).alias(f"__c{i}") for i, (name, _) in enumerate(dtypes)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.col(f"__c{i}").alias("non_null"),
                F.col("__rows").alias("row_count"),
            )
            for i, (name, dtype) in enumerate(dtypes)
        ]
    )
    return counts.select(F.inline(entries))


def bar_quality_by_symbol(raw: DataFrame) -> DataFrame:
    """One quality line per delivered symbol (NULL symbol as its own group)."""
    d = parse_bar_date("zdate")
    close = F.col("close_px")
    per_file = (
        raw.withColumn("_d", d)
        .groupBy("ric", "extract_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_d").isNull(), F.lit(1))).alias("bad_dates"),
            F.min("_d").alias("first_date"),
            F.max("_d").alias("last_date"),
            F.count(F.when(F.dayofweek("_d").isin(1, 7), F.lit(1))).alias("weekend_rows"),
            F.count(F.when(missing_close("close_px"), F.lit(1))).alias("missing_close"),
            F.count(F.when(close <= 0, F.lit(1))).alias("nonpositive_close"),
        )
    )
    return per_file.groupBy("ric").agg(
        F.sum("rows").alias("rows"),
        F.sum("bad_dates").alias("bad_dates"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("weekend_rows").alias("weekend_rows"),
        F.sum("missing_close").alias("missing_close"),
        F.sum("nonpositive_close").alias("nonpositive_close"),
        F.count("extract_id").alias("extracts"),
    )


def symbol_coverage(raw: DataFrame, symbols: DataFrame) -> DataFrame:
    """Delivered canonical symbols against the reference: bar rows, listed, and list flags."""
    delivered = (
        raw.where(F.col("ric").isNotNull())
        .groupBy(canonical_symbol("ric").alias("symbol"))
        .agg(F.count(F.lit(1)).alias("bar_rows"))
    )
    listed = symbols.select(
        F.col("ric").alias("symbol"), "on_allow_list", "on_deny_list", F.lit(True).alias("_listed")
    )
    joined = delivered.join(listed, "symbol", "full_outer")
    return joined.select(
        "symbol",
        F.coalesce(F.col("bar_rows"), F.lit(0)).cast("long").alias("bar_rows"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        "on_allow_list",
        "on_deny_list",
    )


def gap_report(grid: DataFrame) -> DataFrame:
    """Per item of a business grid built with ``keep_empty=True``: kept bars, grid rows, net
    rows added, closes missing before filling and still missing after it."""
    on_grid = F.col("ds").isNotNull()
    out = grid.groupBy("item_id").agg(
        F.max("bars").alias("bars"),
        F.count(F.when(on_grid, F.lit(1))).alias("grid_rows"),
        F.count(F.when(on_grid & F.col("close_raw").isNull(), F.lit(1))).alias("missing_close"),
        F.count(F.when(on_grid & F.col("close").isNull(), F.lit(1))).alias("still_missing"),
    )
    return out.select(
        "item_id",
        "bars",
        "grid_rows",
        (F.col("grid_rows") - F.col("bars")).alias("net_added"),
        "missing_close",
        "still_missing",
    )
