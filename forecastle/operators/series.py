"""Calendar grids, gap filling and per-item min-max scaling.

Both recipes follow one plan shape:

1. Deduplicate bars to one row per (item, date) with a map-side combined aggregate.
2. One exchange on ``item_id``; a single sorted window pass over the *bars* finds, per bar,
   the next bar date and the nearest observed value before and after it
   (``lag``/``lead ... IGNORE NULLS``, linear in the series length).
3. Grid rows are generated after that exchange with ``explode(sequence(...))`` and filled by
   arithmetic, so the (larger) grid is never shuffled or sorted.

A deduplicated series has at most one row per calendar day, so every per-item window holds a
bounded number of rows however many times the vendor re-delivered its history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastle.functions import business_day_index, canonical_symbol, is_weekday, nan_to_null, parse_bar_date
from forecastle.operators.clean import drop_symbols, first_delivered, keep_symbols

BUSINESS_COLUMNS = ("close", "open", "high", "low")


def by_item(df: DataFrame) -> DataFrame:
    """Hash-partition deduplicated bars by item into ``spark.sql.shuffle.partitions`` parts.

    The grid and fold explodes that follow multiply the rows many times over, so this
    exchange must not be merged into a few partitions by adaptive coalescing (which only
    sees the small bar-level bytes). An explicit partition count keeps the parallelism; the
    item windows reuse this partitioning without another exchange.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "item_id")


def _item_window(order_col: str = "bar_date") -> Window:
    return Window.partitionBy("item_id").orderBy(order_col)


def _ignore_nulls(fn: str, col: str, order_col: str = "bar_date", keys: str = "item_id") -> Column:
    return F.expr(f"{fn}({col}) IGNORE NULLS OVER (PARTITION BY {keys} ORDER BY {order_col})")


# ---------------------------------------------------------------------------------------------
# Bars
# ---------------------------------------------------------------------------------------------


def business_bars(
    raw: DataFrame,
    allowed: DataFrame | None = None,
    start: str | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Bars of the business-day recipe: ``item_id, bar_date, open, high, low, close``.

    Canonical symbols (FX '=' cleanup), parsed dates, NaN as NULL, optional allow list and
    start date, then the first delivery per (item_id, bar_date).
    """
    df = raw.where(F.col("ric").isNotNull()).select(
        canonical_symbol("ric").alias("item_id"),
        parse_bar_date("zdate").alias("bar_date"),
        nan_to_null("open_px").alias("open"),
        nan_to_null("high_px").alias("high"),
        nan_to_null("low_px").alias("low"),
        nan_to_null("close_px").alias("close"),
        "extract_id",
        "landed_at",
    )
    # A comparison drops unparsable dates too; a second condition would parse every date again.
    df = df.where(F.col("bar_date").isNotNull() if start is None else F.col("bar_date") >= F.lit(start).cast("date"))
    if allowed is not None:
        df = keep_symbols(df, allowed, col="item_id")
    return first_delivered(
        df,
        ["item_id", "bar_date"],
        list(BUSINESS_COLUMNS),
        close_col="close",
        count_as=count_as,
        tie_cols=("open", "high", "low"),
    )


def daily_bars(
    raw: DataFrame,
    denied: DataFrame | None = None,
    start: str | None = None,
    end: str | None = None,
    count_as: str | None = None,
    keep_unkeyed: bool = False,
) -> DataFrame:
    """Bars of the daily recipe: ``item_id, bar_date, target``.

    Symbols as delivered (non-NULL, not denied), parsed dates within ``[start, end]``, close as
    target with NaN as NULL, first delivery per (item_id, bar_date).

    With ``keep_unkeyed``, all raw rows without a symbol or a readable date, those of denied symbols
    too, come as one more row with NULL keys, so that ``count_as`` counts them in the same scan.
    """

    def kept(dated: Column) -> Column:
        return dated | F.col("item_id").isNull() if keep_unkeyed else dated

    if keep_unkeyed:
        # Where one key is missing the other is emptied too, which makes these rows a single group.
        ric = F.when(parse_bar_date("zdate").isNotNull(), F.col("ric"))
        df = raw.withColumns({"ric": ric, "zdate": F.when(F.col("ric").isNotNull(), F.col("zdate"))})
    else:
        df = raw.where(F.col("ric").isNotNull())
    if denied is not None:
        df = drop_symbols(df, denied, col="ric")
    df = df.select(
        F.col("ric").alias("item_id"),
        parse_bar_date("zdate").alias("bar_date"),
        nan_to_null("close_px").alias("target"),
        "extract_id",
        "landed_at",
    ).where(kept(F.col("bar_date").isNotNull()))
    if start is not None:
        df = df.where(kept(F.col("bar_date") >= F.lit(start).cast("date")))
    if end is not None:
        df = df.where(kept(F.col("bar_date") <= F.lit(end).cast("date")))
    return first_delivered(
        df, ["item_id", "bar_date"], ["target"], close_col="target", count_as=count_as
    )


# ---------------------------------------------------------------------------------------------
# Business-day grid and linear interpolation
# ---------------------------------------------------------------------------------------------


def _interpolated(i: Column, raw: Column, prev: Column, nxt: Column, reach: int | None) -> Column:
    """Linear fill by grid position across the whole gap, reaching ``reach`` rows in from
    either side; a lone neighbour is copied under the same reach."""
    near_prev = F.lit(True) if reach is None else (i - prev["p"]) <= reach
    near_next = F.lit(True) if reach is None else (nxt["p"] - i) <= reach
    line = prev["v"] + (nxt["v"] - prev["v"]) * (i - prev["p"]).cast("double") / (
        nxt["p"] - prev["p"]
    ).cast("double")
    return (
        F.when(raw.isNotNull(), raw)
        .when(prev.isNotNull() & nxt.isNotNull() & (near_prev | near_next), line)
        .when(prev.isNotNull() & nxt.isNull() & near_prev, prev["v"])
        .when(prev.isNull() & nxt.isNotNull() & near_next, nxt["v"])
    )


def _within_parts(bars: DataFrame, columns: Sequence[str], parts: Sequence[tuple[Column, Column | None, Column]]) -> DataFrame:
    """Each bar with the ``parts`` it lies in, without neighbours beyond a part's ends.

    Where all neighbours lie in a part too, the bar is filled there as in the whole series. It comes
    once for all such parts, and once more for each part that cuts off some of its neighbours."""
    date, next_date = F.col("bar_date"), F.col("_next_date")
    # As columns of their own these are worked out once for each bar, not once for each part.
    earliest, latest = F.col("_earliest"), F.col("_latest")
    bars = bars.withColumns({
        "_earliest": F.array_min(F.array(*[F.col(f"_prev_{c}")["p"] for c in columns])),
        "_latest": F.array_max(F.array(*[F.col(f"_next_{c}")["p"] for c in columns])),
    })
    shared, cut = [], []
    for name, first, after in parts:
        inside = (date < after) if first is None else (date >= first) & (date < after)
        low = F.lit(None).cast("long") if first is None else business_day_index(first)
        high = business_day_index(after)
        beyond = F.coalesce((next_date >= after) | (latest >= high) | (earliest < low), F.lit(False))
        shared.append(F.when(inside & ~beyond, name))
        span = F.struct(F.array(name).alias("parts"), low.alias("_low"), high.alias("_high"), after.alias("_after"))
        cut.append(F.when(inside & beyond, span))
    bars = bars.withColumn("_shared", F.array_except(F.array(*shared), F.array(F.lit(None))))
    shared = F.col("_shared")
    no_end = F.lit(None).cast("long")
    whole = F.struct(shared.alias("parts"), no_end.alias("_low"), no_end.alias("_high"), F.lit(None).cast("date").alias("_after"))
    b = bars.select("*", F.explode(F.array(F.when(F.size(shared) > 0, whole), *cut)).alias("_span"))
    b = b.where(F.col("_span").isNotNull()).select("*", "_span.*")
    kept = {"_next_date": F.when(F.col("_after").isNull() | (next_date < F.col("_after")), next_date)}
    for c in columns:
        earlier, later = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        kept[f"_prev_{c}"] = F.when(F.col("_low").isNull() | (earlier["p"] >= F.col("_low")), earlier)
        kept[f"_next_{c}"] = F.when(F.col("_high").isNull() | (later["p"] < F.col("_high")), later)
    return b.withColumns(kept).drop("_span", "_shared", "_earliest", "_latest", "_low", "_high", "_after")


def business_grid(
    bars: DataFrame,
    columns: Sequence[str] = BUSINESS_COLUMNS,
    reach: int | None = 20,
    clip_negative: bool = True,
    fill_from: str | None = "close",
    keep_empty: bool = False,
    parts: Sequence[tuple[Column, Column | None, Column]] = (),
    share_rows: bool = False,
) -> DataFrame:
    """Monday-to-Friday grid per item from its first to its last bar date, filled.

    Per column, in the given order: linear interpolation by grid position (``reach`` rows in
    from each side of a gap), then negatives set to 0 (observed ones too), then columns other
    than ``fill_from`` that are still NULL take the filled ``fill_from`` value. Weekend bars set
    the span but get no row and no say in the fill.

    Output: ``item_id, ds, pos, observed, first_pos, last_pos, bars`` plus, per column, the
    kept value ``<c>_raw`` and the filled value ``<c>``. ``pos`` counts weekdays, so it is
    consecutive along the grid. With ``keep_empty``, a bar whose block has no weekday yields
    one row with NULL ``ds`` (for reports over items that only have weekend bars).

    ``parts`` are spans of dates, each with its name, its first date (None: open) and the date
    after its last. Each part then gets a grid of its own from its own bars alone, and the output
    names it in the column ``part``, without ``first_pos``, ``last_pos`` and ``bars``. With
    ``share_rows``, a row that is the same in several parts comes once, and ``parts`` lists them.
    """
    whole = Window.partitionBy("item_id")
    b = by_item(bars).withColumn("_pos", business_day_index("bar_date")).withColumn(
        "_wd", is_weekday("bar_date")
    )
    for c in columns:
        b = b.withColumn(
            f"_obs_{c}",
            F.when(
                F.col("_wd") & F.col(c).isNotNull(),
                F.struct(F.col("_pos").alias("p"), F.col(c).cast("double").alias("v")),
            ),
        )
    neighbours = []
    for c in columns:
        neighbours.append(F.coalesce(F.col(f"_obs_{c}"), _ignore_nulls("lag", f"_obs_{c}")).alias(f"_prev_{c}"))
        neighbours.append(_ignore_nulls("lead", f"_obs_{c}").alias(f"_next_{c}"))
    b = b.select("item_id", "bar_date", *columns, F.lead("bar_date").over(_item_window()).alias("_next_date"), *neighbours)
    if parts:
        b = _within_parts(b, columns, parts)
    else:
        b = b.select(
            "*",
            F.count(F.lit(1)).over(whole).alias("bars"),
            F.min("bar_date").over(whole).alias("_first_date"),
            F.max("bar_date").over(whole).alias("_last_date"),
        )
    # Weekdays from the bar up to the next one, by position.
    start, end = business_day_index("bar_date"), business_day_index(F.coalesce("_next_date", F.date_add("bar_date", 1)))
    explode = F.explode_outer if keep_empty else F.explode
    g = b.select("*", explode(F.when(end > start, F.sequence(start, end - 1))).alias("pos"))
    i = F.col("pos")
    g = g.withColumn("ds", weekday_from_index(i))
    observed = F.col("ds") == F.col("bar_date")
    out = ["item_id", "ds", "pos", F.coalesce(observed, F.lit(False)).alias("observed")]
    if parts:
        out.append("parts")
    else:
        out += [
            business_day_index(F.date_add("_first_date", 0)).alias("first_pos"),
            (business_day_index(F.date_add("_last_date", 1)) - 1).alias("last_pos"),
            "bars",
        ]
    filled = {}
    for c in columns:
        raw = F.when(observed, F.col(c).cast("double"))
        val = _interpolated(i, raw, F.col(f"_prev_{c}"), F.col(f"_next_{c}"), reach)
        if clip_negative:
            val = F.when(val < 0, F.lit(0.0)).otherwise(val)
        filled[c] = val
        out.append(raw.alias(f"{c}_raw"))
    g = g.select(*out, *[v.alias(c) for c, v in filled.items()])
    if fill_from is not None:
        g = g.select(
            *[
                F.coalesce(F.col(c), F.col(fill_from)).alias(c)
                if c in filled and c != fill_from
                else F.col(c)
                for c in g.columns
            ]
        )
    return g.select("*", F.explode("parts").alias("part")).drop("parts") if parts and not share_rows else g


# ---------------------------------------------------------------------------------------------
# Daily grid with forward then backward fill
# ---------------------------------------------------------------------------------------------


def daily_panel(bars: DataFrame, value: str = "target") -> DataFrame:
    """One row per calendar day per item from its first to its last bar date.

    ``value`` is the latest earlier non-NULL value, else the earliest later one; an item
    without any value stays NULL. Observed values never change.

    Output: ``item_id, timestamp, <value>, observed, kept_<value>, pos, position_from_end,
    series_rows, series_min, series_max, step_diff``. ``pos`` is the day number (consecutive),
    ``position_from_end`` is 1 on the newest row, ``series_min``/``series_max`` are the
    extremes of the observed values (which are also those of the filled series), and
    ``step_diff`` is the change from the previous row (NULL on the first row);
    ``first_value_from_end`` is the ``position_from_end`` of the first observed value.
    """
    w = _item_window()
    whole = Window.partitionBy("item_id")
    b = by_item(bars).select(
        "item_id",
        "bar_date",
        F.col(value).cast("double").alias("_v"),
        F.lead("bar_date").over(w).alias("_next_date"),
        F.coalesce(F.col(value).cast("double"), _ignore_nulls("lag", value)).alias("_prev_v"),
        _ignore_nulls("lead", value).alias("_next_v"),
        F.min("bar_date").over(whole).alias("_first_date"),
        F.max("bar_date").over(whole).alias("_last_date"),
        F.min(value).over(whole).cast("double").alias("series_min"),
        F.max(value).over(whole).cast("double").alias("series_max"),
        F.min(F.when(F.col(value).isNotNull(), F.col("bar_date"))).over(whole).alias("_first_value_date"),
    )
    b = b.withColumn("_fill", F.coalesce("_prev_v", "_next_v")).withColumn(
        "_fill_before", F.lag("_fill").over(w)
    )
    g = b.select(
        "*",
        F.explode(
            F.sequence(
                F.col("bar_date"), F.coalesce(F.date_sub("_next_date", 1), F.col("bar_date"))
            )
        ).alias("timestamp"),
    )
    observed = F.col("timestamp") == F.col("bar_date")
    return g.select(
        "item_id",
        "timestamp",
        F.col("_fill").alias(value),
        observed.alias("observed"),
        F.when(observed, F.col("_v")).alias(f"kept_{value}"),
        F.datediff("timestamp", F.lit("1970-01-01").cast("date")).cast("long").alias("pos"),
        (F.datediff("_last_date", "timestamp") + 1).cast("long").alias("position_from_end"),
        (F.datediff("_last_date", "_first_date") + 1).cast("long").alias("series_rows"),
        "series_min",
        "series_max",
        F.when(observed, F.col("_fill") - F.col("_fill_before"))
        .when(F.col("_fill").isNotNull(), F.lit(0.0))
        .alias("step_diff"),
        (F.datediff("_last_date", "_first_value_date") + 1).cast("long").alias("first_value_from_end"),
    )


# ---------------------------------------------------------------------------------------------
# Min-max scaling per item
# ---------------------------------------------------------------------------------------------


def minmax_fit(panel: DataFrame, columns: Sequence[str] = ("target",)) -> DataFrame:
    """Scaler table ``item_id, column, data_min, data_max`` over non-NULL values."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    fitted = panel.groupBy("item_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__min").alias("data_min"),
                F.col(f"{c}__max").alias("data_max"),
            )
            for c in columns
        ]
    )
    return fitted.select("item_id", F.inline(rows))


def scale_range(data_min: Column, data_max: Column) -> Column:
    """Divisor of the min-max scaler: the range, or 1 for a constant series."""
    r = data_max - data_min
    return F.when(r == 0, F.lit(1.0)).otherwise(r)


def minmax_scale(
    panel: DataFrame,
    columns: Sequence[str] = ("target",),
    suffix: str = "",
    use_series_extremes: bool = False,
) -> DataFrame:
    """Scale each column per item to ``(x - min) / r``; NULL stays NULL.

    Extremes come from a window over the item, so an item-partitioned panel is not shuffled
    again. ``use_series_extremes`` takes them from the daily panel's ``series_min`` and
    ``series_max`` columns instead.
    """
    whole = Window.partitionBy("item_id")
    out = panel
    for c in columns:
        if use_series_extremes:
            lo, hi = F.col("series_min"), F.col("series_max")
        else:
            lo, hi = F.min(c).over(whole).cast("double"), F.max(c).over(whole).cast("double")
        out = out.withColumn(f"{c}{suffix}", (F.col(c) - lo) / scale_range(lo, hi))
    return out


def minmax_inverse(
    df: DataFrame, scaler: DataFrame, columns: Sequence[str], column_name: str = "target"
) -> DataFrame:
    """Return scaled ``columns`` to price units with the stored ``(item_id, column)`` scaler."""
    s = scaler.where(F.col("column") == column_name).select(
        "item_id", F.col("data_min").alias("_min"), F.col("data_max").alias("_max")
    )
    out = df.join(s, "item_id", "left")
    for c in columns:
        out = out.withColumn(c, F.col(c) * scale_range(F.col("_min"), F.col("_max")) + F.col("_min"))
    return out.drop("_min", "_max")


def weekday_from_index(idx: Column) -> Column:
    """Inverse of ``business_day_index`` for weekday indexes."""
    return F.date_add(
        F.lit("1970-01-05").cast("date"), (F.floor(idx / 5) * 7 + F.pmod(idx, F.lit(5))).cast("int")
    )


def to_panel(df: DataFrame, id_col: str = "item_id", time_col: str = "timestamp") -> DataFrame:
    """A keyed panel ``item_id, timestamp, ...`` from a long table, rejecting NULL or repeated
    keys. The check is one aggregate whose single result row reaches the driver."""
    panel = df.withColumnRenamed(id_col, "item_id").withColumnRenamed(time_col, "timestamp")
    per_key = panel.groupBy("item_id", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    bad = per_key.agg(
        F.count(F.when(F.col("item_id").isNull() | F.col("timestamp").isNull(), F.lit(1))).alias("null_keys"),
        F.count(F.when(F.col("_n") > 1, F.lit(1))).alias("repeated_keys"),
    ).collect()[0]
    if bad.null_keys or bad.repeated_keys:
        raise ValueError(
            f"panel keys must be unique and non-NULL: {bad.null_keys} NULL keys, "
            f"{bad.repeated_keys} repeated keys"
        )
    return panel
