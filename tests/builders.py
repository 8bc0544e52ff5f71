"""Small hand-built inputs in the raw table schemas."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = (
    "ric string, zdate string, open_px double, high_px double, low_px double, close_px double, "
    "volume bigint, extract_id bigint, landed_at timestamp"
)

LANDED = dt.datetime(2024, 6, 1, 12, 0, 0)


def bar(ric, zdate, close, open_=None, high=None, low=None, extract_id=1, landed_at=LANDED):
    return (ric, zdate, open_, high, low, close, None, extract_id, landed_at)


def raw_bars(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def symbols(spark, rows):
    """rows: (ric, family, on_allow_list, on_deny_list)"""
    full = [(r, "commodity", None, "USD", f, a, d, None, None) for r, f, a, d in rows]
    return spark.createDataFrame(
        full,
        "ric string, asset_class string, exchange string, currency string, family string, "
        "on_allow_list boolean, on_deny_list boolean, listed_on date, description string",
    )
