"""Values that a lenient cast, pattern or writer would change without an error."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from forecastle.functions import parse_bar_date
from forecastle.operators import clean, weather
from forecastle.plans import bars
from forecastle.sources import tables


def test_a_date_with_a_line_break_is_unparsable(spark):
    texts = ["2024-01-05", "2024-01-05\n", "20240105\n", "2024-01-05 00:00:00\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "z string").select(parse_bar_date("z").alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 1, 5), None, None, None]


def test_run_calendar_does_not_depend_on_the_session_time_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for zone in ("UTC", "Asia/Seoul", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(sorted(map(tuple, bars.run_calendar(spark, sf0001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == found[2]


def test_weather_numbers_are_plain_decimals(spark):
    texts = ["1.5", "-3", " 7 ", "1e2", "NaN", "inf", "Infinity", "1d", "2f", "", "1.5\nx", None]
    column = weather._number(F.col("t")).alias("n")
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(column).collect()
    assert [r.n for r in rows] == [1.5, -3, 7, 100, *[None] * 8]


def test_casting_keeps_the_asked_type(spark):
    out = clean.cast_columns(spark.createDataFrame([(1.1,), (float("nan"),)], "x double"), ["x"], "float")
    assert out.dtypes == [("x", "float")] and [r.x is None for r in out.collect()] == [False, True]


@pytest.fixture(scope="module")
def many_files(spark, sf0001, tmp_path_factory):
    """The streamed tables as folders of several files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("price_bars", "extract_runs", "weather_responses", "weather_history"):
        tables.read_table(spark, sf0001, name).repartition(3).write.parquet(tables.table_path(root, name))
    return root


def test_bar_dates_are_read_without_a_date_format(spark):
    texts = ["00000101", "0000-01-01", "00010101", "0001-01-01", "2023-02-29", "20240229", "99991231"]
    dates = spark.createDataFrame([(t,) for t in texts], "z string").select(parse_bar_date("z").cast("string").alias("d"))
    assert [r.d for r in dates.collect()] == [None, None, "0001-01-01", "0001-01-01", None, "2024-02-29", "9999-12-31"]
    assert "yyyy" not in dates._jdf.queryExecution().optimizedPlan().toString()
