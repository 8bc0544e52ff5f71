"""Weather feed queries: flattening, rejects, resume points, backfill windows and refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastle.operators import weather
from forecastle.session import new_work_dir
from forecastle.sources import tables

TODAY = "2026-12-31"


def flatten_weather(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per place and day of every usable response."""
    return weather.flatten_weather(tables.weather_responses(spark, root))


def weather_bad_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses that cannot be flattened, with the reason."""
    return weather.bad_responses(tables.weather_responses(spark, root))


def weather_resume_points(spark: SparkSession, root: str) -> DataFrame:
    """Per place, the day after the latest stored date."""
    return weather.resume_points(tables.weather_history(spark, root))


def weather_backfill_windows(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Calendar-month request windows from each place's resume day to today."""
    return weather.backfill_windows(weather.resume_points(tables.weather_history(spark, root)), today)


def weather_repeated_dates(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and conflicting place-days in the stored history."""
    return weather.repeated_dates(tables.weather_history(spark, root))


def refresh_history(responses: DataFrame, history: DataFrame, out_dir: str, dedupe: bool = True) -> DataFrame:
    """Batch refresh: write each place's flattened days after its last stored date (each day
    once) to ``out_dir/appended``, and report repeated dates per place over the stored and the
    new rows. The stored history itself is not written again. ``dedupe=False`` appends every
    fetched copy of a day instead. Returns the appended rows."""
    spark = responses.sparkSession
    days = weather.flatten_weather(responses)
    if dedupe:
        fresh = weather.days_after_resume(days, history)
    else:
        resume = weather.resume_points(history).select("place", "next_date")
        fresh = days.join(resume, "place").where(F.col("obs_date") >= F.col("next_date")).select(*weather.HISTORY_COLUMNS)
    fresh.write.parquet(f"{out_dir}/appended")
    appended = spark.read.parquet(f"{out_dir}/appended")
    current = history.select(*weather.HISTORY_COLUMNS).unionByName(appended)
    weather.repeated_dates(current).write.parquet(f"{out_dir}/repeated_dates")
    return appended


def refresh_weather_history(spark: SparkSession, root: str) -> DataFrame:
    """New place-days appended by a batch refresh of the stored weather history."""
    out_dir = new_work_dir(spark, "refresh_weather_history")
    appended = refresh_history(tables.weather_responses(spark, root), tables.weather_history(spark, root), out_dir)
    return appended.select(*weather.HISTORY_COLUMNS)
