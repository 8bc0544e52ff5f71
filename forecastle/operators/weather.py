"""Weather feed: flatten nested API responses, set aside unusable ones, and keep a per-place
daily history that only ever gains days it does not hold yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastle.functions import nan_to_null
from forecastle.functions.weather_schema import WEATHER_RESPONSE_SCHEMA
from forecastle.operators.joins import bounded_broadcast

HISTORY_COLUMNS = (
    "place",
    "obs_date",
    "location",
    "latitude",
    "longitude",
    "max_temp_c",
    "min_temp_c",
    "avg_temp_c",
    "sun_hour",
    "precip_mm",
    "humidity",
    "summary",
    "icon_url",
    "sunrise",
    "sunset",
)


# The measured values among the history's columns.
MEASURES = ("max_temp_c", "min_temp_c", "avg_temp_c", "sun_hour", "precip_mm", "humidity")

# A cast alone would also read "NaN", "inf" and "1d" as numbers.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _number(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def response_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for usable responses): 'http_error', 'no_body', 'malformed' (not
    JSON) or 'api_error' (JSON without a ``data.weather`` array), first that applies; and
    ``parsed``, the body read with the response schema."""
    body = F.col("body")
    parsed = F.from_json(body, WEATHER_RESPONSE_SCHEMA)
    is_json = F.try_parse_json(body).isNotNull()
    out = responses.withColumn("parsed", parsed)
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(body.isNull() | (body == ""), F.lit("no_body"))
        .when(~is_json, F.lit("malformed"))
        .when(F.col("parsed.data.weather").isNull(), F.lit("api_error"))
    )
    return out.withColumn("reason", reason)


def bad_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be flattened, with the first reason that applies."""
    return response_reason(responses).where(F.col("reason").isNotNull()).select(
        "response_id", "place", "http_status", "reason"
    )


def flatten_weather(responses: DataFrame) -> DataFrame:
    """One typed row per day of every usable response.

    Area fields come from element 0 of ``nearest_area`` and its ``region``; precipitation,
    humidity, summary and icon from element 0 of ``hourly``; sunrise and sunset from element 0
    of ``astronomy``. Absent leaves and empty arrays give NULL, numbers are read from text
    (non-numeric text gives NULL) and strings are kept exactly.
    """
    usable = response_reason(responses).where(F.col("reason").isNull())
    area = F.get(F.col("parsed.data.nearest_area"), 0)
    days = usable.select(
        "response_id",
        "place",
        "fetched_at",
        area.alias("_area"),
        F.explode(F.col("parsed.data.weather")).alias("_day"),
    )
    hourly = F.get(F.col("_day.hourly"), 0)
    astro = F.get(F.col("_day.astronomy"), 0)
    return days.select(
        "response_id",
        "place",
        "fetched_at",
        F.try_to_date(F.col("_day.date"), "yyyy-MM-dd").alias("obs_date"),
        F.get(F.col("_area.region"), 0)["value"].alias("location"),
        _number(F.col("_area.latitude")).alias("latitude"),
        _number(F.col("_area.longitude")).alias("longitude"),
        _number(F.col("_day.maxtempC")).alias("max_temp_c"),
        _number(F.col("_day.mintempC")).alias("min_temp_c"),
        _number(F.col("_day.avgtempC")).alias("avg_temp_c"),
        _number(F.col("_day.sunHour")).alias("sun_hour"),
        _number(hourly["precipMM"]).alias("precip_mm"),
        _number(hourly["humidity"]).alias("humidity"),
        F.get(hourly["lang_ko"], 0)["value"].alias("summary"),
        F.get(hourly["weatherIconUrl"], 0)["value"].alias("icon_url"),
        astro["sunrise"].alias("sunrise"),
        astro["sunset"].alias("sunset"),
    )


def earliest_per_day(days: DataFrame) -> DataFrame:
    """One row per (place, obs_date): the one fetched first, then lowest response id."""
    payload = F.struct(*[F.col(c) for c in HISTORY_COLUMNS if c not in ("place", "obs_date")])
    order = F.struct("fetched_at", "response_id")
    return (
        days.where(F.col("obs_date").isNotNull())
        .groupBy("place", "obs_date")
        .agg(F.min_by(payload, order).alias("_d"))
        .select("place", "obs_date", "_d.*")
    )


def resume_points(history: DataFrame) -> DataFrame:
    """Per place: the latest stored date (not the last row written) and the day after it."""
    return history.groupBy("place").agg(F.max("obs_date").alias("last_date")).select(
        "place", "last_date", F.date_add("last_date", 1).alias("next_date")
    )


def backfill_windows(resume: DataFrame, today: str) -> DataFrame:
    """Disjoint calendar-month request windows covering each place's ``next_date`` to
    ``today`` inclusive: the first ends at its month's end, the last at ``today``."""
    today_d = F.lit(today).cast("date")
    months = F.sequence(
        F.trunc("next_date", "month"), F.trunc(today_d, "month"), F.expr("INTERVAL 1 MONTH")
    )
    spans = resume.where(F.col("next_date") <= today_d)
    out = spans.select("place", "next_date", F.posexplode(months).alias("_i", "_month"))
    return out.select(
        "place",
        (F.col("_i") + 1).cast("int").alias("window_no"),
        F.greatest(F.col("_month"), F.col("next_date")).alias("window_start"),
        F.least(F.last_day("_month"), today_d).alias("window_end"),
    )


def days_after_resume(days: DataFrame, history: DataFrame) -> DataFrame:
    """Flattened days on or after each place's resume point; places without history get
    nothing. One row per (place, obs_date), earliest fetch first."""
    resume = bounded_broadcast(resume_points(history).select("place", "next_date"))
    fresh = days.join(resume, "place").where(F.col("obs_date") >= F.col("next_date"))
    return earliest_per_day(fresh).select(*HISTORY_COLUMNS)


def daily_means(history: DataFrame) -> DataFrame:
    """Per date: the number of places, and each measure's mean over them. A place stored more
    than once for a date counts with the mean of its distinct values; NULL and NaN are left out."""

    def mean_of_distinct(c: str) -> Column:
        values = F.collect_set(nan_to_null(c))
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / F.nullif(F.size(values), F.lit(0))

    per_place = history.groupBy("obs_date", "place").agg(*[mean_of_distinct(c).alias(c) for c in MEASURES])
    return per_place.groupBy("obs_date").agg(F.count("place").alias("places"), *[F.avg(c).alias(c) for c in MEASURES])


def repeated_dates(history: DataFrame) -> DataFrame:
    """Per place: rows, distinct dates, repeated rows and dates whose rows disagree (NULL
    equal to NULL). Three map-side combined aggregates."""
    cols = [c for c in history.columns if c not in ("place", "obs_date")]
    per_value = history.groupBy("place", "obs_date", F.struct(*cols).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_day = per_value.groupBy("place", "obs_date").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    out = per_day.groupBy("place").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_dates"),
        F.count(F.when(F.col("_versions") > 1, F.lit(1))).alias("conflicting"),
    )
    return out.select(
        "place",
        "rows",
        "distinct_dates",
        (F.col("rows") - F.col("distinct_dates")).alias("repeated"),
        "conflicting",
    )
