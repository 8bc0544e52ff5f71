"""Weather flattening, reject reasons, history refresh and the streaming jobs' laws."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from builders import RAW_SCHEMA, bar
from pyspark.sql import functions as F

from forecastle.operators import weather
from forecastle.plans.weather import refresh_history
from forecastle.streaming import extracts as extract_stream
from forecastle.streaming import weather as weather_stream

RESPONSE_SCHEMA = (
    "response_id bigint, place string, request_from string, request_to string, "
    "fetched_at timestamp, http_status int, body string"
)


def _day(date, max_t="30", sun="8.5", astronomy=True):
    day = {"date": date, "maxtempC": max_t, "mintempC": "20", "avgtempC": "25",
           "hourly": [{"precipMM": "0.1", "humidity": "70", "lang_ko": [{"value": "맑음 "}],
                       "weatherIconUrl": [{"value": "http://icon.invalid/1.png"}]}],
           "astronomy": [{"sunrise": "06:00 AM", "sunset": "06:30 PM"}] if astronomy else []}
    if sun is not None:
        day["sunHour"] = sun
    return day


def _body(days):
    # Made-up API responses for the test.
    return json.dumps({"data": {"nearest_area": [{"region": [{"value": "Somewhere"}], "latitude": "1.5",
                                                  "longitude": "2.5"}], "weather": days}})


def _responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


T0 = dt.datetime(2024, 2, 1)


def _sample(spark):
    rows = [
        (1, "p", "2024-01-01", "2024-01-31", T0, 200, _body([_day("2024-01-01"), _day("2024-01-02", sun=None, astronomy=False)])),
        (2, "p", "2024-01-02", "2024-01-31", T0 + dt.timedelta(hours=1), 200, _body([_day("2024-01-02", max_t="31")])),
        (3, "p", "2024-01-03", "2024-01-31", T0, 500, None),
        (4, "p", "2024-01-03", "2024-01-31", T0, 200, ""),
        (5, "p", "2024-01-03", "2024-01-31", T0, 200, _body([_day("2024-01-03")])[:-20]),
        (6, "p", "2024-01-03", "2024-01-31", T0, 200, json.dumps({"data": {"error": [{"msg": "none"}]}})),
        (7, "p", "2024-01-03", "2024-01-31", T0, 429, _body([_day("2024-01-03")])),
        (8, "q", "2024-01-01", "2024-01-31", T0, 200, _body([_day("2024-01-05", max_t="n/a")])),
    ]
    return _responses(spark, rows)


def test_flatten_and_reject_reasons(spark):
    responses = _sample(spark)
    reasons = {r.response_id: r.reason for r in weather.bad_responses(responses).collect()}
    assert reasons == {3: "http_error", 4: "no_body", 5: "malformed", 6: "api_error", 7: "http_error"}
    days = {(r.response_id, r.obs_date.day): r for r in weather.flatten_weather(responses).collect()}
    assert set(days) == {(1, 1), (1, 2), (2, 2), (8, 5)}
    d = days[(1, 2)]
    assert d.sun_hour is None and d.sunrise is None and d.summary == "맑음 " and d.latitude == 1.5
    assert days[(8, 5)].max_temp_c is None and days[(1, 1)].max_temp_c == 30.0


def test_refresh_appends_each_day_once_and_a_rerun_adds_nothing(spark):
    history = spark.createDataFrame(
        [("p", dt.date(2024, 1, 1), "Somewhere", 1.5, 2.5, 30.0, 20.0, 25.0, 8.5, 0.1, 70.0, "맑음", "i", "a", "b")],
        ", ".join(f"{c} {t}" for c, t in zip(weather.HISTORY_COLUMNS, [
            "string", "date", "string", "double", "double", "double", "double", "double", "double",
            "double", "double", "string", "string", "string", "string"])),
    )
    out = tempfile.mkdtemp(prefix="refresh-")
    appended = refresh_history(_sample(spark), history, out)
    current = history.unionByName(appended)
    appended = appended.collect()
    assert [(r.place, r.obs_date.day, r.max_temp_c) for r in appended] == [("p", 2, 30.0)]
    again = refresh_history(_sample(spark), current, tempfile.mkdtemp(prefix="refresh-"))
    assert again.count() == 0


def test_weather_stream_is_restartable_and_replay_safe(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    landing = f"{work}/landing"
    responses = _sample(spark)
    # Land the responses as two files, processed in separate runs of the same checkpoint.
    responses.where("response_id <= 2").write.parquet(f"{landing}/a")
    history = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(weather.HISTORY_COLUMNS, [
        "string", "date", "string", "double", "double", "double", "double", "double", "double",
        "double", "double", "string", "string", "string", "string"])))
    weather_stream.init_history_table(history, f"{work}/table")
    run = dict(source_dir=landing, table_dir=f"{work}/table", checkpoint=f"{work}/ck", file_glob="*.parquet")
    weather_stream.ingest_weather(spark, **run)
    first = weather_stream.history_table(spark, f"{work}/table").count()
    responses.where("response_id > 2").write.parquet(f"{landing}/b")
    weather_stream.ingest_weather(spark, **run)
    final = weather_stream.history_table(spark, f"{work}/table")
    weather_stream.ingest_weather(spark, **run)
    again = weather_stream.history_table(spark, f"{work}/table")
    assert first == 2 and final.count() == 3 and again.count() == 3
    jan2 = final.where(F.col("obs_date") == dt.date(2024, 1, 2)).collect()
    assert len(jan2) == 1 and jan2[0].max_temp_c == 30.0
    rejected = spark.read.parquet(f"{work}/table/rejected").count()
    assert rejected == 5
    # A new checkpoint over a landing folder without the earlier files keeps the days they gave.
    _responses(spark, [(9, "r", "2024-01-01", "2024-01-31", T0, 200, _body([_day("2024-01-09")]))]).write.parquet(f"{work}/next")
    weather_stream.ingest_weather(spark, f"{work}/next", f"{work}/table", f"{work}/ck2")
    assert weather_stream.history_table(spark, f"{work}/table").count() == 4


def _flat(rows):
    return sorted((r.place or "", r.obs_date, r.max_temp_c) for r in rows.collect())


def test_compaction_changes_no_result_also_when_stopped_halfway(spark):
    """Days fetched earlier but landed later win as before; repeated and placeless rows stay."""
    work = tempfile.mkdtemp(prefix="compact-")
    types = ["string", "date", "string"] + ["double"] * 8 + ["string"] * 4
    old = ("p", dt.date(2024, 1, 1), "Somewhere", 1.5, 2.5, 1.0, 20.0, 25.0, 8.5, 0.1, 70.0, "맑음", "i", "a", "b")
    history = spark.createDataFrame([old, old], ", ".join(f"{c} {t}" for c, t in zip(weather.HISTORY_COLUMNS, types, strict=True)))
    tables = {"merged": f"{work}/merged", "plain": f"{work}/plain"}
    for table in tables.values():
        weather_stream.init_history_table(history, table)

    def land(number, rows):
        folder = f"{work}/landing/{number}"
        _responses(spark, [(i, place, "", "", T0 + dt.timedelta(hours=hour), 200, _body([_day(f"2024-01-0{day}", max_t)]))
                           for i, place, hour, day, max_t in rows]).coalesce(1).write.parquet(folder)
        for name, table in tables.items():
            weather_stream.ingest_weather(spark, f"{work}/landing", table, f"{work}/checkpoint-{name}")

    def same():
        merged, plain = (_flat(weather_stream.history_table(spark, t)) for t in tables.values())
        assert merged == plain
        return merged

    land(1, [(1, "p", 5, 1, "30"), (2, "p", 5, 2, "31"), (3, None, 5, 2, "32")])
    land(2, [(4, "p", 6, 3, "33"), (5, "p", 6, 2, "34")])
    before = same()
    assert [row[2] for row in before] == [32.0, 1.0, 1.0, 31.0, 33.0]

    # A compaction that stopped before its switch leaves a table that no version names.
    version = weather_stream._current(spark, tables["merged"])
    weather_stream._stored(spark, tables["merged"], version).write.parquet(f"{tables['merged']}/stored/unfinished")
    assert same() == before

    weather_stream.compact_history(spark, tables["merged"])
    version = weather_stream._current(spark, tables["merged"])
    assert version.number == 1 and list(version.merged.values()) == [0] and same() == before
    # Day 2 was fetched earlier by a response that lands only now, and so was the placeless day.
    land(3, [(6, "p", 1, 2, "35"), (7, None, 1, 2, "36"), (8, "p", 9, 3, "37"), (9, "q", 9, 4, "38")])
    assert [row[2] for row in same()] == [36.0, 1.0, 1.0, 35.0, 33.0, 38.0]
    weather_stream.compact_history(spark, tables["merged"], streams_ended=True)
    version = weather_stream._current(spark, tables["merged"])
    assert weather_stream._batches_since(spark, tables["merged"], version).count() == 0
    assert [row[2] for row in same()] == [36.0, 1.0, 1.0, 35.0, 33.0, 38.0]


def test_extract_stream_stops_and_restarts_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="stage-")
    landed = dt.datetime(2024, 6, 1)
    rows = [bar("A", f"2024-01-{d:02d}", float(d), extract_id=1 + d % 2, landed_at=landed) for d in range(1, 21)]
    rows.append(rows[0])
    rows.append(bar("Z", "2024-01-01", 1.0, extract_id=99, landed_at=landed))
    bars = spark.createDataFrame(rows, RAW_SCHEMA)
    runs = spark.createDataFrame([(1, "f1.csv"), (2, "f2.txt")], "extract_id bigint, object_key string")
    for i, part in enumerate([rows[:8], rows[8:]]):
        spark.createDataFrame(part, RAW_SCHEMA).coalesce(1).write.parquet(f"{work}/landing/part{i}")
    # Same rows, different split: duplicates of the first row must survive in both.
    run = dict(runs=runs, table_path=f"{work}/staged", checkpoint=f"{work}/ck", file_glob="*.parquet")
    extract_stream.stream_stage_extracts(spark, f"{work}/landing", max_files_per_trigger=1, **run)
    extract_stream.stream_stage_extracts(spark, f"{work}/landing", **run)
    staged = spark.read.parquet(f"{work}/staged")
    expected = bars.join(runs, "extract_id")
    assert staged.count() == expected.count()
    assert sorted(map(tuple, staged.select("zdate", "extract_id").collect())) == sorted(
        map(tuple, expected.select("zdate", "extract_id").collect()))
