"""Vendor extract files: staging snapshots of raw bars and a per-file load audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastle.operators.joins import bounded_broadcast

RAW_COLUMNS = ("ric", "zdate", "open_px", "high_px", "low_px", "close_px", "volume", "extract_id")


def run_stamp(run_time: str, offset_hours: int = 9) -> tuple[dt.date, int, str]:
    """Local run date, epoch run id (the local time read as UTC) and ``yyyy/mm/dd`` path of a
    run started at ``run_time`` (UTC)."""
    start = dt.datetime.fromisoformat(run_time).replace(tzinfo=dt.timezone.utc)
    local = start + dt.timedelta(hours=offset_hours)
    return local.date(), int(local.timestamp()), local.strftime("%Y/%m/%d")


def with_object_key(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Bars whose extract id is a known extract file, with that file's object key."""
    files = bounded_broadcast(runs.select("extract_id", "object_key"))
    return bars.join(files, "extract_id", "inner")


def stage_snapshot(
    bars: DataFrame, runs: DataFrame, run_time: str, out_root: str, offset_hours: int = 9
) -> tuple[DataFrame, int]:
    """Integrate all landed bar rows of known extract files into one snapshot written under
    ``out_root/yyyy/mm/dd/<run_id>`` of the local run date. Values pass unchanged (no parsing,
    cleaning or deduplication). The staged row count is written to ``out_root/_reports``.
    Returns the snapshot read back and the rows staged."""
    run_date, run_id, date_path = run_stamp(run_time, offset_hours)
    staged = with_object_key(bars, runs).select(
        *RAW_COLUMNS,
        "object_key",
        F.lit(run_date).alias("run_date"),
        F.lit(run_id).cast("long").alias("run_id"),
    )
    path = f"{out_root.rstrip('/')}/{date_path}/{run_id}"
    staged.write.mode("overwrite").parquet(path)
    spark = bars.sparkSession
    snapshot = spark.read.parquet(path)
    rows = snapshot.count()
    spark.createDataFrame([(date_path, run_id, rows)], "date_path string, run_id long, rows_staged long").write.mode(
        "overwrite"
    ).parquet(f"{out_root.rstrip('/')}/_reports/{run_id}")
    return snapshot, rows


def extract_file_audit(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Per extract file: rows delivered against declared, and whether integration loads it or
    why it skips it ('ignored_extension', 'empty', 'no_symbol')."""
    per_file = bars.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("rows_found"), F.count("ric").alias("_with_symbol")
    )
    joined = runs.join(per_file, "extract_id", "left")
    found = F.coalesce(F.col("rows_found"), F.lit(0)).cast("long")
    outcome = (
        F.when(~F.col("object_key").endswith(".csv"), F.lit("ignored_extension"))
        .when(found == 0, F.lit("empty"))
        .when(F.col("_with_symbol") == 0, F.lit("no_symbol"))
        .otherwise(F.lit("loaded"))
    )
    return joined.select(
        "extract_id",
        "object_key",
        "status",
        found.alias("rows_found"),
        "declared_rows",
        (F.col("declared_rows") - found).alias("shortfall"),
        outcome.alias("outcome"),
    )
