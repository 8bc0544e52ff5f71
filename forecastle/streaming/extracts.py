"""Continuous staging of vendor bar rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecastle.sources.extracts import with_object_key

STAGED_COLUMNS = (
    "ric",
    "zdate",
    "open_px",
    "high_px",
    "low_px",
    "close_px",
    "volume",
    "extract_id",
    "landed_at",
    "object_key",
)


def stream_stage_extracts(
    spark: SparkSession,
    source_dir: str,
    runs: DataFrame,
    table_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every bar row of a known extract file to the staging table at ``table_path``,
    processing the files under ``source_dir`` that landed since the last run.

    The Parquet file sink commits each micro-batch through its own log together with the
    checkpoint, so a stop at any point followed by a restart neither loses nor repeats rows,
    and identical input rows stay separate rows.
    """
    options = {"pathGlobFilter": file_glob, "recursiveFileLookup": "true"}
    schema = spark.read.options(**options).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bars = reader.parquet(source_dir)
    staged = with_object_key(bars, runs).select(*STAGED_COLUMNS)
    query = (
        staged.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
