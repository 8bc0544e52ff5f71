"""Incremental ingestion of landed weather responses into the stored history.

Each micro-batch flattens its usable responses, sets the unusable ones aside, and records
the days whose (place, obs_date) the original history does not hold. Batch outputs are written
to folders named by the stream's id and the batch id: a replayed batch overwrites its own output
instead of adding rows, and a stream with a new checkpoint never overwrites an earlier one's. The
history table is the original rows plus, per new place-day, the candidate fetched first (then
lowest response id); that choice does not depend on how responses were split into batches, where
the job stopped or when the table was compacted.

``compact_history`` writes the resolved table anew, so that later reads only resolve the batches
since. A table folder holds ``stored`` (one folder per written table), ``versions`` (one row per
written table, the highest number counts), ``appended`` and ``rejected``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forecastle.operators import weather

DAY = ("place", "obs_date")
CANDIDATE_COLUMNS = (*weather.HISTORY_COLUMNS, "fetched_at", "response_id")
VERSION_SCHEMA = "number long, folder string, merged map<string,long>"


def _current(spark: SparkSession, table_dir: str) -> Row:
    """The newest version: its number, its folder and the last batch of each stream merged into it."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{table_dir}/versions")
    return versions.orderBy(F.desc("number"), "folder").first()


def _stored(spark: SparkSession, table_dir: str, version: Row) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/stored/{version.folder}")


def _switch_to(rows: DataFrame, table_dir: str, number: int, merged: dict[str, int], mode: str = "append") -> None:
    """Write ``rows`` to a folder of their own, then make them the current version by one small file.

    Readers see the version before until that file is there, also if the job stops in between.
    """
    folder = uuid.uuid4().hex
    rows.write.parquet(f"{table_dir}/stored/{folder}")
    version = rows.sparkSession.createDataFrame([(number, folder, merged)], VERSION_SCHEMA)
    version.coalesce(1).write.mode(mode).parquet(f"{table_dir}/versions")


def init_history_table(history: DataFrame, table_dir: str) -> None:
    """Create the history table in a folder that holds none yet, from the original rows (kept
    unchanged, repeats included) and an empty candidate log."""
    rows = history.select(
        *weather.HISTORY_COLUMNS,
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("long").alias("response_id"),
        F.lit(True).alias("original"),
    )
    rows.limit(0).drop("original").write.mode("overwrite").parquet(f"{table_dir}/appended/stream=none/batch_id=-1")
    _switch_to(rows, table_dir, 0, {}, "error")


def _batches_since(spark: SparkSession, table_dir: str, version: Row) -> DataFrame:
    """Candidates of the batches that ``version`` does not hold; only their folders are read."""
    log = spark.read.parquet(f"{table_dir}/appended")
    for stream, batch_id in version.merged.items():
        log = log.where((F.col("stream") != stream) | (F.col("batch_id") > batch_id))
    return log


def _first_fetched(candidates: DataFrame) -> DataFrame:
    """One row per day: the candidate fetched first, then that with the lowest response id."""
    payload = F.struct(*[c for c in CANDIDATE_COLUMNS if c not in DAY])
    first = F.min_by(payload, F.struct("fetched_at", "response_id")).alias("_d")
    return candidates.groupBy(*DAY).agg(first).select(*DAY, "_d.*").select(*CANDIDATE_COLUMNS)


def _resolved(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """``stored`` with the days of ``candidates`` that it lacks or that were fetched earlier.

    Candidates never hold days of the original rows. The stored rows are only compared with one
    row per day of the candidates.
    """
    first, old = _first_fetched(candidates).alias("first"), stored.where(~F.col("original")).alias("old")

    def same_day(one: str, other: str) -> Column:
        return F.col(f"{one}.place").eqNullSafe(F.col(f"{other}.place")) & (F.col(f"{one}.obs_date") == F.col(f"{other}.obs_date"))

    def fetched(side: str) -> Column:
        return F.struct(f"{side}.fetched_at", f"{side}.response_id")

    new = first.join(old, same_day("first", "old") & (fetched("old") <= fetched("first")), "left_anti")
    replaced = ~F.col("stored.original") & same_day("stored", "new")
    kept = stored.alias("stored").join(new.select(*DAY).alias("new"), replaced, "left_anti")
    return kept.unionByName(new.withColumn("original", F.lit(False)))


def history_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current history: original rows plus one row per new place-day."""
    version = _current(spark, table_dir)
    rows = _resolved(_stored(spark, table_dir, version), _batches_since(spark, table_dir, version))
    return rows.select(*weather.HISTORY_COLUMNS)


def compact_history(spark: SparkSession, table_dir: str, streams_ended: bool = False) -> None:
    """Merge the logged batches into a new stored table and switch to it.

    Streams may run meanwhile: the newest batch of each stays in the log, since it may still be
    being written. ``streams_ended`` says that the last run of every stream ended without an error, so
    that these are merged too. Run one compaction at a time. Earlier stored tables and merged batches are
    left for readers that still use them, and may be deleted once there are none.
    """
    version = _current(spark, table_dir)
    since = _batches_since(spark, table_dir, version)
    newest = since.groupBy("stream").agg(F.max("batch_id").alias("batch_id")).collect()
    merged = {r.stream: r.batch_id - (0 if streams_ended else 1) for r in newest}
    finished = F.lit(False)
    for stream, batch_id in merged.items():
        finished = finished | ((F.col("stream") == stream) & (F.col("batch_id") <= batch_id))
    rows = _resolved(_stored(spark, table_dir, version), since.where(finished))
    _switch_to(rows, table_dir, version.number + 1, dict(version.merged) | merged)


def ingest_weather(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process the response files under ``source_dir`` that landed since the last run."""
    options = {"pathGlobFilter": file_glob, "recursiveFileLookup": "true"}
    schema = spark.read.options(**options).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    responses = reader.parquet(source_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Written when a checkpoint is created and kept for as long as it is used.
        stream = session.read.json(f"{checkpoint}/metadata").first()["id"]
        folder = f"stream={stream}/batch_id={batch_id}"
        weather.bad_responses(batch).write.mode("overwrite").parquet(
            f"{table_dir}/rejected/{folder}"
        )
        days = weather.flatten_weather(batch).where(F.col("obs_date").isNotNull())
        original = _stored(session, table_dir, _current(session, table_dir)).where("original").select(*DAY).distinct()
        _first_fetched(days.join(original, list(DAY), "left_anti")).write.mode("overwrite").parquet(
            f"{table_dir}/appended/{folder}"
        )

    query = (
        responses.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
