"""Draw documents that look like a target text collection.

Importance resampling with hashed word sequences: every run of one to three words falls into one
of a fixed number of buckets. How much more frequent a bucket is in the target than in the
documents is its gain, and a document's weight is the sum of the gains of its features. Adding
Gumbel noise to the log weights and keeping the highest scores draws without replacement.

The ranks come from a parallel sort by regular sampling. Each partition's rows are sorted, and
rows at regular distances in these runs give the splitters. Rows are exchanged by splitter, each
range is sorted on its own, and the number of rows in the ranges before it gives exact ranks.
Ranges beyond the draw are counted but not moved.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastle.llm.common import per_text, stored, text_rows

BUCKETS = 10_000
# Most rows of a range, which one task sorts, and the sampled rows for each splitter.
RANGE_ROWS = 4_000_000
SAMPLES_PER_RANGE = 32

# Digits, lower-case letters and everything outside ASCII belong to words; A to Z are lowered.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 0x20
    for b in range(256)
)


def feature_buckets(text: str) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words.

    A checksum can be continued, so that of a run is made from the one of its first words.
    """
    words = text.encode().translate(WORD_BYTES).split()
    following = [b" " + w for w in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, following, one))
    three = list(map(crc32, following[1:], two))
    return len(words), np.array(one + two + three, dtype=np.int64) % BUCKETS


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                totals += np.bincount(feature_buckets(text or "")[1], minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    counted = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in counted.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source."""
    ratios = (target + 1.0) * (source.sum() + BUCKETS) / ((source + 1.0) * (target.sum() + BUCKETS))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate, fixed by seed and id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn,
    rounded down. They are ranked from 1 by score, ties by smaller id; ``rank`` is null for all
    others. Ids must be numbers or strings.

    A null or empty text has no features and the weight 0. Rows without an id share one noise
    and come after equal scores with an id. Repeated rows are ranked one after the other. An
    empty target gives gains against an even spread; empty documents give an empty result.
    Further columns are ignored.
    """
    rows = text_rows(docs, id_col, text_col)
    gains = bucket_gains(bucket_counts(rows), bucket_counts(target, target_text_col))

    def weigh(texts: list[str]) -> dict[str, pa.Array]:
        found = [feature_buckets(t) for t in texts]
        return {
            "n_words": pa.array([n for n, _ in found], pa.int64()),
            "n_features": pa.array([len(b) for _, b in found], pa.int64()),
            "weight": pa.array([int(gains[b].sum()) for _, b in found], pa.int64()),
        }

    weighed = per_text(rows, "n_words long, n_features long, weight long", weigh)
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
    return draw_highest(scored, F.col("n_words") >= least_words, percent).select("id", "n_features", "weight", "score", "rank")


def draw_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` (``id``, ``score``) with the ``rank`` of the highest ``percent`` of the eligible rows."""
    spark = scored.sparkSession
    best_first = [F.desc("score"), F.col("id").isNull(), F.col("id")]
    runs = scored.withColumn("eligible", F.coalesce(eligible, F.lit(False))).sortWithinPartitions(F.desc("eligible"), *best_first)
    # The number holds the run in its high bits and the place in the run in its low ones. It also
    # tells repeated rows apart, so that no value is too frequent for one range.
    runs = stored(runs.withColumn("row", F.monotonically_increasing_id()), "importance-sampling")

    n_eligible = runs.where("eligible").count()
    n_drawn = percent * n_eligible // 100
    n_ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_eligible // RANGE_ROWS + 1)
    placed = stored(in_ranges(runs, regular_splitters(runs.where("eligible"), n_eligible, n_ranges)), "importance-sampling")

    sizes = {r.range: r["count"] for r in placed.where("eligible").groupBy("range").count().collect()}
    before, drawn = 0, []
    for i in sorted(sizes):
        if before < n_drawn:
            drawn.append((i, before))
        before += sizes[i]

    # Only ranges that the draw reaches are moved and sorted.
    moved = F.col("eligible") & (F.col("range") <= (drawn[-1][0] if drawn else -1))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*best_first, "row")) + F.col("before")
    ranked = placed.where(moved).join(F.broadcast(spark.createDataFrame(drawn, "range int, before long")), "range")
    ranked = ranked.withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    rest = placed.where(~moved).withColumn("rank", F.lit(None).cast("long"))
    return ranked.drop("before").unionByName(rest)


def sort_key(score: int, key: object, row: int) -> tuple:
    """Orders rows in Python as the sorts in Spark do: highest score first, missing ids last."""
    return (-score, key is None, key, row)


def regular_splitters(rows: DataFrame, n_rows: int, n_ranges: int) -> list[tuple]:
    """Bounds that cut ``rows`` into ranges of about equal size, from regular samples of its runs."""
    step = max(1, n_rows // (n_ranges * SAMPLES_PER_RANGE))
    run, place = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    # Runs start at different places, or short ones would all give their first row or none.
    sampled = rows.where(F.pmod(place + F.xxhash64(run) % step, F.lit(step)) == 0).select("score", "id", "row")
    samples = sorted(sort_key(*r) for r in sampled.collect())
    return samples[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def in_ranges(runs: DataFrame, splitters: list[tuple]) -> DataFrame:
    """``runs`` with the number of the ``range`` that each row falls into."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = map(sort_key, *(batch.column(c).to_pylist() for c in ("score", "id", "row")))
            found = pa.array([bisect_right(splitters, k) for k in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "range"])

    types = ", ".join(f"{name} {kind}" for name, kind in runs.dtypes)
    return runs.mapInArrow(place, f"{types}, range int")
