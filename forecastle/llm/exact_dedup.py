"""Exact duplicates by content sort.

Texts are range-partitioned by sampled splitters and sorted, so that equal texts become
neighbours; comparing neighbours in full then finds each group of copies.

The splitters use a short head of the text and a digest, never whole texts, because Spark
collects the sampled keys on the driver. A group of copies large enough to fill a task is
combined on the map side first, so it enters the sort as a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastle.llm.common import text_rows

HEAD_CHARS = 32
# A text with more copies than this share of all rows is combined before the sort. The share
# bounds how many such texts there can be, and so the size of the list that is broadcast.
HOT_GROUPS = 20_000
HOT_ROWS_AT_LEAST = 16


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Column | None = None,
) -> DataFrame:
    """One row per input row: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep`` says whether the smallest or the largest id of equal texts stays. ``normalise``
    is an expression over the column ``text`` under which texts are compared (none: as is).

    A null text counts as empty, and all empty texts are one group. Rows with a null id stay
    only if no row of their group has an id. A row that repeats the kept id is kept too. An
    empty table gives an empty result; further columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    pick = F.min if keep == "smallest" else F.max
    rows = text_rows(docs, id_col, text_col)
    if normalise is not None:
        rows = rows.withColumn("text", F.coalesce(normalise, F.lit("")))

    # Many copies of one text become one row per map task before anything is moved.
    digests = rows.select(F.xxhash64("text").alias("digest"))
    hot_above = max(HOT_ROWS_AT_LEAST, digests.count() // HOT_GROUPS)
    hot = F.broadcast(digests.groupBy("digest").count().where(F.col("count") > hot_above).select("digest"))
    keyed = rows.withColumn("digest", F.xxhash64("text"))
    combined = (
        keyed.join(hot, "digest", "left_semi")
        .groupBy("text", "digest")
        .agg(pick("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .select("id", "text", "digest", "copies")
    )
    single = keyed.join(hot, "digest", "left_anti").select("id", "text", "digest", F.lit(1).cast("long").alias("copies"))

    # The grouping needs no further exchange: rows with equal keys share a range. Taking the
    # first hash makes it a sort aggregate, which compares each text with its neighbour.
    groups = (
        single.unionByName(combined)
        .withColumn("head", F.substring("text", 1, HEAD_CHARS))
        .repartitionByRange("head", "digest")
        .sortWithinPartitions("head", "digest", "text")
        .groupBy("head", "digest", "text")
        .agg(
            pick("id").alias("keep_id"),
            F.sum("copies").alias("group_size"),
            F.first(F.sha2("text", 256)).alias("text_sha256"),
        )
        .where("group_size > 1")
        .select("text_sha256", "keep_id", "group_size")
    )
    members = rows.select("id", F.sha2("text", 256).alias("text_sha256"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return members.join(groups, "text_sha256", "left").select(
        "id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
