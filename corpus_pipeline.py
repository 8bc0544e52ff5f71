"""From raw documents to packed training sequences.

Each stage gets what the one before it kept, and is written and read again before the next
begins. ``run`` applies all stages to the ``documents`` table under a root folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastle.llm import exact_dedup, line_dedup, packing, quality, simhash
from forecastle.llm.common import stored
from forecastle.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from forecastle.sources.tables import read_table

# Documents below this probability of being good are left out.
LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = quality.train_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    # The whole row travels as the key, so that no join is needed to bring it back.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    scored = quality.score_quality(rows, model, "row", "text")
    return scored.where(F.col("score") >= LEAST_QUALITY).select("id.*")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as a stored table of ``doc``, the whole document, and ``row``, a number of its own.

    Ids can be null, repeat or stand for different texts, so they do not say which row to drop.
    The documents' columns stay inside ``doc``, where no name can clash.
    """
    return stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "pipeline/numbered")


def by_id() -> Column:
    """The order in which equal documents are kept: smallest id first, rows without one last."""
    return F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group with the same text. Null and empty texts are one group."""
    rows = numbered(docs)
    found = exact_dedup.exact_duplicates(rows.select(by_id().alias("key"), "doc.text"), id_col="key")
    dropped = found.where(~F.col("kept")).select("id.row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near copies. Texts without words are one group."""
    rows = numbered(docs)
    found = simhash.near_duplicates(rows.select("row", "doc.text"), id_col="row", words_per_shingle=3, max_bits=2)
    found = found.withColumnRenamed("id", "row")
    kept = found.join(rows.select("row", "doc"), "row").groupBy("component_id").agg(F.min(by_id()).alias("first"))
    dropped = rows.select("row").join(kept.select("first.row"), "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut long lines and passages that an earlier document has already. A null text becomes empty."""
    # A document without an id gets a large one from its text. Equal ids do no harm here, since
    # different texts count as different documents.
    made_up = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    rows = docs.select(F.coalesce("doc_id", made_up).alias("key"), "text", F.struct(*docs.columns).dropFields("text", "n_chars").alias("doc"))
    found = line_dedup.remove_repeated_units(rows, "key", carry=("doc",))
    cut = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[cut[c].alias(c) if c in cut else F.col("carried.doc")[c].alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS)
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("repeated line removal", drop_repeated_lines),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline/{name.replace(' ', '-')}")
    return docs
