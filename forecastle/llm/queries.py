"""The text operators applied to the tables under a root folder.

Tables: ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url, html) and ``benchmark`` (text). Tokenizer files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastle.llm import bpe, exact_dedup, html_text, importance_sampling, line_dedup, packing, quality, secret_scan
from forecastle.llm import simhash, toxicity, url_filter, vector_search
from forecastle.llm.common import stored
from forecastle.sources.tables import read_table

SEQUENCE_TOKENS = 2048
QUERY_EVERY = 50
NEIGHBOURS = 5
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """Splits documents into folds by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in as few training sequences of 2048 tokens as possible."""
    rank_path = tokenizer_file("byte_bpe_50k.tiktoken")
    packed = packing.pack_documents(read_table(spark, root, "documents"), rank_path, SEQUENCE_TOKENS)
    return packed.withColumnRenamed("id", "doc_id")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = id_remainder(5) == 0
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    scores = toxicity.score_toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = id_remainder(4) == 2
    model = quality.train_quality(docs, labels.where(~held_out))
    scores = quality.score_quality(docs, model).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five stored vectors with the highest inner product, for every fiftieth vector."""
    components = F.transform("embedding", lambda x: x.cast("double"))
    rows = read_table(spark, root, "embeddings").select("vec_id", components.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("vector", lambda x: F.floor(x * 256)).alias("vector")
    # Ids may repeat, so every row gets a number of its own.
    vectors = rows.where(F.col("vector").isNotNull() & finite).select("vec_id", scaled, F.monotonically_increasing_id().alias("row"))
    vectors = stored(vectors, "vector-search")
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    found = vector_search.nearest_by_inner_product(vectors, queries, NEIGHBOURS, row_col="row")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, root, "pages")
    # The address travels with the page's key, so that no join is needed to bring it back.
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return html_text.extract_main_text(keyed, "page", "html").select("id.page_id", "id.url", "text", "n_chars")


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the long lines and passages that an earlier one has already."""
    return line_dedup.remove_repeated_units(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that decides it."""
    return url_filter.filter_urls(read_table(spark, root, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with checksums of its ids and of the text decoded again."""
    rank_path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return bpe.round_trip(read_table(spark, root, "documents"), rank_path).withColumnRenamed("id", "doc_id")


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text, of which the latest stays."""
    docs = read_table(spark, root, "documents")
    return exact_dedup.exact_duplicates(docs, keep="largest").withColumnRenamed("id", "doc_id")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and the group of near copies that each belongs to."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), words_per_shingle=3, max_bits=2)
    hexadecimal = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), hexadecimal.alias("fingerprint"), "component_id")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens, with counts and a checksum of those of known form."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(rule.kind) for rule in secret_scan.RULES],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The twentieth of the documents whose word sequences are most like the benchmark's, with chance."""
    docs, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    drawn = importance_sampling.resample(docs, benchmark, percent=5, least_words=20, seed=42)
    return drawn.withColumnRenamed("id", "doc_id")
