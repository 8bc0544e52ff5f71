"""Exact top-k inner products with vector-approximation files.

Every stored vector is approximated by the cells it falls in, a few bits per component. From
the cells alone a scan bounds each inner product from above. The exact vectors are then read
in the order of their bounds, until no unread vector can enter the best k.

Vectors and queries are cut into blocks of a fixed size and each block of queries meets each
block of vectors in a task of its own. A task returns the best k of its block for each query,
and merging these gives the exact answer, since a vector among the best k of all is among the
best k of its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastle.llm.common import stored

CELLS = 16
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 16_384
QUERIES_AT_ONCE = 256
# Whole numbers up to this are exact as doubles.
EXACT_DOUBLE = 2.0**53


class ApproximationFile:
    """The cells of a block of whole-number vectors, with the exact vectors beside them."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors
        low = vectors.min(axis=0).astype(float)
        self.width = np.maximum((vectors.max(axis=0) - low) / CELLS, 1.0)
        self.low = low
        self.cells = np.minimum((vectors - low) / self.width, CELLS - 1).astype(np.uint8)

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and vector, the highest inner product that the cells allow."""
        steps = (queries * self.width).astype(np.float32)
        floor = queries @ self.low + np.maximum(queries * self.width, 0).sum(axis=1)
        bounds = steps @ self.cells.T.astype(np.float32)
        # Single precision may fall short by a few units in the last place of the sum.
        slack = np.abs(steps).sum(axis=1) * CELLS * queries.shape[1] * 2.0**-23 + 1
        return bounds + (floor + slack)[:, None]

    def search(
        self, queries: np.ndarray, query_rows: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, int]]:
        """(query row, vector id, score) of each query's best k without its own row, ties to the smaller id."""
        bounds = self.upper_bounds(queries.astype(float))
        for query, query_row, bound in zip(queries, query_rows, bounds, strict=True):
            bound[rows == query_row] = -np.inf
            best_scores, best_ids = np.empty(0, self.exact.dtype), np.empty(0, ids.dtype)
            read, size = 0, 4 * k
            unread = bound
            while read < len(ids):
                # The next vectors by bound, in growing portions.
                size = min(size, len(ids) - read)
                order = np.argpartition(-unread, size - 1)[:size]
                order = order[np.isfinite(unread[order])]
                if not len(order):
                    break
                scores = np.concatenate([best_scores, self.exact[order] @ query])
                found = np.concatenate([best_ids, ids[order]])
                top = np.lexsort((found, -scores))[:k]
                best_scores, best_ids = scores[top], found[top]
                unread[order] = -np.inf
                read += len(order)
                if len(best_scores) == k and unread.max() < best_scores[-1]:
                    break
                size *= 4
            yield from ((query_row, i, s) for i, s in zip(best_ids.tolist(), best_scores.tolist(), strict=True))


def to_matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def in_blocks(df: DataFrame, per_block: int, id_col: str, vector_col: str, row_col: str | None = None) -> tuple[DataFrame, int]:
    """The usable rows as ``dims``, ``block``, ``id``, ``row`` and ``vector``, and the number of blocks."""
    row = F.col(row_col or id_col).cast("long").alias("row")
    rows = df.select(F.col(id_col).cast("long").alias("id"), row, F.col(vector_col).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    rows = stored(rows, "vector-search")
    n_blocks = max(1, -(-rows.count() // per_block))
    # Dealt by row number, so that rows which repeat an id and vector do not gather in one block.
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)).cast("int")
    return rows.select(F.size("vector").alias("dims"), block.alias("block"), "id", "row", "vector"), n_blocks


def nearest_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    row_col: str | None = None,
) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``id``, ``score``.

    ``vectors`` and ``queries`` hold whole-number vectors (array<long>) whose products fit a
    long. A query is compared with every vector of its own length except its own row, which is
    the one with its value of ``row_col`` (whole numbers, by default the id). Where ids repeat, give a
    column of row numbers, so that each row is searched for by itself and finds the others.
    Ties go to the smaller id; a query with fewer than ``k`` candidates gets them all. Rows
    with a null id or vector, or with a null component, take no part. Rows that repeat an id
    count as different vectors. Further columns are ignored.
    """

    stored_vectors, n_vector_blocks = in_blocks(vectors, VECTORS_PER_BLOCK, id_col, vector_col, row_col)
    stored_queries, n_query_blocks = in_blocks(queries, QUERIES_PER_BLOCK, id_col, vector_col, row_col)
    stored_vectors = stored_vectors.withColumnRenamed("block", "vector_block")
    stored_queries = stored_queries.withColumnRenamed("block", "query_block")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(key: tuple, query_rows: pd.DataFrame, vector_rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(query_rows) and len(vector_rows):
            exact, ids, rows = to_matrix(vector_rows["vector"]), vector_rows["id"].to_numpy(), vector_rows["row"].to_numpy()
            asked, asked_rows = to_matrix(query_rows["vector"]), query_rows["row"].to_numpy()
            largest = float(np.abs(exact).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(1, exact.shape[1])
            if largest < EXACT_DOUBLE:  # products of doubles are much faster and still exact
                exact, asked = exact.astype(float), asked.astype(float)
            file = ApproximationFile(exact)
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                part = slice(at, at + QUERIES_AT_ONCE)
                found.extend(file.search(asked[part], asked_rows[part], rows, ids, k))
        out = pd.DataFrame(found, columns=["row", "id", "score"]).astype("int64")
        asked_ids = query_rows.drop_duplicates("row").set_index("row")["id"]
        return out.assign(query_id=out["row"].map(asked_ids).astype("int64"))[["row", "query_id", "id", "score"]]

    keys = ("dims", "query_block", "vector_block")
    pairs = (
        stored_queries.withColumn("vector_block", every(n_vector_blocks))
        .groupBy(*keys)
        .cogroup(stored_vectors.withColumn("query_block", every(n_query_blocks)).groupBy(*keys))
        .applyInPandas(search, "row long, query_id long, id long, score long")
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return pairs.select("query_id", F.row_number().over(order).alias("rank"), "id", "score").where(F.col("rank") <= k)
