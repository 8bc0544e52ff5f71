"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastle.session import new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work area and read it back.

    The result no longer depends on the executors that computed it, and a table that several
    later steps read is computed once.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, as ``id`` and ``text``; a null text counts as empty.

    Other columns are left out here, so their names cannot clash with an operator's own.
    """
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_rows: int
) -> list[tuple[str, int]]:
    """At most ``max_rows`` labelled texts as (text, label), chosen by a hash of the id.

    Rows with a null id or label are left out. The labels are sampled before the texts are
    read, so what reaches the driver is bounded by ``max_rows`` documents.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label is not null")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    rows = text_rows(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("id", "text", "label")
    return [(r.text, r.label) for r in sorted(rows.toLocalIterator(), key=lambda r: (hash_order(r.id), r.text))]


def hash_order(value: object) -> int:
    """A fixed shuffle order for ids, so that fits do not depend on how rows arrive."""
    return xxhash.xxh64_intdigest(str(value))


def per_text(rows: DataFrame, columns: str, compute: Callable[[list[str]], dict[str, pa.Array]]) -> DataFrame:
    """``rows`` (``id``, ``text``) with the text replaced by what ``compute`` makes of it.

    ``compute`` gets the texts of one Arrow batch and returns arrays of the same length, named
    and typed as in ``columns``. Ids pass through untouched, nulls included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *made.values()], names=["id", *made])

    return rows.select("id", "text").mapInArrow(run, f"id {dict(rows.dtypes)['id']}, {columns}")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, rounds: int = 40) -> np.ndarray:
    """Weights (intercept first) of a logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w
