"""Leaderboard ranking, champion selection and release gates.

Groups here are one training run's fold leaderboard (a handful of candidate models), so
per-run windows are small; top-1 picks use ``min_by`` aggregates instead of a sort.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PENDING = "PendingManualApproval"
REJECTED = "Rejected"
APPROVED = "Approved"


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def valid_score(c: str = "score_val") -> Column:
    """A score that is a number (NULL and NaN are not). ``NaN > x`` is true in Spark, so every
    threshold test goes through this."""
    return ~F.coalesce(_missing(c), F.lit(True))


def leaderboard_order() -> list[Column]:
    """Best first: ``score_val`` then ``score_test`` descending with NULL and NaN last, then
    model name ascending."""
    return [
        _missing("score_val").asc(),
        F.col("score_val").desc(),
        _missing("score_test").asc(),
        F.col("score_test").desc(),
        F.col("model").asc(),
    ]


def leaderboard_key() -> Column:
    """The same order as a struct, for ``min_by``."""
    return F.struct(
        _missing("score_val").alias("a"),
        F.when(~_missing("score_val"), -F.col("score_val")).alias("b"),
        _missing("score_test").alias("c"),
        F.when(~_missing("score_test"), -F.col("score_test")).alias("d"),
        F.col("model").alias("e"),
    )


def distinct_rows(board: DataFrame) -> DataFrame:
    """Identical repeated leaderboard rows count once."""
    return board.distinct()


def rank_leaderboard(board: DataFrame, group: tuple[str, ...] = ("train_run_id", "fold")) -> DataFrame:
    """Add ``rank`` 1, 2, ... within each run and fold, best first, without shared ranks."""
    w = Window.partitionBy(*group).orderBy(*leaderboard_order())
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


def top_model_per_fold(board: DataFrame, group: tuple[str, ...] = ("train_run_id", "fold")) -> DataFrame:
    """The rank-1 row of each run and fold."""
    best = F.min_by(F.struct("model", "score_val", "score_test"), leaderboard_key())
    return board.groupBy(*group).agg(best.alias("_best")).select(*group, "_best.*")


def model_report(ranked: DataFrame, threshold: float) -> DataFrame:
    """Per run and model, over its passing rows (``score_val`` a number strictly above the
    threshold): distinct folds passed, mean and population deviation of the passing scores, and the
    first place it was met (lowest fold, then rank)."""
    passing = ranked.where(valid_score("score_val") & (F.col("score_val") > threshold))
    return passing.groupBy("train_run_id", "model").agg(
        F.countDistinct("fold").alias("folds_passed"),
        F.avg("score_val").alias("mean_score"),
        F.stddev_pop("score_val").alias("std_score"),
        F.min(F.struct("fold", "rank")).alias("first_met"),
    )


def select_champion(report: DataFrame) -> DataFrame:
    """Per run: most folds passed, then smallest deviation (rounded to 12 places so summation
    order cannot decide), then the model met first. The mean plays no part."""
    key = F.struct(
        (-F.col("folds_passed")).alias("a"),
        F.round("std_score", 12).alias("b"),
        F.col("first_met").alias("c"),
    )
    best = F.min_by(F.struct("model", "folds_passed", "mean_score", "std_score"), key)
    return report.groupBy("train_run_id").agg(best.alias("_c")).select(
        "train_run_id",
        F.col("_c.model").alias("champion"),
        F.col("_c.folds_passed").alias("folds_passed"),
        F.col("_c.mean_score").alias("mean_score"),
        F.col("_c.std_score").alias("std_score"),
    )


def validate_runs(board: DataFrame, threshold: float = -100.0) -> tuple[DataFrame, DataFrame]:
    """Champion and all-fold gate per training run.

    Returns ``(decisions, report)``: decisions has ``train_run_id, model_group, n_folds,
    champion, folds_passed, mean_score, std_score, status``; status is
    'PendingManualApproval' when the champion passed every fold of the run, else 'Rejected'
    (also with no passing model, where the champion columns are NULL).
    """
    rows = distinct_rows(board)
    ranked = rank_leaderboard(rows)
    report = model_report(ranked, threshold)
    champions = select_champion(report)
    runs = rows.groupBy("train_run_id").agg(
        F.max("model_group").alias("model_group"), F.countDistinct("fold").alias("n_folds")
    )
    decisions = runs.join(champions, "train_run_id", "left").select(
        "train_run_id",
        "model_group",
        "n_folds",
        "champion",
        "folds_passed",
        "mean_score",
        "std_score",
        F.when(F.col("folds_passed") == F.col("n_folds"), F.lit(PENDING))
        .otherwise(F.lit(REJECTED))
        .alias("status"),
    )
    return decisions, report


def latest_run_per_group(board: DataFrame) -> DataFrame:
    """Per model group, the run whose latest ``written_at`` is latest (ties: highest id)."""
    runs = board.groupBy("model_group", "train_run_id").agg(F.max("written_at").alias("_w"))
    return runs.groupBy("model_group").agg(
        F.max_by("train_run_id", F.struct("_w", "train_run_id")).alias("train_run_id")
    )


def gate_any_model(board: DataFrame, threshold: float = -0.13, fold: int = 1) -> DataFrame:
    """Single-holdout gate on ``fold``: passes when any model's ``score_val`` is a number
    strictly above the threshold. Reports the fold's rank-1 model."""
    rows = distinct_rows(board).where(F.col("fold") == fold)
    passes = valid_score("score_val") & (F.col("score_val") > threshold)
    out = rows.groupBy("train_run_id").agg(
        F.min_by(F.struct("model", "score_val"), leaderboard_key()).alias("_l"),
        F.max(passes).alias("passed"),
    )
    return out.select(
        "train_run_id",
        F.col("_l.model").alias("leader"),
        F.col("_l.score_val").alias("leader_score_val"),
        "passed",
        F.when(F.col("passed"), F.lit(PENDING)).otherwise(F.lit(REJECTED)).alias("status"),
    )


@F.pandas_udf(StringType())
def shortest_text(values: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back to the same double; NULL and NaN give 'NaN'."""
    return values.map(lambda v: "NaN" if v is None or pd.isna(v) else repr(float(v)))


def describe_leader(board: DataFrame, fold: int = 1) -> DataFrame:
    """Pack each run's rank-1 row of ``fold`` into ``model,<m>,score_test,<t>,score_val,<v>``
    and read the model name back from field 2."""
    leaders = top_model_per_fold(distinct_rows(board).where(F.col("fold") == fold), ("train_run_id",))
    description = F.concat(
        F.lit("model,"),
        F.col("model"),
        F.lit(",score_test,"),
        shortest_text(F.col("score_test")),
        F.lit(",score_val,"),
        shortest_text(F.col("score_val")),
    )
    return leaders.select(
        "train_run_id",
        F.col("model").alias("leader"),
        description.alias("description"),
    ).withColumn("model_read", F.split(F.col("description"), ",").getItem(1))
