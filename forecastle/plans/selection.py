"""Model-selection and registry queries over stored training leaderboards and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecastle.operators import registry, selection
from forecastle.session import new_work_dir
from forecastle.sources import tables

THRESHOLD = -100.0
HOLDOUT_THRESHOLD = -0.13
DECIDED_AT = "2026-12-31 00:00:00"
ARTIFACT_ROOT = "models"


def rank_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Each run's fold leaderboard ordered best to worst."""
    board = selection.distinct_rows(tables.leaderboard_rows(spark, root))
    return selection.rank_leaderboard(board).select(
        "train_run_id", "fold", "model", "score_val", "score_test", "rank"
    )


def top_model_per_fold(spark: SparkSession, root: str) -> DataFrame:
    """The top model of every run and fold."""
    board = selection.distinct_rows(tables.leaderboard_rows(spark, root))
    return selection.top_model_per_fold(board).select(
        "train_run_id", "fold", "model", "score_val", "score_test"
    )


def gate_any_model(spark: SparkSession, root: str, threshold: float = HOLDOUT_THRESHOLD) -> DataFrame:
    """Single-holdout release gate on fold 1."""
    return selection.gate_any_model(tables.leaderboard_rows(spark, root), threshold)


def describe_leader(spark: SparkSession, root: str) -> DataFrame:
    """Fold-1 leader packed into the comma-separated description and read back."""
    return selection.describe_leader(tables.leaderboard_rows(spark, root))


def decide_runs(board: DataFrame, out_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Validate every run, write the decisions, append one registry row per run (rejected
    ones too) and write each run's per-model report. Returns the written decisions."""
    decisions, report = selection.validate_runs(board, threshold)
    decisions.write.mode("overwrite").parquet(f"{out_dir}/decisions")
    written = board.sparkSession.read.parquet(f"{out_dir}/decisions")
    entries = registry.registry_entries(written, DECIDED_AT, "forecastle-baselines", ARTIFACT_ROOT)
    entries.write.mode("append").parquet(f"{out_dir}/model_registry")
    report.write.mode("overwrite").parquet(f"{out_dir}/model_report")
    return written


def validate_and_register(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Champion, all-fold gate and registry record of every training run."""
    out_dir = new_work_dir(spark, "validate_and_register")
    written = decide_runs(tables.leaderboard_rows(spark, root), out_dir, threshold)
    return written.select(
        "train_run_id", "model_group", "n_folds", "champion", "folds_passed", "mean_score", "std_score", "status"
    )


def current_decision_per_group(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """The validation decision of each model group's latest training run."""
    board = tables.leaderboard_rows(spark, root)
    latest = selection.latest_run_per_group(board)
    decisions, _ = selection.validate_runs(board.join(latest, ["model_group", "train_run_id"], "left_semi"), threshold)
    return latest.join(decisions.drop("model_group"), "train_run_id").select(
        "model_group", "train_run_id", "champion", "folds_passed", "n_folds", "status"
    )


def latest_approved_model(spark: SparkSession, root: str) -> DataFrame:
    """Per model group, the newest version whose current status is Approved."""
    return registry.latest_approved(tables.model_registry(spark, root))


def artifact_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Artifact bucket and key, path-safe champion name and data paths of every registry row."""
    return registry.artifact_lineage(tables.model_registry(spark, root))
