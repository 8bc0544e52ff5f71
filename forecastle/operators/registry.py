"""Model registry views: current decisions, approved versions and artifact paths.

The registry is append-only: a later decision on a version is another row with a later
``recorded_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastle.operators.selection import APPROVED, PENDING


COLUMNS = ("model_group", "version", "recorded_at", "algorithm", "status", "model_uri", "tags")


def current_status(registry: DataFrame) -> DataFrame:
    """One row per (model_group, version): its row with the latest ``recorded_at``."""
    cols = [c for c in registry.columns if c not in ("model_group", "version")]
    latest = F.max_by(F.struct(*cols), F.col("recorded_at"))
    return registry.groupBy("model_group", "version").agg(latest.alias("_r")).select(
        "model_group", "version", "_r.*"
    )


def approved_versions(registry: DataFrame, algorithm: str | None = None) -> DataFrame:
    """Per model group, the whole row of the highest version whose current status is Approved."""
    current = current_status(registry).where(F.col("status") == APPROVED)
    if algorithm is not None:
        current = current.where(F.col("algorithm") == algorithm)
    best = F.max_by(F.struct("version", "model_uri", "algorithm", "recorded_at", "tags"), F.col("version"))
    return current.groupBy("model_group").agg(best.alias("_b")).select("model_group", "_b.*")


def latest_approved(registry: DataFrame, algorithm: str | None = None) -> DataFrame:
    """Per model group, where its newest approved version lies and which model it holds."""
    return approved_versions(registry, algorithm).select(
        "model_group",
        "version",
        "model_uri",
        "algorithm",
        F.col("tags")["champion_model"].alias("champion_model"),
        F.col("recorded_at").alias("approved_at"),
    )


def approve(spark: SparkSession, path: str, group: str, version: int, at: str) -> bool:
    """Append the approval of a version that awaits it; False if it does not."""
    current = current_status(spark.read.parquet(path))
    waiting = current.where(
        (F.col("model_group") == group) & (F.col("version") == version) & (F.col("status") == PENDING)
    ).select(*COLUMNS)
    if waiting.isEmpty():
        return False
    approval = {"status": F.lit(APPROVED), "recorded_at": F.lit(at).cast("timestamp")}
    waiting.withColumns(approval).write.mode("append").parquet(path)
    return True


def artifact_uri(root: str, group: str, version: int) -> str:
    """Where a version's stored fits lie, as ``registry_entries`` records it."""
    return f"{root.rstrip('/')}/{group}/{version}/model"


def states_uri(model_uri: str) -> str:
    """Where the champion's state at the end of its training lies, beside its version's fits."""
    return f"{model_uri.rstrip('/').rsplit('/', 1)[0]}/states"


def path_safe(model: Column) -> Column:
    """Model names as folder names: every '/' becomes ' trial'."""
    return F.replace(model, F.lit("/"), F.lit(" trial"))


def artifact_lineage(registry: DataFrame) -> DataFrame:
    """Bucket and key of each artifact URI, the path-safe champion name and data paths."""
    rest = F.regexp_extract(F.col("model_uri"), r"^[^:/]*://(.*)$", 1)
    slash = F.instr(rest, "/")
    champion = F.col("tags")["champion_model"]
    return registry.select(
        "model_group",
        "version",
        "recorded_at",
        F.when(slash > 0, F.substring_index(rest, "/", 1)).otherwise(rest).alias("bucket"),
        F.when(slash > 0, F.substring(rest, slash + 1, F.length(rest))).alias("object_key"),
        champion.alias("champion_model"),
        path_safe(champion).alias("champion_path_name"),
        F.col("tags")["train_data"].alias("train_data"),
        F.col("tags")["test_data"].alias("test_data"),
    )


def registry_entries(
    decisions: DataFrame,
    recorded_at: str,
    algorithm: str,
    artifact_root: str,
    train_data: str | None = None,
    test_data: str | None = None,
    scaler: str | None = None,
) -> DataFrame:
    """Registry rows for validation decisions (every run, rejected ones too) with the tags
    champion_model, passed_the_number_of_folds, average_metric, std_metric, train_data and
    test_data, plus ``scaler`` (where the per-item scaler table lives) when given. The run id
    serves as the version, so a re-run of the same decisions writes the same rows."""
    pairs = [
        ("champion_model", F.col("champion")),
        ("passed_the_number_of_folds", F.col("folds_passed").cast("string")),
        ("average_metric", F.col("mean_score").cast("string")),
        ("std_metric", F.col("std_score").cast("string")),
        ("train_data", F.lit(train_data).cast("string")),
        ("test_data", F.lit(test_data).cast("string")),
    ]
    if scaler is not None:
        pairs.append(("scaler", F.lit(scaler)))
    tags = F.create_map(*[x for k, v in pairs for x in (F.lit(k), v)])
    return decisions.select(
        "model_group",
        F.col("train_run_id").alias("version"),
        F.lit(recorded_at).cast("timestamp").alias("recorded_at"),
        F.lit(algorithm).alias("algorithm"),
        "status",
        F.concat(F.lit(artifact_root.rstrip("/") + "/"), F.col("model_group"), F.lit("/"),
                 F.col("train_run_id").cast("string"), F.lit("/model")).alias("model_uri"),
        tags.alias("tags"),
    )
