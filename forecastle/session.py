"""Session settings and the shared work folder.

Jobs that persist intermediate tables, stream checkpoints or staged outputs write under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
(HDFS, object store, NFS) so a lost executor's output survives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC day boundaries and adaptive execution, which
# coalesces small shuffle partitions, splits skewed ones and picks broadcast joins at run time
# from measured sizes.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "forecastle",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (the UI stays off)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key == "spark.sql.execution.arrow.pyspark.enabled":
            continue
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; when the session names none, a
    folder under its table warehouse (``spark.sql.warehouse.dir``), the other location a
    cluster configures on shared storage."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set; point one at "
                "shared storage before running jobs that persist tables or stream checkpoints"
            )
        local = warehouse.startswith(("file:", "/")) or "://" not in warehouse
        if local and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"spark.checkpoint.dir is not set and the table warehouse {warehouse} looks like a folder of one "
                "machine; set spark.checkpoint.dir to shared storage before running jobs that persist tables"
            )
        root = f"{warehouse.rstrip('/')}/_forecastle_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/forecastle/{job}/{uuid.uuid4().hex}"
