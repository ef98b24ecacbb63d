"""Session settings and the shared work folder.

Jobs that write intermediate tables or cut lineage use the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system).  Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.files import make_folder

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def local_session(app_name: str = "tessera", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session for trying the library on one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, only a local-mode session gets a temporary folder;
    on a cluster that would be machine-local, so it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tessera jobs")
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"
    make_folder(path)
    return path


def run_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """A fresh folder for one run of ``job``: under ``out_dir`` when given,
    else under the checkpoint root.

    Jobs only ever create new folders, so nothing a caller points at is
    overwritten or removed; a restarted job writes a complete new run.
    """
    if out_dir is None:
        return work_dir(spark, job)
    path = f"{out_dir.rstrip('/')}/{job}-{uuid.uuid4().hex}"
    make_folder(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
