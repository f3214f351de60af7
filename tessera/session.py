"""Session construction and shared-storage helpers.

Jobs that write tables or cut lineage need a folder every executor can reach.  The
cluster names it in ``spark.checkpoint.dir``; when that is unset (a laptop, a test run)
a folder under the SQL warehouse directory is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stage tables and job outputs, read from the session:
    ``spark.checkpoint.dir`` when set, else a folder under the SQL warehouse directory.

    On a cluster the warehouse must not be a folder of one machine's disk."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.conf.get("spark.master", "local").startswith("local") and (warehouse.startswith("file:") or "://" not in warehouse):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share: the SQL warehouse is on a local disk")
    return warehouse + "/_tessera"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """The folder in which a job that can resume keeps its state: ``<spark.tessera.workDir>/<purpose>``,
    so that the next run finds it, or a fresh folder when the setting is absent."""
    configured = spark.conf.get("spark.tessera.workDir", None)
    return f"{configured.rstrip('/')}/{purpose}" if configured else new_output_dir(spark, purpose)


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-before-used folder for one job's outputs."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and return it read back.

    Used by iterative and multi-stage jobs so that plans do not grow with each round and a
    lost executor only recomputes from the last stored stage.  A written table is computed
    once and stored columnar, unlike an RDD checkpoint, which serialises rows and
    recomputes the plan to write them.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (which must be new) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
