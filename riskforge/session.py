"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "riskforge") -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the UI off.

    On a cluster the session normally comes from the platform; this helper is
    for local runs and tests.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_DIRS: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster names a shared folder there. Only when the setting is absent
    in a local session is a private folder created for this session's context,
    so later calls in the same session agree; on a cluster that is an error.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        path = _LOCAL_DIRS.get(id(sc))
        if path is None:
            path = tempfile.mkdtemp(prefix="riskforge-ckpt-")
            _LOCAL_DIRS[id(sc)] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage.

    Used before iterative work (boosting rounds, repeated fits) so that a lost
    executor recomputes from the checkpoint, not from the raw tables.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Fits submitted at once: Spark schedules the jobs of concurrent fits side by
# side, which matters when each boosting round is a few short jobs.
PARALLEL_FITS = 4


def in_parallel(tasks, parallelism: int = PARALLEL_FITS) -> list:
    """Run zero-argument callables (each submitting Spark jobs) on a small
    thread pool, keeping their order."""
    tasks = list(tasks)
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))
