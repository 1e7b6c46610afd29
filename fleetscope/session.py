"""Session helpers: the shared work folder and session defaults."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Folder every executor can reach: ``spark.checkpoint.dir``, or the
    folder set with ``SparkContext.setCheckpointDir``.

    On a cluster the setting is required: tables written between stages and
    lineage checkpoints must survive the loss of any one machine.  A local
    session without the setting gets a private temporary folder, set once as
    its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared "
            "storage that all executors can reach"
        )
    app = sc.applicationId
    if app not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="fleetscope-")
        sc.setCheckpointDir(folder)
        _LOCAL_FALLBACK[app] = folder
    return _LOCAL_FALLBACK[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``Dataset.checkpoint()`` has a folder; return the shared root."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared root for one run of ``job``.

    Each run writes only below its own folder, so reruns never touch the
    output of earlier runs.
    """
    return f"{shared_root(spark)}/fleetscope/{job}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared root and read
    back: later steps neither recompute it nor lose it with an executor."""
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def recommended_conf(shuffle_partitions: int) -> dict[str, str]:
    """Settings the jobs are designed for: adaptive execution on, skew
    splitting on, a shuffle width sized to the cluster, dimensions of up to
    64 MB broadcast, and streaming state kept on disk rather than in memory."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.session.timeZone": "UTC",
    }
