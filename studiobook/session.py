"""Session helpers and the shared working folder for stored results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def local_session(app_name: str = "studiobook", cores: int = 8,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are written for.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only rely on ANSI mode, AQE and a UTC session time zone.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def cluster_settings(total_cores: int, input_bytes: int | None = None,
                     partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Spark settings the jobs are tuned for on a large cluster.

    Shuffles start with enough partitions for ``input_bytes`` at about
    ``partition_bytes`` each (at least four per core) and AQE coalesces the
    small ones and splits skewed join partitions at run time.  Broadcasts
    stay behind Spark's size check; catalogues and per-month aggregates fit
    under it, customer and booking tables never do.  Set
    ``spark.checkpoint.dir`` to a shared folder as well.
    """
    by_size = (input_bytes // partition_bytes + 1) if input_bytes else 0
    partitions = max(4 * total_cores, by_size)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def work_root(spark: SparkSession) -> str:
    """The shared folder that holds checkpoints and stored results.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for "
            "checkpoints and stored tables")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOT:
        _LOCAL_ROOT[app] = tempfile.mkdtemp(prefix="studiobook-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOT[app] + "/checkpoints")
    return _LOCAL_ROOT[app]


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder below the working root for one job run."""
    return f"{work_root(spark)}/studiobook/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has somewhere shared to write."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/checkpoints")
