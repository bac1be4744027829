"""Session helpers: a tuned SparkSession and the shared folder jobs write to.

Jobs that cut lineage or write intermediate tables do so under the folder the
cluster names in ``spark.checkpoint.dir``, read from the running session.  A
folder is only chosen here when the setting is absent, which is the case in
local tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "kantor", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    When none is set, a fresh folder is chosen only for a local master (tests,
    a laptop); on a cluster a machine-local folder would not survive executor
    loss, so the setting is required.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="kantor-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for a table this run writes."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/kantor/{name}-{uuid.uuid4().hex[:12]}"


def run_folder(parent: str) -> str:
    """A new, unused path in a folder that keeps what every run wrote; the latest sorts last."""
    return f"{parent}/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table once as Parquet in the shared folder and read it back.

    Readers then load only the columns and row groups that they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**COMPACT).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# How tables are compressed that a job writes for later steps and runs: smaller than by default.
COMPACT = {"compression": "zstd"}
# The most rows, on average, that one task holds to sort or join them.
ROWS_A_TASK = 250_000


def deal(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Rows with equal keys in one task, and more tasks for a larger table, so that the memory of each stays bounded.

    ``rows`` is the size of the table if it is known, else they are counted.  Adaptive execution chooses the
    number of tasks only while two for each core are enough: beyond that it would merge them by their
    compressed size, into tasks that grow with the table.
    """
    spark = df.sparkSession
    tasks = -(-(df.count() if rows is None else rows) // ROWS_A_TASK)
    if tasks <= min(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
