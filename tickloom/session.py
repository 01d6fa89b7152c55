"""SparkSession setup and shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tickloom.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_owned_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    app_name: str = "tickloom", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration; the master is set by ``spark-submit``."""
    default_config = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Streaming jobs build and compile the same few plans for every micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Event rows compress so well that even 1 MB of shuffle data is a lot of work for one task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip files.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=default_config | (overrides or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    if configured_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None):
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tickloom-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _owned_folders[materialized_df] = path
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` was returned directly by :func:`materialize`."""
    return df in _owned_folders


def release(df: DataFrame) -> None:
    """Delete the files backing a result of :func:`materialize`, which must not be read again.

    This is a no-op for any other DataFrame.
    """
    if path := _owned_folders.pop(df, None):
        Folder(df.sparkSession, path).remove()


def materialize_measuring(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute aggregate metrics over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in measures.items()))
    )
    return materialized_df, observation.get


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently in the caller's job group."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
