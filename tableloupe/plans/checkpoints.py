"""Materializing intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tableloupe.session import settings

# Writers and readers buffer a whole row group, so check its size after every row instead of every 100 (the default).
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        base_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not base_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(base_dir or tempfile.mkdtemp(prefix="tableloupe-"))
    return context.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that all later jobs see the same rows in the same partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed, observation.get


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, for expensive wide tables from which later jobs each read only a few columns."""
    path = make_temp_path(df.sparkSession, "copy")
    renamed = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    renamed.write.parquet(path)
    return df.sparkSession.read.schema(renamed.schema).parquet(path).toDF(*df.columns)


def materialize_uncompressed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as uncompressed Parquet, for already compressed values that can be megabytes in size."""
    return _write_and_read_uncompressed(df, make_temp_path(df.sparkSession, "packed"))


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize_uncompressed` that writes to a temporary directory, deleted on exit."""
    temp_dir = make_temp_path(spark, "temporary")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(hadoop_path)
    try:
        yield lambda df: _write_and_read_uncompressed(
            df, f"{temp_dir}/{uuid.uuid4().hex}"
        )
    finally:
        fs.delete(hadoop_path, True)


def _write_and_read_uncompressed(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_UNCOMPRESSED_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted when their query ends rather than at garbage collection."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
