"""Scratch space on the cluster's shared storage, and helpers for truncating lineage.

Intermediate results are never stored only on an executor, so executor loss affects only running tasks.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orgatlas.sources.files import FileSystem


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    context = spark.sparkContext
    current_folder = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_folder
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="orgatlas-")
    if current_folder is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/orgatlas/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder for intermediate files that is deleted when the application exits."""
    folder = new_scratch_path(spark, prefix)
    FileSystem(spark, folder).make_temporary_folder(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame as Parquet so the optimizer has accurate size statistics."""
    spark = df.sparkSession
    folder = create_temp_folder(spark, "stage")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint_iteration(
    df: DataFrame, iteration: int = 0, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialise one iteration and collect its aggregate `metrics` in the same job.

    A checkpoint inherits its plan's size estimate, which every self-join squares. Every fifth
    iteration is therefore staged as Parquet, which resets the estimate before it slows planning.
    """
    observation = Observation()
    observed = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    materialised = stage(observed) if iteration % 5 == 4 else checkpoint(observed)
    return materialised, observation.get
