"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from duewatch.sources.storage import create_temp_dir

# Keeps files small enough to be distributed evenly across read tasks.
ROWS_PER_FILE = 2**18


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where all tasks can access the same temporary
    directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="duewatch-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a reliable checkpoint, truncating its lineage."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to Parquet files that are deleted when the application exits.

    Parquet uses far less storage than a checkpoint and supports column pruning.
    """
    spark = df.sparkSession
    path = f"{create_temp_dir(spark, get_scratch_dir(spark))}/rows"
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(df.schema).parquet(path)
