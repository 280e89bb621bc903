"""Output folders of a stream, one per step, so that a replayed batch replaces what it wrote.

Step ``2N`` holds what micro-batch ``N`` wrote; step ``2N + 1`` holds the final
retry that followed it, if the stream was drained after that batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in any store that Spark can read."""
    fs, hadoop_path = _path(spark, path)
    return fs.exists(hadoop_path)


def steps_written(spark: SparkSession, folder: str) -> list[int]:
    """The steps that have an output in ``folder``, in order."""
    if not exists(spark, folder):
        return []
    fs, hadoop_path = _path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(int(name.removeprefix("step=")) for name in names if name.startswith("step="))


def write_step(df: DataFrame, folder: str, step: int) -> None:
    """Write one step's rows, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/step={step}")


def read_step(spark: SparkSession, folder: str, step: int) -> DataFrame | None:
    """One step's rows, or None if it wrote none."""
    path = f"{folder}/step={step}"
    if not exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # a folder without any part file
        return None


def read_steps(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows of all steps, with their ``step``; None if there are none."""
    if not exists(spark, folder):
        return None
    try:
        return spark.read.parquet(folder)
    except AnalysisException:  # only folders without part files
        return None


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket, from 0 to ``buckets - 1``, that rows with this ``key`` are stored in."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, folder: str, step: int, key: str, buckets: int) -> None:
    """Write one step's rows in a folder for each bucket of ``key``; a large bucket gets several files."""
    spread = df.withColumn("bucket", bucket_of(key, buckets)).hint("rebalance", "bucket")
    spread.write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/step={step}")


def buckets_in(df: DataFrame, key: str, buckets: int) -> list[int]:
    """The buckets that the keys of ``df`` fall in: at most ``buckets`` numbers."""
    return sorted(row[0] for row in df.select(bucket_of(key, buckets)).distinct().collect())
