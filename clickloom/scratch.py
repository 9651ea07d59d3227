"""Storage for intermediate results that survives executor loss.

Results are written to the shared directory configured by `spark.checkpoint.dir`.
"""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickloom.session import is_local
from clickloom.sources import files


def shared_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", None
        ) or _local_scratch_dir(spark)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _local_scratch_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="clickloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating the lineage so that multiple passes scan the source only once."""
    shared_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def spooled(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Stage `rows` as temporary Parquet files and read them back with `spark` (default: the DataFrame's session).

    The files are deleted on exit. Unlike a checkpoint, they allow column pruning and accurate size estimates.
    """
    spark = spark or rows.sparkSession
    with files.temporary_folder(spark, shared_scratch_dir(spark)) as temp_dir:
        rows.write.option("compression", files.COMPRESSION).parquet(temp_dir)
        yield spark.read.schema(rows.schema).parquet(temp_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
