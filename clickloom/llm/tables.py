"""Readers for the text tables in a source directory, each stored as `<name>.parquet`.

documents      doc_id, text, and any other columns
labels         doc_id, quality (0 or 1), for a subset of the documents
benchmark      item_id, text
pages          page_id, url, html
conversations  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources import files
from clickloom.sources.inputs import table_path

MAX_REPARTITION_BYTES = 32 << 20


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a source table with all its columns."""
    return spark.read.parquet(table_path(sf_dir, table))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small for the scan to use every core."""
    documents = read_table(spark, sf_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    if (
        len(documents.inputFiles()) < cores
        and files.size(spark, table_path(sf_dir, "documents")) <= MAX_REPARTITION_BYTES
    ):
        return documents.repartition(cores)
    return documents
