"""From raw documents to training tokens: filter by quality, drop near duplicates and benchmark copies, and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the source directory with the labels and the benchmark.
Every stage but the last filters `docs` and leaves its columns unchanged. The first stage drops documents without
text, and the third keeps one copy of duplicate rows. Documents without an ID are processed like any other.
"""

import argparse
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.decontamination.overlap import drop_contaminated
from clickloom.llm.dedup.simhash import drop_near_duplicates
from clickloom.llm.quality.classifier import fit_on_source
from clickloom.llm.quality.rules import drop_low_quality
from clickloom.llm.tables import read_documents, read_table
from clickloom.llm.tokens.byte_bpe import RANK_FILE, ByteBpe, encode_with_digests
from clickloom.llm.tokens.vocabularies import vocabulary_path
from clickloom.scratch import shared_scratch_dir
from clickloom.session import build_session
from clickloom.sources import files


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    return drop_low_quality(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-scoring documents. The model is trained on the source, since `docs` has few negative examples left."""
    return fit_on_source(spark, sf_dir).drop_rejected(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count, and digests of the IDs and the decoded text."""
    return encode_with_digests(docs, ByteBpe(spark, vocabulary_path(RANK_FILE)))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the source documents, with each stage reading the previous stage's Parquet output.

    With `work_dir`, all outputs are retained, and a rerun in the same directory resumes after the last completed stage.
    Otherwise, outputs are written under `spark.checkpoint.dir` and only the final one is retained.
    """
    docs = read_documents(spark, sf_dir)
    if work_dir:
        return _run_pending_stages(STAGES, docs, sf_dir, work_dir)
    with files.temporary_folder(spark, shared_scratch_dir(spark)) as scratch_dir:
        docs = _run_pending_stages(STAGES[:-1], docs, sf_dir, scratch_dir)
        return _run_pending_stages(STAGES[-1:], docs, sf_dir, f"{scratch_dir}-result")


def _run_pending_stages(
    stages: Sequence[tuple[str, Callable]], docs: DataFrame, sf_dir: str, work_dir: str
) -> DataFrame:
    """Run the stages in order, skipping any whose `<stage>.done` marker file points to a completed output."""
    spark = docs.sparkSession
    for name, stage in stages:
        marker_path = f"{work_dir}/{name}.done"
        if not (table_name := files.read_text(spark, marker_path)):
            table_name = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{table_name}")
            files.write_text(spark, marker_path, table_name)
        docs = spark.read.parquet(f"{work_dir}/{table_name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline in the active Spark session or a new one, and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--source",
        required=True,
        help="the folder with the documents, labels and benchmark",
    )
    parser.add_argument(
        "--work",
        required=True,
        help="a folder for this run's tables; name it again to resume",
    )
    args = parser.parse_args(argv)
    tokens = run(
        SparkSession.getActiveSession() or build_session(), args.source, args.work
    )
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
