import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, read_rows


@pytest.fixture(scope="session")
def corpus(shop_source, tmp_path_factory) -> str:
    """Build a source directory from the sample text tables, adding edge-case and near-duplicate documents."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("labels", "benchmark", "pages"):
        pq.write_table(
            pq.read_table(f"{shop_source}/{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    documents = pq.read_table(f"{shop_source}/documents.parquet")
    longest_texts = sorted(documents["text"].to_pylist(), key=len)[-3:]
    near_duplicates = [text[: -40 * i] for text in longest_texts for i in range(1, 6)]
    extra_rows = [
        {"doc_id": -1 - i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS + near_duplicates)
    ]
    all_documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(extra_rows, documents.schema)]
    )
    pq.write_table(all_documents, output_dir / "documents.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    """Map each document ID in the corpus to its text, replacing nulls with empty strings."""
    return {row["doc_id"]: row["text"] or "" for row in read_rows(corpus, "documents")}


def _write_blank_corpus(corpus: str, output_dir, row_count: int) -> str:
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{corpus}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}] * row_count, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(corpus, tmp_path_factory) -> str:
    return _write_blank_corpus(corpus, tmp_path_factory.mktemp("empty"), 0)


@pytest.fixture(scope="session")
def null_corpus(corpus, tmp_path_factory) -> str:
    """Build a corpus with three all-null rows in each table."""
    return _write_blank_corpus(corpus, tmp_path_factory.mktemp("nulls"), 3)
