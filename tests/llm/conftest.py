"""Fixtures for data directories containing edge-case and empty corpus tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS, generate_text

_ID = pa.int64()
_TEXT = pa.string()
_FLAG = pa.int32()
_SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "labels": {"doc_id": _ID, "quality": _FLAG, "toxic": _FLAG},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}


def _write_tables(data_dir, **tables: list[tuple]) -> str:
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    page = (
        3,
        "https://example.org/3",
        f"<article><p>{generate_text(3, 40)}</p></article>",
    )
    labels_with_nulls = [(None, 1, 0), (8, None, 1), (7, 1, None)]
    return _write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        benchmark=EDGE_CASE_ITEMS,
        labels=[(5, 1, 0), (5, 1, 0), (10, 1, 0), (13, 0, 0), *labels_with_nulls],
        pages=[(1, None, None), (None, "https://example.org/", ""), page, page],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty-corpus"))
