import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, random_text


def _write_data_folder(folder, documents, benchmark_items):
    rows = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in documents]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    benchmark = {
        "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
        "text": pa.array(benchmark_items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), folder / "benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a\x0b\x0cb",
        " a b",
        "A B",
        "a\xa0b",
        "É😀 x",
    ]
    texts += [random_text(0, 60_000), random_text(1, 30)]
    sources = ["b", None, "", "é", "B"]
    documents = [
        (50 - i, text, None, sources[i % 5]) for i, text in enumerate(texts * 3)
    ]
    benchmark_items = [
        None,
        "",
        "...",
        "B",
        *[random_text(0, 12)] * 8,
        "é😀",
        random_text(1, 9),
    ]
    return _write_data_folder(
        tmp_path_factory.mktemp("odd-corpus"),
        [*documents, (-1, None, "en", "no words")],
        benchmark_items,
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return _write_data_folder(tmp_path_factory.mktemp("empty-corpus"), [], [])
