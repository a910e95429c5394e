import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, prose

EDGE_CASE_URLS = [
    None,
    "",
    "no scheme.example.org/es/1",
    "://",
    "HTTP://WWW.Example.ORG/es/x?q=/#f",
    "http://example.org",
    "http://example.org?/es/",
    "http://example.org/en/17#/es/",
    "http://badexample.org/es/",
    "http://org/",
    "http://example.org:80/es/",
    "ftp://É.com/de/\n",
    "http://a.com/fr",
    "http://a.com/fr/",
    "x?u=http://a.com/de/://b.org/",
    "http://a.com/DE/",
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write the edge-case documents and URLs as Parquet tables and return their directory."""
    folder = tmp_path_factory.mktemp("odd_corpus")
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    urls = EDGE_CASE_URLS * 2
    columns_by_table = {
        "documents": {"doc_id": doc_ids, "text": texts},
        "pages": {
            "page_id": [None, *range(len(urls) - 1)],
            "url": urls,
            "html": [
                [None, "", f"<p>{prose(url, 30)}"][i % 3] for i, url in enumerate(urls)
            ],
        },
        "benchmark": {
            "item_id": [1, None, 3],
            "text": [None, prose("same id", 40), ""],
        },
    }
    for table_name, columns in columns_by_table.items():
        pq.write_table(pa.table(columns), folder / f"{table_name}.parquet")
    return str(folder)


@pytest.fixture(params=["small_dir", "odd_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
