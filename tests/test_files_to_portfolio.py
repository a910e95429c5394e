"""End-to-end tests from synthetic contract files to the gold, lineage and index tables."""

import math

import pytest

from pactmill.plans.answers import ask
from pactmill.plans.folder import process_folder
from pactmill.queries import layers, portfolio
from pactmill.sources import tables
from pactmill.sources.inputs import read_table
from pactmill.sources.schemas import check_schema
from pactmill.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.embedders import make_counting_embedder
from tests.support.odd_rows import vector
from tests.support.pdfs import make_lines_stream, make_pdf
from tests.support.tables import clauses, write_table

PAGES = [
    ["LEASE AGREEMENT", "Made between Alder (A) and Birch (B)."],
    ["Either side may terminate early."],
]
LEASE_PDF = make_pdf([make_lines_stream(lines) for lines in PAGES], compress=True)


def test_ingested_pdf_appears_in_reports_and_answers(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing #1"

    def write_and_process(files):
        for name, content in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_bytes(content)
        status_df = process_folder(spark, str(landing_dir), warehouse.location)
        return collect_sorted_rows(
            status_df, "relative_path", "status", "indexed_chunks", "indexed_pages"
        )

    invalid_files = {
        "a/.hidden": b"text",
        "a/b/empty": b"",
        "cut.pdf": LEASE_PDF[:99],
        "noise": b"#$%",
    }
    expected = [
        (path, "unreadable" if ".pdf" in path else "no_clauses", 0, 0)
        for path in invalid_files
    ]
    assert write_and_process(invalid_files) == expected
    expected.append(("z/new lease.pdf", "indexed", 3, 2))
    assert (
        write_and_process({"z/new lease.pdf": LEASE_PDF})
        == write_and_process({})
        == expected
    )

    gold_path = f"{warehouse.location}/{tables.FOLDER.contracts.name}"
    assert portfolio.portfolio_kpis(spark, "", gold_path).first()[:2] == (1, 3)
    contract = portfolio.contract_explorer(spark, "", gold_path).first()
    assert (contract.document_name, contract.contract_type) == (
        "new lease.pdf",
        "LEASE",
    )
    lineage = warehouse.read(tables.FOLDER.lineage)
    assert collect_sorted_rows(lineage, "page_id", "party_1") == [
        (1, "Alder"),
        (1, "Alder"),
        (2, "Alder"),
    ]
    answer = ask(warehouse, "Who may terminate early?", num_results=1).first().answer
    assert f'new lease.pdf, page 2, parties Alder and Birch: "{PAGES[1][0]}"' in answer
    check_schema(warehouse.read(tables.FOLDER_ELEMENTS), "contract_elements")


def test_checkpoint_logs_one_path_per_batch_of_files(spark, tmp_path, warehouse):
    (tmp_path / "landing").mkdir()
    for i in range(20):
        (tmp_path / "landing" / f"{i}.txt").write_text("Rent is due.")
    status_df = process_folder(spark, str(tmp_path / "landing"), warehouse.location)
    assert (
        collect_sorted_rows(status_df, "status", "indexed_chunks")
        == [("indexed", 1)] * 20
    )
    (source_log,) = tmp_path.glob("warehouse/checkpoints/*/sources/0/0")
    assert source_log.read_text().count('"path"') == 1


def test_reports_read_summary_and_upsert_output_tables(spark, odd_dir, warehouse):
    jobs = {"summary": layers.contract_summary, "register": layers.register_upsert}
    for name, job in jobs.items():
        contract_count = job(spark, odd_dir, warehouse.location).count()
        kpis = portfolio.portfolio_kpis(
            spark, odd_dir, f"{warehouse.location}/contract_{name}"
        )
        assert kpis.first().total_contracts == contract_count
        assert contract_count != read_table(spark, odd_dir, "contract_register").count()


def test_uploads_fully_replace_contracts_after_failed_write(spark, tmp_path, warehouse):
    existing_rows = clauses("Old rent.", "Old term.", "Stays.")
    existing_rows[2]["path"] = "b"
    index_rows = [
        row | {"chunk_id": n, "embedding": vector(n + 1)}
        for n, row in enumerate(existing_rows)
    ]
    uploads = {
        "a/lease.txt": LEASE_PDF,
        "b": b"#$%",
        "new": b"Fresh words",
        "void": b"",
    }
    write_table(tmp_path, "contract_elements", existing_rows)
    write_table(tmp_path, "clause_index", index_rows)
    write_table(
        tmp_path, "contract_register", [{"path": "archived", "total_elements": 9}]
    )
    write_table(
        tmp_path,
        "contract_files",
        [{"path": p, "content": c} for p, c in uploads.items()],
    )
    embedder, embed_count = make_counting_embedder(spark)
    original_write = Warehouse._write

    def apply_uploads():
        result = layers.apply_contract_uploads(
            spark, str(tmp_path), warehouse.location, embedder=embedder
        )
        return collect_sorted_rows(
            result, *result.columns[:5], "party_1_name", "total_elements"
        )

    def fail_silver_write(self, table, *args):
        if table == tables.SILVER_ELEMENTS:
            raise OSError("the disk went away")
        return original_write(self, table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "_write", fail_silver_write)
        apply_uploads()
    assert (
        apply_uploads()
        == apply_uploads()
        == [
            ("a/lease.txt", "replaced", 3, 3, 2, "Alder", 3),
            ("archived", "kept", 0, 0, 0, None, 9),
            ("b", "rejected", 1, 1, 0, None, None),
            ("new", "added", 1, 1, 0, None, 1),
            ("void", "rejected", 0, 0, 0, None, None),
        ]
    )
    assert embed_count.value == 4
    imported_df = warehouse.read(tables.CLAUSE_INDEX).where("model_id = 'imported'")
    assert collect_sorted_rows(imported_df, "path", "embedding") == [("b", vector(3))]
    assert (
        warehouse.read(tables.SILVER_ELEMENTS)
        .where("content_text LIKE 'Old%'")
        .isEmpty()
    )
