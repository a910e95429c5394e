"""Output table definitions, grouped by layer.

Jobs share a table only when they maintain the same dataset. Streams never share one, because each
has its own batch IDs. All jobs can therefore use the same warehouse.
"""

import re
from functools import partial
from typing import NamedTuple

from pactmill.sources.catalog import TableSpec

_streamed_table = partial(TableSpec, streamed=True)


class UploadTables(NamedTuple):
    """The bronze, silver and gold tables of a batch file ingestion job."""

    files: TableSpec
    lines: TableSpec
    insights: TableSpec

    @classmethod
    def named(cls, prefix: str) -> "UploadTables":
        """Build the table specs, with names starting with ``prefix``."""
        return cls(
            TableSpec(
                f"{prefix}_files",
                "bronze",
                "The files behind the last run from files to gold",
            ),
            TableSpec(
                f"{prefix}_lines",
                "silver",
                "Confident lines of files, with contract fields",
            ),
            TableSpec(
                f"{prefix}_insights",
                "gold",
                "Totals and risk per contract, from its file",
            ),
        )


class FileStreamTables(NamedTuple):
    """The bronze, silver and gold tables of a file stream that feeds a dashboard."""

    files: TableSpec
    lines: TableSpec
    contracts: TableSpec
    lineage: TableSpec
    totals: TableSpec
    figures: TableSpec

    @classmethod
    def named(cls, prefix: str) -> "FileStreamTables":
        """Build the table specs, with names starting with ``prefix``."""
        return cls(
            _streamed_table(
                f"{prefix}_files",
                "bronze",
                "Contract files as they landed, bytes included",
            ),
            _streamed_table(
                f"{prefix}_lines",
                "silver",
                "Confident lines of files, with contract fields",
            ),
            _streamed_table(
                f"{prefix}_contracts", "gold", "One row per streamed file, with risk"
            ),
            _streamed_table(
                f"{prefix}_lineage", "gold", "Lines with page and contract totals"
            ),
            _streamed_table(
                f"{prefix}_totals", "gold", "Sums per type and law, up to each batch"
            ),
            TableSpec(
                f"{prefix}_figures",
                "gold",
                "Dashboard figures, kept current by a stream",
            ),
        )


TEXT_UPLOADS = UploadTables.named("text_upload")
ALL_UPLOADS = UploadTables.named("upload")
LIVE = FileStreamTables.named("live")
TRACED = FileStreamTables.named("traced")
FOLDER = FileStreamTables.named("folder")

BRONZE_FILES = _streamed_table(
    "bronze_files", "bronze", "Contract files as they landed, bytes included"
)

FILE_FORMATS = TableSpec(
    "file_formats", "silver", "What each file is, judged by its bytes"
)
PDF_PAGES = TableSpec(
    "pdf_pages", "silver", "The text of each PDF page, in the order shown"
)
ORDERED_PAGES = TableSpec(
    "ordered_pages", "silver", "The text of each PDF page, in reading order"
)
FILE_ELEMENTS = TableSpec(
    "file_elements", "silver", "Scored lines of readable files, with their pages"
)
EXCERPT_REPLIES = TableSpec(
    "excerpt_replies", "silver", "What a model replied to each file excerpt"
)
MODEL_CLAUSES = TableSpec(
    "model_clauses", "silver", "Clauses and fields as a model found them"
)
SILVER_ELEMENTS = TableSpec(
    "silver_elements", "silver", "Confidently extracted elements, flattened"
)
LIVE_ELEMENTS = _streamed_table(
    "live_elements", "silver", "Silver elements, appended by a stream"
)
FOLDER_ELEMENTS = _streamed_table(
    "folder_elements", "silver", "All elements of a landing folder's files"
)
STRICT_ELEMENTS = TableSpec(
    "strict_elements", "silver", "Elements that keep every strict quality rule"
)

GOLD_INSIGHTS = TableSpec(
    "gold_insights", "gold", "Clause totals, confidence and risk per contract"
)
LIVE_TALLIES = _streamed_table(
    "live_tallies", "gold", "Clauses and scores per contract, type and batch"
)
CONTRACT_SUMMARY = TableSpec(
    "contract_summary", "gold", "One row per extracted document, with risk"
)
CONTRACT_REGISTER = TableSpec(
    "contract_register", "gold", "One row per contract, archived ones too"
)
DASHBOARD_COUNTERS = TableSpec(
    "dashboard_counters", "gold", "Contracts, clauses and mean confidence"
)
DASHBOARD_BY_TYPE = TableSpec(
    "dashboard_by_type", "gold", "Contracts per contract type"
)
DASHBOARD_BY_LAW = TableSpec("dashboard_by_law", "gold", "Contracts per governing law")
DASHBOARD_LINEAGE = TableSpec(
    "dashboard_lineage", "gold", "Clauses with page and contract totals"
)
QUESTION_SOURCES = TableSpec(
    "question_sources", "gold", "The numbered sources of each question"
)
QUESTION_ANSWERS = TableSpec(
    "question_answers", "gold", "The status and cited answer of each question"
)
FILE_SOURCES = TableSpec(
    "file_sources", "gold", "Each question's sources among the uploaded files"
)
FILE_ANSWERS = TableSpec(
    "file_answers", "gold", "Each question's answer from the uploaded files"
)
REQUEST_ANSWERS = TableSpec(
    "request_answers", "gold", "The answer or failure for each search request"
)
ANSWER_LOG = _streamed_table(
    "answer_log", "gold", "Model replies paired with the requests they answered"
)
QUESTION_FLAGS = _streamed_table(
    "question_flags", "gold", "Contracts that match a standing question"
)

# Tables that share the register's schema. Reports can read any of them.
CONTRACT_TABLES = (
    CONTRACT_SUMMARY,
    CONTRACT_REGISTER,
    LIVE.contracts,
    TRACED.contracts,
    FOLDER.contracts,
)

CLAUSE_INDEX = TableSpec("clause_index", "index", "Chunks with lineage and vectors")
CHANGED_CHUNKS = _streamed_table(
    "changed_chunks", "index", "Chunks as a change feed has left them"
)
FOLDER_CHUNKS = _streamed_table(
    "folder_chunks", "index", "Chunks and vectors of a landing folder"
)
TEXT_CHUNKS = TableSpec(
    "text_chunks", "index", "Confident lines of files, searchable by their words"
)
CLAUSE_CHUNKS = TableSpec(
    "clause_chunks", "index", "Whole clauses of files, searchable by their words"
)
INDEX_BY_CELL = TableSpec(
    "index_by_cell", "index", "Usable chunks by cell", partition_by="cell"
)
CELL_CENTRES = TableSpec(
    "cell_centres", "index", "The mean unit vector of each index cell"
)
SEARCH_MEMBERS = TableSpec(
    "search_members", "index", "Chunks by search cell", partition_by="cell"
)
SEARCH_CELLS = TableSpec(
    "search_cells", "index", "Centre and size of each approximate search cell"
)

CLAUSE_TYPE_MODEL = TableSpec(
    "clause_type_model", "model", "Word counts per clause type"
)
CLAUSE_TYPES = TableSpec("clause_types", "gold", "The learned type of each element")
CONTRACT_TYPE_MODEL = TableSpec(
    "contract_type_model", "model", "Word counts per contract type"
)
CONTRACT_TYPES = TableSpec(
    "contract_types", "gold", "The known and the learned type of each contract"
)
CALIBRATION = TableSpec(
    "calibration", "model", "The chance of being right at each reported confidence"
)
WORD_VECTORS = TableSpec(
    "word_vectors", "model", "Word vectors learned from the portfolio's clauses"
)
LEARNED_EMBEDDINGS = TableSpec(
    "learned_embeddings", "index", "Each element's learned embedding"
)

DAILY_QUALITY = TableSpec(
    "daily_quality", "audit", "Dropped and failing rows per day of extraction"
)
REGISTER_MERGE = TableSpec(
    "register_merge", "audit", "What the last merge did with each contract"
)
INDEX_SYNC = TableSpec(
    "index_sync", "audit", "The chunks that the last index sync changed, and how"
)
SEARCH_OUTCOMES = TableSpec(
    "search_outcomes", "audit", "How the last search ended for each question"
)
CLAUSE_TYPE_ACCURACY = TableSpec(
    "clause_type_accuracy", "audit", "Accuracy on held-out labels"
)
CONTRACT_TYPE_ACCURACY = TableSpec(
    "contract_type_accuracy", "audit", "Accuracy on unseen contracts"
)
EMBEDDING_ACCURACY = TableSpec(
    "embedding_accuracy", "audit", "Estimated agreement of neighbours"
)

FOLDER_SKIPPED = TableSpec(
    "folder_skipped", "quarantine", "Files of a landing folder never read"
)
REJECTED_UPLOADS = TableSpec(
    "rejected_uploads", "quarantine", "Uploads that changed nothing, and why"
)


def get_quarantine_table(table: TableSpec) -> TableSpec:
    """Return the quarantine table for input rejected from ``table``."""
    comment = f"Input kept out of {table.name}, and why"
    return TableSpec(f"{table.name}_rejects", "quarantine", comment, table.streamed)


def get_arrivals_table(table: TableSpec) -> TableSpec:
    """Return the audit table of files discovered in a bronze table's landing folder."""
    return _streamed_table(
        f"{table.name}_arrivals", "audit", f"Landed files found for {table.name}"
    )


def get_rule_counts_table(table: TableSpec) -> TableSpec:
    """Return the audit table of data quality rule results for ``table``."""
    comment = f"Rows of {table.name} per rule and outcome"
    return TableSpec(f"{table.name}_rule_counts", "audit", comment, table.streamed)


def get_added_chunks_table(model_id: str) -> TableSpec:
    """Return the table of streamed chunks embedded with ``model_id``. Each model has its own."""
    name = re.sub("[^a-z0-9]+", "_", f"added_chunks_{model_id.lower()}")
    return _streamed_table(
        name, "index", f"Chunks added to the index, embedded by {model_id}"
    )
