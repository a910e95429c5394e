"""End-to-end streaming pipelines from raw files to the live dashboard and the search index."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pactmill.operators.chunks import build_chunks
from pactmill.operators.cleaning import clean_elements
from pactmill.operators.embedding import HASHED_WORDS, Embedder, embed_text
from pactmill.operators.expectations import count_expectations
from pactmill.operators.explorer import list_contracts
from pactmill.operators.extraction import as_contract_elements, split_elements
from pactmill.operators.files import Decoder, decode_files, files_without_clauses
from pactmill.operators.insights import summarise_contracts
from pactmill.operators.reports import (
    metrics_from_totals,
    running_totals,
    build_line_lineage,
)
from pactmill.parallelism import ensure_parallelism
from pactmill.sources import tables
from pactmill.sources.decoders import read_any_format
from pactmill.sources.scratch import staged
from pactmill.sources.tables import FileStreamTables
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming.batches import start_foreach_batch


def start_dashboard_refresh(
    files: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    decoder: Decoder | None = None,
    layers: FileStreamTables = tables.LIVE,
) -> StreamingQuery:
    """Load each batch into the bronze, silver, contract and lineage tables, and refresh metrics.

    A file never spans batches, so its contract and lineage rows are final when written. Metrics
    come from running totals, so a batch never reads contracts from earlier batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze_df = warehouse.append(layers.files, batch_df, batch_id)
        with staged(decode_files(ensure_parallelism(bronze_df), decoder)) as documents:
            _add_to_dashboard(documents, warehouse, layers, batch_id)

    return start_foreach_batch(
        files,
        process_batch,
        warehouse.stream_checkpoint(layers.files.name),
        trigger_interval,
    )


def start_folder_pipeline(
    files: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    decoder: Decoder | None = read_any_format,
    embedder: Embedder = HASHED_WORDS,
) -> StreamingQuery:
    """Like ``start_dashboard_refresh``, but also store the elements and index them for search."""
    layers = tables.FOLDER

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze_df = warehouse.append(layers.files, batch_df, batch_id)
        with staged(decode_files(ensure_parallelism(bronze_df), decoder)) as documents:
            _add_to_dashboard(documents, warehouse, layers, batch_id)
            elements = as_contract_elements(split_elements(documents))
            elements = warehouse.append(tables.FOLDER_ELEMENTS, elements, batch_id)
        chunks = embed_text(build_chunks(elements), embedder=embedder)
        warehouse.append(tables.FOLDER_CHUNKS, chunks, batch_id)

    return start_foreach_batch(
        files,
        process_batch,
        warehouse.stream_checkpoint(layers.files.name),
        trigger_interval,
    )


def _add_to_dashboard(
    documents: DataFrame, warehouse: Warehouse, layers: FileStreamTables, batch_id: int
) -> None:
    lines = clean_elements(split_elements(documents), ("element_no", "page_id"))
    lines = warehouse.append(layers.lines, lines, batch_id)
    line_outputs = {
        layers.contracts: summarise_contracts(lines),
        tables.get_rule_counts_table(layers.lines): count_expectations(lines),
        tables.get_quarantine_table(layers.lines): files_without_clauses(
            documents, lines
        ),
    }
    contracts = list_contracts(warehouse.append_all(line_outputs, batch_id)[0])

    previous_totals = (
        warehouse.read_batch(layers.totals, batch_id - 1) if batch_id else None
    )
    contract_outputs = {
        layers.totals: running_totals(contracts, previous_totals),
        layers.lineage: build_line_lineage(lines, contracts),
    }
    totals, _ = warehouse.append_all(contract_outputs, batch_id)
    warehouse.replace(layers.figures, metrics_from_totals(totals))
