"""Expected schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Contract-level fields produced by an extractor.
FIELDS = ("governing_law", "party_1_name", "party_2_name", "contract_type")

_FIELDS_TYPE = f"struct<{', '.join(f'{name}: string' for name in FIELDS)}>"

INPUT_SCHEMAS = {
    "contract_files": "path string, modification_time timestamp, length bigint, content binary",
    "contract_elements": f"""
        element_id bigint, path string, page_id int, element_type string, content_text string,
        confidence_score double, extracted_fields {_FIELDS_TYPE}, extracted_at timestamp""",
    "contract_register": f"""
        path string, filename string, contract_type string, extracted_fields {_FIELDS_TYPE},
        total_elements bigint, avg_confidence double""",
    "clause_index": """
        chunk_id bigint, path string, document_name string, page_id int, element_type string,
        confidence_score double, chunk_text string, embedding array<float>""",
    "chunk_changes": """
        change_id bigint, chunk_id bigint, change_type string, committed_at timestamp, path string,
        page_id int, element_type string, confidence_score double, chunk_text string""",
    "clause_labels": """
        label_id bigint, element_id bigint, clause_type string, is_correct boolean,
        holdout boolean""",
    "search_requests": """
        request_id bigint, asked_at timestamp, query_text string, num_results int,
        embedding array<float>, search_error string,
        hits array<struct<chunk_text: string, document_name: string, page_id: int,
                          element_type: string, confidence_score: double, distance: double>>""",
    "model_replies": """
        reply_id bigint, request_id bigint, replied_at timestamp,
        choices array<struct<content: string, finish_reason: string>>, model_error string""",
    "review_questions": """
        question_id bigint, query_text string, num_results int, contract_type string,
        governing_law string, embedding array<float>""",
    "clause_rules": "rule_id bigint, clause_type string, phrase string",
    "explorer_filters": """
        filter_id bigint, contract_type string, governing_law string, risk_score string""",
}


class SchemaMismatch(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def check_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against the table's schema and return it. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(INPUT_SCHEMAS[table_name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")
    return df
