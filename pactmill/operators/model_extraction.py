"""Clause extraction using a language model.

The model receives excerpts of numbered lines and returns line numbers rather than text. Clause
text is then sliced from the source file, so the model can misplace a boundary but cannot
hallucinate or drop text.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.guarded import safe_call
from pactmill.functions.scores import in_unit_range
from pactmill.functions.text import has_content
from pactmill.operators import extraction
from pactmill.parallelism import tasks_for_calls
from pactmill.sources.schemas import FIELDS

# Takes a prompt and returns the model's reply.
TextModel = Callable[[str], str]

EXCERPT_LINES = 120

# The clause types that the model may choose from.
CLAUSE_TYPES = (
    "assignment",
    "confidentiality",
    "dispute_resolution",
    "force_majeure",
    "governing_law",
    "indemnification",
    "insurance",
    "intellectual_property",
    "liability",
    "notices",
    "payment",
    "termination",
    "warranty",
)

INSTRUCTIONS = f"""Below are numbered lines from a contract. Reply with one JSON object only.
Under "clauses", list each clause that begins in these lines as an object with "first_line" (its
line number), "clause_type" ({', '.join(CLAUSE_TYPES)} or other) and "confidence" (0 to 1).
Under {', '.join(map(json.dumps, FIELDS))}, give the value as written,
or null if these lines do not state it.

"""

_CLAIMS_TYPE = "array<struct<first_line: int, clause_type: string, confidence: double>>"
_REPLY_SCHEMA = ", ".join(
    [f"clauses {_CLAIMS_TYPE}", *(f"{name} string" for name in FIELDS)]
)


def run_model_on_excerpts(
    lines: DataFrame,
    model: TextModel,
    parallel_calls: int | None = None,
    excerpt_lines: int = EXCERPT_LINES,
) -> DataFrame:
    """Send all of ``extraction.body_lines`` to the model and return one ``reply`` per excerpt.

    Excerpts are repartitioned so that a very long file does not cause a straggler task.
    """

    def format_line(index: Column) -> Column:
        return F.concat_ws(": ", index.cast("string"), F.col("lines")[index]["text"])

    def build_excerpt(start: Column) -> Column:
        end = F.least(start + excerpt_lines, F.size("lines")) - 1
        text = F.array_join(F.transform(F.sequence(start, end), format_line), "\n")
        return F.struct(
            start.alias("from_line"), end.alias("to_line"), text.alias("text")
        )

    starts = F.sequence(F.lit(0), F.size("lines") - 1, F.lit(excerpt_lines))
    excerpts = lines.select("path", F.inline(F.transform(starts, build_excerpt)))
    return (
        excerpts.repartition(parallel_calls or tasks_for_calls(excerpts))
        .withColumn(
            "outcome", safe_call(model, "string", F.concat(F.lit(INSTRUCTIONS), "text"))
        )
        .selectExpr(
            "path", "from_line", "to_line", "outcome.result AS reply", "outcome.error"
        )
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply into a ``reading`` column, setting ``error`` for invalid replies."""
    # Models often wrap their JSON in a code fence or conversational text.
    parsed_reply = F.from_json(
        F.regexp_extract("reply", r"(?s)\{.*\}", 0), _REPLY_SCHEMA
    )
    parse_error = F.when(
        F.isnull("reading.clauses"), "the reply is not the JSON asked for"
    )
    parsed = replies.withColumn("reading", parsed_reply)
    return parsed.withColumn("error", F.coalesce("error", parse_error))


def assemble_clauses(lines: DataFrame, parsed_replies: DataFrame) -> DataFrame:
    """Split each file at the predicted boundaries into one typed and scored row per clause.

    Boundaries outside their excerpt are ignored. A failed excerpt starts a clause with null type
    and confidence, so its lines are preserved but never mistaken for a prediction.
    """
    in_range = F.expr(
        "filter(reading.clauses, c -> c.first_line BETWEEN from_line AND to_line)"
    )
    placeholder = F.expr(f"CAST(array((from_line, NULL, NULL)) AS {_CLAIMS_TYPE})")
    predictions = (
        F.when(F.isnotnull("error"), placeholder)
        .when(F.col("from_line") == 0, F.concat(placeholder, in_range))
        .otherwise(in_range)
    )

    def first_non_blank(field: str) -> Column:
        excerpt_start = F.when(has_content(f"reading.{field}"), F.col("from_line"))
        return F.min_by(f"reading.{field}", excerpt_start).alias(field)

    def annotate_clause(clause: Column, prediction: Column) -> Column:
        confidence = F.when(
            in_unit_range(prediction["confidence"]), prediction["confidence"]
        )
        with_type = clause.withField("clause_type", prediction["clause_type"])
        return with_type.withField("confidence_score", confidence)

    # A file's predictions fit in one row: they are far smaller than the file, itself a single row.
    per_file = parsed_replies.groupBy("path").agg(
        F.sort_array(F.flatten(F.collect_list(predictions))).alias("claims"),
        *map(first_non_blank, FIELDS),
    )
    deduplicate_sql = (
        "filter(claims, (c, i) -> NOT c.first_line <=> get(claims, i + 1).first_line)"
    )
    boundaries = per_file.withColumn("claims", F.expr(deduplicate_sql))
    boundaries = boundaries.withColumn("starts", F.col("claims.first_line")).join(
        lines, "path"
    )
    clauses = extraction.split_into_clauses(F.col("lines"), F.col("starts"))
    return boundaries.select(
        "path", F.inline(F.zip_with(clauses, "claims", annotate_clause)), *FIELDS
    )
