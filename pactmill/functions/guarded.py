"""Per-row decoder and model calls that capture exceptions in an error field."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Raised by Arrow on a type mismatch or invalid Unicode.
_CONVERSION_ERRORS = (TypeError, ValueError)


def safe_call(
    function: Callable[..., Any], result_type: str, *arguments: Column | str
) -> Column:
    """Call ``function`` on each row's arguments and return a struct of ``result`` and ``error``.

    Exceptions are recorded in the row's ``error`` so that one corrupt file or rejected request
    cannot fail the whole job. The UDF is marked non-deterministic so the optimiser never duplicates
    it, but every action on the DataFrame reruns it: persist the output before reusing it.
    """
    output_schema = StructType.fromDDL(f"result {result_type}, error string")
    arrow_type = to_arrow_type(output_schema)

    def try_call(*values: Any) -> dict[str, Any]:
        try:
            result = function(*values)
        except Exception as error:
            return {"error": f"{type(error).__name__}: {error}"}
        return (
            {"error": "nothing was returned"} if result is None else {"result": result}
        )

    def validate_output(output: dict[str, Any]) -> dict[str, Any]:
        try:
            pa.scalar(output, arrow_type)
        except _CONVERSION_ERRORS as error:
            return {"error": f"the outcome cannot be stored: {error!a}"}
        return output

    def process_batch(*columns: pa.Array) -> pa.Array:
        outputs = list(map(try_call, *(column.to_pylist() for column in columns)))
        try:
            return pa.array(outputs, arrow_type)
        except _CONVERSION_ERRORS:
            return pa.array(list(map(validate_output, outputs)), arrow_type)

    return F.arrow_udf(process_batch, output_schema).asNondeterministic()(*arguments)
