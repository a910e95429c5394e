"""Prebuilt jobs that run on a directory of input tables, with one package per subject.

Each job takes a Spark session and ``data_dir`` and returns a DataFrame. Jobs that publish tables
also take ``target``, the warehouse location; if it is omitted, they write to a new directory
under ``spark.checkpoint.dir``.

The ``.sql`` file next to a job holds an equivalent DuckDB query. The library never runs it;
the tests use it as the reference for the job's output.
"""

SUBJECTS = (
    "layers",
    "documents",
    "quality",
    "clauses",
    "portfolio",
    "index",
    "search",
    "answers",
    "streams",
    "models",
)
