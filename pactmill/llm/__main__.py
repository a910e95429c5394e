"""Run one of the corpus jobs from the command line or through ``spark-submit``."""

from pactmill.__main__ import discover_jobs, run_job
from pactmill.llm import queries

if __name__ == "__main__":
    run_job(discover_jobs(queries), "pactmill.llm")
