"""Command-line interface for the corpus reports: ``python -m foldwise.llm <report> ...``."""

from foldwise.cli import main
from foldwise.jobs import discover_jobs
from foldwise.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
