"""Command-line entry point for the corpus jobs: ``python -m airtally.llm JOB --input FOLDER``."""

from airtally import catalog, cli
from airtally.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=catalog.get_module_jobs(jobs))
