"""CLI entry point for the corpus jobs: `python -m ledgerline.llm`."""

from ledgerline.cli import discover_jobs, main
from ledgerline.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
