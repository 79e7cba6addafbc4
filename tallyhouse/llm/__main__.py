"""Command-line entry point for the corpus jobs: `python -m tallyhouse.llm JOB corpus/`."""

from tallyhouse.cli import main
from tallyhouse.jobs import discover_jobs
from tallyhouse.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
