"""Command-line entry point for the corpus jobs."""

from metrolag.cli import discover_jobs, main
from metrolag.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
