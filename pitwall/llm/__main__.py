"""CLI entry point for the corpus jobs: ``python -m pitwall.llm <job> --data-dir ...``."""

from pitwall import cli
from pitwall.llm import jobs

if __name__ == "__main__":
    cli.main(available={name: getattr(jobs, name) for name in jobs.__all__})
