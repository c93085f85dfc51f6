"""CLI entry point for the corpus jobs: ``python -m riskloom.llm JOB DATA_DIR [--out-dir DIR] [job options]``."""

from riskloom.cli import main
from riskloom.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
