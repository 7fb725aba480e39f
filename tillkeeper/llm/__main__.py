"""CLI entry point for the corpus queries: `python -m tillkeeper.llm --help`."""

from tillkeeper.cli import main
from tillkeeper.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
