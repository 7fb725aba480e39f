"""Entry point for `python -m tillkeeper` and spark-submit."""

from tillkeeper.cli import main

if __name__ == "__main__":
    main()
