"""CLI entry point for `python -m intentcast` and spark-submit."""

from intentcast.cli import main

if __name__ == "__main__":
    main()
