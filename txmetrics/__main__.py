"""CLI entry point for `python -m txmetrics` and `spark-submit`."""

from txmetrics.cli import main

if __name__ == "__main__":
    main()
