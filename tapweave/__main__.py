"""CLI entry point for `python -m tapweave` and `spark-submit`."""

from tapweave.cli import main

if __name__ == "__main__":
    main()
