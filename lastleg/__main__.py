"""CLI entry point for `python -m lastleg` and `spark-submit`."""

from lastleg.cli import main

main()
