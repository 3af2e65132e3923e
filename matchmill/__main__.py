"""CLI entry point. Run ``python -m matchmill``, or pass this file to ``spark-submit``."""

from matchmill.cli import main

main()
