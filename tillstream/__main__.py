"""CLI entry point for ``python -m tillstream`` and ``spark-submit``."""

from tillstream.cli import main

main()
