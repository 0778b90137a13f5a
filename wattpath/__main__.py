"""CLI entry point. Run ``python -m wattpath`` or pass this file to ``spark-submit``."""

from wattpath.cli import main

main()
