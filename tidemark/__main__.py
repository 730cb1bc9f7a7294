"""CLI entry point for ``python -m tidemark`` and ``spark-submit tidemark/__main__.py``."""

from tidemark.cli import main

main()
