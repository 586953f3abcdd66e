"""Entry point for ``python -m tablewatch`` and ``spark-submit``."""

from tablewatch.cli import main

main()
