"""Entry point for ``python -m airloom`` and for ``spark-submit``."""

from airloom.cli import main

main()
