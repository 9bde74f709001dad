"""Entry point for ``python -m hydrostar`` and spark-submit."""

from hydrostar.cli import main

main()
