"""Entry point for ``python -m patronscope`` and ``spark-submit``."""

from patronscope.cli import main

main()
