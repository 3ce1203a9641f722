"""Entry point for ``python -m ledgerloom``."""

from ledgerloom.cli import main

main()
