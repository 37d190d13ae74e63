"""CLI entry point for `python -m ledgerline` and spark-submit."""

import sys

from ledgerline.cli import main

if __name__ == "__main__":
    sys.exit(main())
