"""Entry point for `python -m ledger_metrics` and for spark-submit."""

import sys

from ledger_metrics.cli import main

if __name__ == "__main__":
    sys.exit(main())
