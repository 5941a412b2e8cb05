"""CLI entry point for `python -m cauris` and spark-submit."""

import sys

from cauris.cli import main

if __name__ == "__main__":
    sys.exit(main())
