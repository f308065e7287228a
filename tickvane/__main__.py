"""CLI entry point for ``python -m tickvane`` and spark-submit."""

import sys

from tickvane.cli import main

if __name__ == "__main__":
    sys.exit(main())
