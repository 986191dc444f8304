"""CLI entry point for ``python -m keyloom`` and ``spark-submit``."""

import sys

from keyloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
