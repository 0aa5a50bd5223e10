"""CLI entry point for `python -m orgatlas` and `spark-submit orgatlas/__main__.py`."""

import sys

from orgatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())
