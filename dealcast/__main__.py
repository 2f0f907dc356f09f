"""CLI entry point for ``python -m dealcast`` and ``spark-submit dealcast/__main__.py``."""

import sys

from dealcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
