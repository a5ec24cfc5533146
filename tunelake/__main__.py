"""Command-line entry point for ``python -m tunelake`` and spark-submit."""

import sys

from tunelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
