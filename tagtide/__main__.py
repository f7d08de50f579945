"""Entry point for ``python -m tagtide`` and ``spark-submit``."""

import sys

from tagtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
