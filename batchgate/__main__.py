"""Entry point for ``python -m batchgate``; can also be passed to ``spark-submit``."""

import sys

from batchgate.cli import main

if __name__ == "__main__":
    sys.exit(main())
