"""Entry point for ``python -m viewtally`` and ``spark-submit``."""

import sys

from viewtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
