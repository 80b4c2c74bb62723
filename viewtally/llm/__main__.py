"""Entry point for ``python -m viewtally.llm`` and ``spark-submit``."""

import sys

from viewtally.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
