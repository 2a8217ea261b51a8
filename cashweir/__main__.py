"""Entry point for ``python -m cashweir`` and ``spark-submit``."""

import sys

from cashweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
