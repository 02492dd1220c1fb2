"""Entry point for ``python -m tillwright`` and ``spark-submit``."""

import sys

from tillwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
