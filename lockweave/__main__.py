"""Entry point for ``python -m lockweave`` and ``spark-submit``."""

import sys

from lockweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
