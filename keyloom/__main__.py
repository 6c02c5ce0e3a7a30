"""Entry point for ``python -m keyloom`` and for ``spark-submit``."""

import sys

from keyloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
