"""Entry point for ``python -m tallyfolio`` and for spark-submit."""

import sys

from tallyfolio.cli import main

if __name__ == "__main__":
    sys.exit(main())
