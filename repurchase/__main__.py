"""Entry point for `python -m repurchase` and for spark-submit."""

import sys

from repurchase.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
