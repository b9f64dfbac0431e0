"""Entry point for ``python -m wardledger`` and ``spark-submit``."""

import sys

from wardledger.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
