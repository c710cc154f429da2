"""Entry point for ``python -m loanlens`` and for ``spark-submit``."""

import sys

from loanlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
