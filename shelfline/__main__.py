"""Entry point for ``python -m shelfline``, also usable as the script for ``spark-submit``."""

import sys

from shelfline.cli import main

if __name__ == "__main__":
    sys.exit(main())
