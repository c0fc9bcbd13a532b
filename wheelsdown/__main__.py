"""Entry point for ``python -m wheelsdown`` and for ``spark-submit``."""

import sys

from wheelsdown.cli import main

if __name__ == "__main__":
    sys.exit(main())
