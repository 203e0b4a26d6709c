"""CLI entry point for ``python -m cellreel`` and ``spark-submit``."""

import sys

from cellreel.cli import main

if __name__ == "__main__":
    sys.exit(main())
