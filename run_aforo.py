"""CLI entry point for ``spark-submit run_aforo.py JOB ...``."""

import sys

from aforo.cli import main

if __name__ == "__main__":
    sys.exit(main())
