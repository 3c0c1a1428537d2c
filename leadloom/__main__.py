"""CLI entry point for `python -m leadloom` and `spark-submit leadloom/__main__.py`."""

import sys

from leadloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
