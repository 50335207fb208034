"""CLI entry point for `python -m gridlake` and `spark-submit`."""

import sys

from gridlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
