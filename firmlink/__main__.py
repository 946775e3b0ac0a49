"""CLI entry point. Run with `python -m firmlink`, or pass this file to `spark-submit`."""

import sys

from firmlink.cli import main

if __name__ == "__main__":
    sys.exit(main())
