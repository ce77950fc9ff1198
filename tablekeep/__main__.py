"""Entry point for `python -m tablekeep` and `spark-submit`."""

import sys

from tablekeep.cli import main

if __name__ == "__main__":
    sys.exit(main())
