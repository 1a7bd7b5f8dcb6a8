"""Entry point for `python -m perigee` and for `spark-submit`."""

import sys

from perigee.cli import main

if __name__ == "__main__":
    sys.exit(main())
