"""Entry point for `python -m spokemart` and `spark-submit spokemart/__main__.py`."""

import sys

from spokemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
