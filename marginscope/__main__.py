"""CLI entry point: ``python -m marginscope --help``."""

import sys

from marginscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
