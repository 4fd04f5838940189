"""Command-line entry point. See `python -m gaugeline --help`."""

import sys

from gaugeline.cli import main

if __name__ == "__main__":
    sys.exit(main())
