"""Entry point for ``python -m porchlight``."""

import sys

from porchlight.cli import main

if __name__ == "__main__":
    sys.exit(main())
