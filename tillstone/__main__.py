"""CLI entry point: `python -m tillstone --help`."""

import sys

from tillstone.cli import main

sys.exit(main())
