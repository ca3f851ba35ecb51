"""CLI entry point for `python -m spokelake` and spark-submit."""

import sys

from spokelake.cli import main

sys.exit(main())
