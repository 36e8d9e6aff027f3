"""Entry point for `python -m emberlake` and spark-submit."""

import sys

from emberlake.cli import main

sys.exit(main())
