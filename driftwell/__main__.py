"""Entry point for `python -m driftwell` and for spark-submit."""

import sys

from driftwell.cli import main

sys.exit(main())
