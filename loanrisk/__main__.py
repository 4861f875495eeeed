"""CLI entry point for ``python -m loanrisk`` and ``spark-submit``."""

import sys

from loanrisk.cli import main

sys.exit(main())
