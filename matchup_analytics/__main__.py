"""CLI entry point for ``python -m matchup_analytics`` and spark-submit."""

import sys

from matchup_analytics.cli import main

sys.exit(main())
