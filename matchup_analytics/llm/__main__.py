"""Entry point for ``python -m matchup_analytics.llm``. Uses the library's CLI to list and run the corpus jobs."""

import sys

from matchup_analytics.cli import main
from matchup_analytics.llm import jobs
from matchup_analytics.plans.catalog import discover_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
