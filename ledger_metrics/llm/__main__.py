"""Command-line interface for the corpus jobs: `python -m ledger_metrics.llm <job> <data_dir>`."""

import sys
from collections.abc import Sequence

from ledger_metrics import cli
from ledger_metrics.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> int:
    parser, _ = cli.build_job_parser(
        "ledger_metrics.llm", {job.__name__: job for job in JOBS}
    )
    return cli.main(argv, parser)


if __name__ == "__main__":
    sys.exit(main())
