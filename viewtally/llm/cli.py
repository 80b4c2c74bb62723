"""Run one corpus job on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from viewtally.cli import add_job_commands, run_command
from viewtally.llm import queries

JOBS = (
    queries.personal_data_spans,
    queries.source_mix,
    queries.token_counts,
    queries.balanced_shards,
    queries.document_fingerprints,
    queries.language_predictions,
    queries.toxicity_scores,
    queries.archived_pages,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 0 on success, 1 on job failure, or 2 on a usage error."""
    parser = argparse.ArgumentParser(prog="viewtally.llm", description=__doc__)
    add_job_commands(parser, JOBS)
    return run_command(parser, argv)
