"""Command-line entry point for the corpus reports: ``python -m cashweir.llm``."""

import sys

from cashweir.cli import main
from cashweir.llm import queries

REPORTS = (
    queries.near_duplicate_groups,
    queries.token_counts,
    queries.license_scan,
    queries.language_predictions,
    queries.embedding_neighbours,
    queries.bpe_round_trip,
    queries.benchmark_contamination,
    queries.formatted_chats,
    queries.personal_data_spans,
    queries.document_likelihoods,
)
COMMANDS = {report.__name__: report for report in REPORTS}

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS))
