"""Command-line entry point for the corpus jobs."""

from epochlab.cli import main
from epochlab.llm import queries

JOBS = (
    queries.archived_pages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.stored_tokens,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
