"""Command-line entry point for the corpus jobs: ``python -m marquee.llm``."""

from marquee.cli import main
from marquee.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_verdicts,
        jobs.toxicity_scores,
        jobs.language_predictions,
        jobs.license_findings,
        jobs.document_fingerprints,
        jobs.line_dedup,
        jobs.passage_dedup,
        jobs.near_duplicate_groups,
        jobs.source_mix,
        jobs.token_checksums,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
