"""Entry point for ``python -m dewline.llm``, with one subcommand per corpus job."""

from dewline.cli import build_job_parser, main
from dewline.llm import jobs
from dewline.plans.catalog import discover_jobs

if __name__ == "__main__":
    parser, _ = build_job_parser(
        "python -m dewline.llm", "Corpus preparation on Spark.", discover_jobs(jobs)
    )
    main(parser=parser)
