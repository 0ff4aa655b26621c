"""Run one text operator with its production settings, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from martwright.llm import queries
from martwright.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.url_verdicts,
        queries.quality_grades,
        queries.boilerplate_lines,
        queries.simhash_groups,
        queries.repeated_passages,
        queries.benchmark_overlap,
        queries.packed_sequences,
        queries.stored_tokens,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    parser.epilog = "jobs:" + "".join(
        f"\n  {name}\n      {job.__doc__}" for name, job in JOBS.items()
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "location",
        help="a folder with a <table>.parquet for each table that the job reads",
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(), options.location).write.parquet(options.output)


if __name__ == "__main__":
    main()
