"""Run a corpus operator on a folder of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from windlake.catalogue import discover_queries
from windlake.llm import queries
from windlake.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = discover_queries(queries)
    summaries = (
        f"{name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m windlake.llm",
        description=__doc__,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of those below")
    parser.add_argument("folder", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](get_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
