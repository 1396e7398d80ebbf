"""Command-line interface: ``python -m tallyfolio <command>``."""

from collections.abc import Sequence
import logging
import sys

from pyspark.sql import SparkSession

from tallyfolio.cli.arguments import build_parser
from tallyfolio.session import build_session
from tallyfolio.sources.book import Book, ConcurrentCommitError
from tallyfolio.sources.files import Location


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show or write its result. Return exit code 1 on a validation, path or commit conflict error."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.stop_after is not None and not options.instalments:
        parser.error("--stop-after needs --instalments")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyfolio").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if options.output and Location(spark, options.output).exists():
            raise FileExistsError(f"The output folder {options.output} exists already")
        source = options.source or dict(options.table or ())
        book = Book(spark, options.book, source)
        if source and not book.version:
            book.require_declared_columns()
        result = options.action(book, options)
    except (
        ValueError,
        ConcurrentCommitError,
        FileNotFoundError,
        FileExistsError,
    ) as exc:
        print(f"tallyfolio: {exc}", file=sys.stderr)
        return 1
    if options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=False)
    return 0
