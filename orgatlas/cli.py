"""The command line: list the jobs, run one, refresh from a live register, or search."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from functools import partial

from orgatlas.catalog import get_all_jobs
from orgatlas.functions.csv_text import Dialect
from orgatlas.jobs.steps import join_directory
from orgatlas.operators.sampling import DEFAULT_SEED
from orgatlas.pipelines.refresh import (
    REPORT_EXPORT,
    CorruptDownloadError,
    refresh_from_files,
    read_stored_directory,
)
from orgatlas.plans.directory import sort_for_export
from orgatlas.plans.search import FILTERS, RejectedSearchError, search
from orgatlas.session import build_session
from orgatlas.sources.exports import write_encoded
from orgatlas.sources.feed import read_files
from orgatlas.sources.register import KEYS_PER_BATCH, RegisterClient, land_answers
from orgatlas.sources.store import Store


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (RejectedSearchError, argparse.ArgumentError) as error:
        print(f"orgatlas: {error}", file=sys.stderr)
        return 2
    except CorruptDownloadError as error:
        print(
            f"orgatlas: {error}. Nothing was replaced; --force goes on.",
            file=sys.stderr,
        )
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orgatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--store", help="where a job that writes keeps its tables and exports"
    )
    run_parser.add_argument(
        "--save", help="a new folder for the result as Parquet, instead of a preview"
    )
    run_parser.set_defaults(command=_run)

    refresh_parser = subparsers.add_parser(
        "refresh", help="rebuild a store from CSV files and a live register"
    )
    refresh_parser.add_argument(
        "--feed", required=True, help="a participant file, or a folder of them"
    )
    refresh_parser.add_argument(
        "--url", required=True, help="the register's URL, with {identifier} in it"
    )
    refresh_parser.add_argument("--store", required=True)
    refresh_parser.add_argument(
        "--answers", help="a store for the answers, from which a stopped run resumes"
    )
    refresh_parser.add_argument(
        "--sample", type=int, help="look up only this many drawn candidates"
    )
    refresh_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    refresh_parser.add_argument(
        "--seed-if-none", action="store_true", help="invent candidates if need be"
    )
    refresh_parser.add_argument("--connections", type=int, default=8)
    refresh_parser.add_argument(
        "--pause", type=float, default=0.0, help="seconds to wait after a request"
    )
    refresh_parser.add_argument(
        "--keys-per-wave",
        type=int,
        default=KEYS_PER_BATCH,
        help="most requests that a stop repeats",
    )
    refresh_parser.add_argument(
        "--encoding", default=Dialect.encoding, help="the feed's character set"
    )
    refresh_parser.add_argument(
        "--separator", default=Dialect.separator, help="the feed's field separator"
    )
    refresh_parser.add_argument(
        "--missing",
        nargs="*",
        default=Dialect.missing,
        help='the spellings of "no value"',
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="fail on a postcode that is no number"
    )
    refresh_parser.add_argument(
        "--force", action="store_true", help="go on even if the download is damaged"
    )
    refresh_parser.set_defaults(command=_run_refresh)

    search_parser = subparsers.add_parser("search", help="search the directory")
    source_group = search_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="a store that a refresh has filled")
    source_group.add_argument("--data", help="a folder of input tables")
    for name in FILTERS:
        search_parser.add_argument(f"--{name}")
    search_parser.add_argument(
        "--encoding", help="how to save: json (the default), csv or html"
    )
    search_parser.add_argument(
        "--save", help="a new folder for the answer, instead of a preview"
    )
    search_parser.set_defaults(command=_search)
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in get_all_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:32}{summary}\n" for name, summary in summaries.items())
    )


def _run(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    if options.store:
        if "output" not in inspect.signature(job).parameters:
            raise argparse.ArgumentError(
                None, f"{options.job} keeps no store; use --save"
            )
        job = partial(job, output=options.store)
    result = job(build_session(options.job), options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()
    if options.store:
        snapshot = Store(result.sparkSession, options.store).snapshot()
        for name in snapshot.entries:
            print(name, *snapshot.folders(name))


def _run_refresh(options: argparse.Namespace) -> None:
    try:
        dialect = Dialect(options.encoding, options.separator, options.missing)
    except (LookupError, ValueError) as error:
        raise argparse.ArgumentError(None, str(error)) from error
    client = RegisterClient(
        options.url,
        connections=options.connections,
        pause_seconds=options.pause,
        keys_per_wave=options.keys_per_wave,
    )
    spark = build_session("refresh")
    files = read_files(spark, options.feed, dialect)
    # Spark skips zero-byte files, so they cannot be quarantined.
    if files.isEmpty() and not options.force:
        raise argparse.ArgumentError(
            None, f"{options.feed} is empty; --force empties the store"
        )
    result = refresh_from_files(
        Store(spark, options.store),
        files,
        partial(land_answers, Store(spark, options.answers), client),
        dialect=dialect,
        force=options.force,
        sample_size=options.sample,
        seed=options.seed,
        seed_if_none=options.seed_if_none,
        missing=options.missing,
        strict=options.strict,
    )
    print(f"{result.n_bad_files} damaged files")
    print(f"{result.n_ok} lookups succeeded, {result.n_failed} failed")
    print(
        f"{result.n_addresses} addresses stored and read back, from {result.n_records} records"
    )
    print(
        f"{result.n_exported} rows exported to {result.tables.export_folder(REPORT_EXPORT)}"
    )


def _search(options: argparse.Namespace) -> None:
    if options.encoding and not options.save:
        raise argparse.ArgumentError(
            None, "--encoding says how to save, so it needs --save"
        )
    spark = build_session("search")
    if options.store:
        directory = read_stored_directory(Store(spark, options.store).snapshot())
    else:
        directory = join_directory(spark, options.data)
    results = search(directory, **{name: getattr(options, name) for name in FILTERS})
    if options.save:
        write_encoded(sort_for_export(results), options.save, options.encoding)
    else:
        results.show()
