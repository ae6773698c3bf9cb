"""Load, publish and analyse emergency calls with Spark."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from sirenlake.functions.text import FIRE
from sirenlake.jobs import JOBS
from sirenlake.plans.batch import run_batch, run_update
from sirenlake.plans.documents import ShortTimeError
from sirenlake.plans.loading import ResumableLoad
from sirenlake.plans.mirror import BucketMirror
from sirenlake.session import start_session
from sirenlake.sources.call_files import FILES_PER_BATCH, watch_call_files
from sirenlake.sources.commits import VersionedOutput
from sirenlake.sources.documents import DocumentBucket, MissingDocumentError
from sirenlake.sources.inputs import ChangedInputError
from sirenlake.streaming.alerts import FireUpgrades, WatchWordAlerts
from sirenlake.streaming.live import run_live_feed
from sirenlake.streaming.runtime import run_streams
from sirenlake.streaming.upserts import (
    CallUpserts,
    FileLoader,
    FireDocuments,
    TypeCounter,
)
from sirenlake.streaming.windows import AddressBursts, CallWindows, ExcludedMessages

_STREAMING_JOBS = {
    job.name: job
    for job in (
        CallUpserts,
        TypeCounter,
        FireDocuments,
        CallWindows,
        ExcludedMessages,
        AddressBursts,
        FireUpgrades,
    )
}


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)


def _write_or_show_report(report: DataFrame, options: Namespace) -> None:
    _write_or_show(
        report.orderBy(
            report.section != "counter", "section", report.value.desc(), "name"
        ),
        options,
    )


def _run_batch(options: Namespace) -> None:
    """Rebuild the call table, the count table and the per-date documents from a directory of call files."""
    report = run_batch(
        start_session(),
        options.files,
        options.database,
        options.bucket,
        database_location=options.database_location,
        keyword=options.keyword,
        strict=options.strict,
    )
    _write_or_show_report(report, options)


def _run_update(options: Namespace) -> None:
    """Upsert call files into an existing catalog table, then rewrite the count table and the per-date documents."""
    args = (
        options.calls_table,
        options.counts_table,
        options.format,
        options.files,
        options.bucket,
    )
    _write_or_show_report(
        run_update(
            start_session(), *args, keyword=options.keyword, strict=options.strict
        ),
        options,
    )


def _run_mirror(options: Namespace) -> None:
    """Copy missing files from a directory of buckets to its mirror and verify the copies."""
    print(
        f"objects copied: {BucketMirror(start_session(), options.source, options.mirror).run()}"
    )


def _load(options: Namespace) -> None:
    """Load each call file exactly once, resuming from previous runs."""
    batches = ResumableLoad(start_session(), options.output).run(
        options.files, options.files_per_batch
    )
    print(f"batches loaded: {batches}")


def _show_documents(options: Namespace) -> None:
    """List the documents in a bucket with their sizes, or print a single document."""
    bucket = DocumentBucket(start_session(), options.bucket)
    if options.date is None:
        _write_or_show(bucket.listing().orderBy("call_date"), options)
    else:
        sys.stdout.writelines(bucket.download([options.date]))
        print()


def _list_unused_paths(options: Namespace) -> None:
    """Print the unreferenced paths under a table, export or bucket. Stop its writer first."""
    spark = start_session()
    bucket = DocumentBucket(spark, options.location)
    for path in (
        bucket if bucket.version else VersionedOutput(spark, options.location)
    ).unused_paths():
        print(path)


def _watch_files(options: Namespace) -> None:
    """Upsert call files into a keyed table as they land."""
    spark = start_session()
    run_streams(
        [FileLoader(spark, options.output)],
        watch_call_files(spark, options.inbox),
        options.every,
    )


def _watch_feed(options: Namespace) -> None:
    """Update tables, documents and alerts as feed messages arrive."""
    spark = start_session()
    jobs = [_STREAMING_JOBS[name](spark, options.output) for name in options.jobs]
    if options.watch_words:
        jobs.append(
            WatchWordAlerts(
                spark, options.output, spark.read.parquet(options.watch_words)
            )
        )
    run_live_feed(spark, options.inbox, options.output, jobs, options.every)


def _list_jobs(options: Namespace) -> None:
    """List the registered jobs."""
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {job.purpose}")


def _run(options: Namespace) -> None:
    """Run a registered job on a directory of input tables."""
    job = JOBS[options.job]
    if options.output and not job.writes:
        sys.exit(f"{options.job} stores no tables; use --save to keep its result")
    job_kwargs = {"output": options.output} if job.writes else {}
    _write_or_show(job.run(start_session(), options.data_dir, **job_kwargs), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sirenlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    result_args = ArgumentParser(add_help=False)
    result_args.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    result_args.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder, as Parquet",
    )

    stream_args = ArgumentParser(add_help=False)
    stream_args.add_argument("inbox", help="the folder to watch")
    stream_args.add_argument("output", help="the folder for tables and checkpoints")
    stream_args.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, stop once caught up",
    )

    export_args = ArgumentParser(add_help=False)
    export_args.add_argument(
        "--keyword", default=FIRE, help="the word that selects calls for the documents"
    )
    export_args.add_argument(
        "--strict",
        action="store_true",
        help="fail on a selected call without a date key",
    )

    batch = add_command("batch", _run_batch, result_args, export_args)
    batch.add_argument("files", help="a call file or a folder of them")
    batch.add_argument(
        "database", help="the catalog database for the tables calls and call_types"
    )
    batch.add_argument("bucket", help="where the documents go")
    batch.add_argument(
        "--database-location",
        metavar="FOLDER",
        help="for a new database, instead of the warehouse",
    )

    update = add_command("update", _run_update, result_args, export_args)
    update.add_argument(
        "files", help="a call file or a folder of them, which may be empty"
    )
    update.add_argument("calls_table", help="the catalog table that holds the calls")
    update.add_argument("counts_table", help="the catalog table for the counts")
    update.add_argument("bucket", help="where the documents go")
    update.add_argument(
        "--format", default="parquet", help="the storage format of a new count table"
    )

    mirror = add_command("mirror", _run_mirror)
    mirror.add_argument("source", help="a folder with one folder per bucket")
    mirror.add_argument("mirror", help="where the copies go")

    load = add_command("load", _load)
    load.add_argument("files", help="a folder of call files")
    load.add_argument(
        "output", help="the folder for the call table, the quarantine and the ledger"
    )
    load.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    documents = add_command("documents", _show_documents, result_args)
    documents.add_argument("bucket")
    documents.add_argument(
        "date", nargs="?", help="the key of a document, such as 10/05/2022"
    )

    add_command("unused", _list_unused_paths).add_argument("location")

    add_command("watch-files", _watch_files, stream_args)
    feed = add_command("watch-feed", _watch_feed, stream_args)
    feed.add_argument(
        "--jobs", nargs="*", choices=_STREAMING_JOBS, default=list(_STREAMING_JOBS)
    )
    feed.add_argument(
        "--watch-words",
        metavar="PARQUET",
        help="also raise alerts for this list of topics and words",
    )

    add_command("jobs", _list_jobs)
    run = add_command("run", _run, result_args)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "data_dir", help="the folder that holds the input tables, or catalog:<database>"
    )
    run.add_argument(
        "--output", metavar="FOLDER", help="where the job keeps its tables and files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sirenlake").setLevel(logging.INFO)
    try:
        options.action(options)
    except (
        AnalysisException,
        ChangedInputError,
        MissingDocumentError,
        ShortTimeError,
    ) as error:
        sys.exit(str(error))
