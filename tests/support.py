"""Shared test helpers for building small tables, running DuckDB queries and comparing results."""

import gzip
import os
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from threading import Event
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from sirenlake import settings
from sirenlake.schema import INPUT_SCHEMAS, LINE_FIELDS

# Low thresholds force small tables through the large-input code paths: split groups, no broadcasts, segmented reads.
LOW_LIMIT_SETTINGS = {
    settings.SMALL_INPUT_BYTES: 0,
    settings.MAX_GROUP_ROWS: 20,
    settings.MAX_BROADCAST_BYTES: 0,
    settings.MAX_SEGMENT_BYTES: 600,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

CSV_HEADER = "address,type,time,lat,lon,location,id"
BASE_TIME = datetime(2022, 10, 5, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_isolated_session(
    spark: SparkSession, conf: dict[str, object]
) -> SparkSession:
    """Create a separate session so that its configuration does not leak into other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by dropping the first map outputs of each new shuffle, forcing their tasks to rerun.

    Yields the ids of the affected shuffles.
    """
    scala_sc = spark.sparkContext._jsc.sc()
    statuses = scala_sc.env().mapOutputTracker().shuffleStatuses()
    baseline_id = scala_sc.newShuffleId()
    affected_ids, stop_event = set(), Event()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.01):
            new_ids = {
                sid
                for sid in map(int, statuses.keySet().mkString(" ").split())
                if sid > baseline_id
            }
            for sid in new_ids - affected_ids:
                if (
                    status := statuses.get(sid)
                ).isDefined() and status.get().numAvailableMapOutputs():
                    status.get().removeOutputsOnExecutor(scala_sc.env().executorId())
                    affected_ids.add(sid)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
        future.result()


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run inside the ``with`` block."""
    sc = spark.sparkContext
    tag = uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    ids = {
        stage
        for job in scala_sc.statusTracker().getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Spark may already have evicted a skipped stage from the status store.
    stages.extend(
        scala_sc.statusStore().lastStageAttempt(stage)
        for stage in sorted(ids)
        if tracker.getStageInfo(stage)
    )


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing values are null."""
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        records, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def make_dataframe(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), INPUT_SCHEMAS[table_name]
    )


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            input_dir / f"{table_name}.parquet",
        )
    return str(input_dir)


def format_call_time(timestamp: datetime) -> str:
    """Format a timestamp as a ``calltime`` string."""
    return f"{timestamp:%m/%d/%Y %I:%M:%S} {'AM' if timestamp.hour < 12 else 'PM'}"


def make_call(incident: str | None, **fields) -> dict:
    """Build a default Fire call record; ``fields`` overrides or adds values."""
    return {
        "id": incident,
        "address": "1 Mill St",
        "calltype": "Brush Fire",
        "calltime": "10/05/2022 01:00:00 PM",
        "latitude": "31.5",
        "longitude": "-46.5",
        "location": "(31.5, -46.5)",
    } | fields


def line(incident: str, **fields) -> str:
    """Build a call record and format it as a CSV line."""
    call = make_call(incident, **fields)
    return ",".join(
        f'"{call[name]}"' if name == "location" else call[name] for name in LINE_FIELDS
    )


def make_message(
    msg_id: int, incident: str | None, offset_minutes: float, **fields
) -> dict:
    """Build a feed message whose arrival and call times are both ``offset_minutes`` after ``BASE_TIME``."""
    timestamp = BASE_TIME + timedelta(minutes=offset_minutes)
    return (
        make_call(
            incident,
            msg_id=msg_id,
            received_at=timestamp,
            calltime=format_call_time(timestamp),
        )
        | fields
    )


def write_call_file(path: Path, lines: list[str]) -> None:
    """Write the CSV header and lines to a file, gzipped if the path ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{text}\n" for text in (CSV_HEADER, *lines)).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def make_call_lines(*files: list[str]) -> list[dict]:
    """Build ``call_lines`` rows from one list of lines per file; file ids and line numbers start at 1."""
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    collected = (
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_expression(spark: SparkSession, expression: Column, texts) -> dict:
    """Evaluate an expression over the ``text`` column and map each input string to its result."""
    table = pa.table({"text": pa.array(list(texts), pa.string())})
    return dict(spark.createDataFrame(table).select("text", expression).collect())


def run_sql(input_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``input_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{input_dir}/{table_name}.parquet'"
            )
        relation = connection.sql(query)
        return list(relation.columns), relation.fetchall()


def _to_multiset(records) -> Counter:
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in record)
        for record in records
    )


def assert_matches_sql(df: DataFrame, input_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query, ignoring row order."""
    columns, expected = run_sql(input_dir, query)
    assert df.columns == columns
    actual = _to_multiset(df.collect())
    expected = _to_multiset(expected)
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}; {len(missing)} missing: {missing[:3]}"
