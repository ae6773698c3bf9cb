"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sirenlake.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import data_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_SYLLABLES = "an ble ed en er es ha in ing ly nd on or ou re sh st th ti tion".split()
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 16]).capitalize() + "."
        for start in range(0, n_words, 16)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's 1234567 o'clock,  isn't it?!\r\n\n  We'll  see\t",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul 中文字符 🙂🙂🙂 e\u0301 J\u030c \u0301x",
    "no\u00a0break\u2028line\u0085next\x1cfile\x00nul\u3000wide",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "same line\nsame line\n\n\nsame line\r\nsame line",
    "a" * 5000,
    "ab " * 3000,
    generate_text(0, 60_000),
]


def make_edge_case_records() -> list[dict]:
    """Build records covering edge-case texts, duplicate rows, an id with two texts, and nulls in every column."""
    records = [make_record(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    records += [make_record(50, generate_text(1))] * 3 + [
        make_record(51, generate_text(2)),
        make_record(51, generate_text(3)),
    ]
    records += [
        make_record(None, generate_text(4)),
        make_record(None, generate_text(5)),
        make_record(-(2**63), generate_text(6)),
        make_record(2**63 - 1, generate_text(7)),
    ]
    return [
        *records,
        make_record(52, generate_text(8), lang=None, source=None, n_chars=None),
        dict.fromkeys(COLUMNS),
    ]


def make_record(doc_id: int | None, text: str | None, **overrides) -> dict:
    """Build a document record with optional field overrides."""
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        "n_chars": len(text or ""),
    } | overrides


def make_arrow_documents(records: list[dict]) -> pa.Table:
    """Convert records to an Arrow table with the documents schema."""
    return pa.Table.from_pylist(records, pa.schema(zip(COLUMNS, _TYPES)))


def make_documents_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a documents DataFrame from records."""
    return spark.createDataFrame(make_arrow_documents(records), DOCUMENTS_SCHEMA)


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return make_documents_df(
        spark, [make_record(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose values equal their names.

    Includes ``names``, some column names that operators use internally, and a name containing a dot.
    """
    extra_columns = [*names, "row", "key", "count", "digest", "_0", "_salt", "a.b"]
    return docs.select("*", *(lit(name).alias(name) for name in extra_columns))


def assert_extra_columns_preserved(rows: list) -> None:
    """Assert that the default columns added by :func:`with_extra_columns` are unchanged."""
    assert rows and all(
        row[name] == name
        for row in rows
        for name in ("row", "key", "count", "digest", "_0", "a.b")
    )


def read_shared_table(name: str = "documents", scale: str = "sf0.01") -> list[dict]:
    """Read a shared Parquet table as a list of records."""
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def utf8(text: str | None) -> bytes:
    """Encode text as UTF-8, treating None as an empty string."""
    return (text or "").encode()
