"""Corpus table readers and the column conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_count, struct

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Words are delimited by ASCII whitespace, matching ``bytes.split()``.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan ``<data_dir>/documents.parquet``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan ``<data_dir>/labels.parquet``, which rates some of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(text_or_empty(), lit(WORD)).cast("bigint")


def null_safe_key(value: Column | str) -> Column:
    """Convert a string column to a non-null key that preserves sort order, with nulls last."""
    return coalesce(concat(lit("0"), value), lit("1"))


def hash_sample(df: DataFrame, digest: Column, limit: int) -> DataFrame:
    """Return up to ``limit`` distinct rows with the smallest 64-bit ``digest``.

    Rows are pre-filtered by a digest threshold, since otherwise every task would emit its own ``limit`` rows.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(digest / 2.0**64 + 0.5 < fraction)
        .distinct()
        .orderBy(digest)
        .limit(limit)
    )


def pack_columns(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add ``temp_cols``."""
    return docs.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack_columns(packed: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_columns` and append ``result_cols``, replacing same-named columns."""
    # Use two projections: in a single one, a restored column would shadow a temporary column of the same name.
    computed = packed.select(
        "row", *(value.alias(name) for name, value in result_cols.items())
    )
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return computed.select(
        *(computed["row"][name].alias(name) for name in names), *result_cols
    )
