"""Pipeline from raw documents to training token ids: filter, deduplicate, remove repeated spans, mix and tokenize.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema.
Every stage processes texts without truncation, treats a null id, language or source as a regular value, returns empty
output for empty input, and drops any extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from sirenlake.llm import bpe, mixing, quality_rules, repeats, simhash
from sirenlake.llm.corpus import WORD, read_documents
from sirenlake.llm.queries import BYTE_RANKS_FILE, SOURCE_WEIGHTS, encoding_digests
from sirenlake.llm.vocabularies import read_ranks, tokenizer_file
from sirenlake.sources.workspace import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality_rules.filter_documents(docs.select(*COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates and duplicate rows, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte span that occurs more than once, and drop documents left with no words as a result.

    Null, empty and unaffected texts pass through. Duplicate rows of at least 200 bytes match in full and are dropped.
    """
    is_unchanged = size("spans") == 0
    df = repeats.remove_repeated_spans(docs.select(*COLUMNS)).filter(
        is_unchanged | col("text").rlike(WORD)
    )
    return df.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    ).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight at the same total word count. A document sampled twice yields two identical rows.

    Null or empty text counts as zero words. Duplicate rows are sampled or dropped together.
    """
    return mixing.mix_sources(
        docs.select(*COLUMNS), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its byte-level BPE ``ids``, plus digests of the ids and the decoded text.

    Null or empty text yields no ids. Duplicate rows are preserved.
    """
    ranks = read_ranks(tokenizer_file(BYTE_RANKS_FILE))
    encoded = bpe.encode_and_decode(docs, ranks, keep=["doc_id", "lang", "source"])
    return encoded.select("doc_id", "lang", "source", "ids", *encoding_digests())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("byte_pair_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
