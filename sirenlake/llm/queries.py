"""Queries that run each operator on the ``documents`` table with production settings, returning one row per document.

Large outputs, such as token IDs or texts, are reported as a size and a digest.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from sirenlake.llm import (
    bpe,
    licenses,
    mixing,
    quality_ranking,
    quality_rules,
    repeats,
    simhash,
    token_counts,
)
from sirenlake.llm.corpus import read_documents, read_labels, text_or_empty
from sirenlake.llm.token_files import TokenFiles
from sirenlake.llm.vocabularies import read_ranks, read_word_pieces, tokenizer_file
from sirenlake.sources.workspace import materialize, resolve_output_folder

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def encoding_digests() -> list[Column]:
    """Return columns for the token count and SHA-256 digests of the comma-separated ``ids`` and ``decoded`` bytes."""
    return [
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | Path | None = None
) -> DataFrame:
    """Encode and decode each text with byte-level BPE, returning the token count and digests of both results."""
    ranks = read_ranks(tokenizer_file(BYTE_RANKS_FILE, tokenizer_dir))
    encoded = bpe.encode_and_decode(
        read_documents(spark, data_dir), ranks, keep=["doc_id"]
    )
    return encoded.select("doc_id", *encoding_digests())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix that uses each source at most three times."""
    planned = mixing.plan_mixes(
        read_documents(spark, data_dir), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    target = col("targets")[0]
    copies = col("copies")[0]
    sampled_words = col("size") * copies
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        target.alias("target"),
        sampled_words.alias("taken"),
        copies.alias("copies"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | Path | None = None
) -> DataFrame:
    """Count the words, greedy word-piece tokens and unknown words in each document."""
    pieces = read_word_pieces(tokenizer_file(WORD_PIECES_FILE, tokenizer_dir))
    return token_counts.count_tokens(
        read_documents(spark, data_dir), pieces, keep=["doc_id", "lang", "source"]
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the first document in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set whose labels are reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a ranker trained without the holdout labels."""
    docs = read_documents(spark, data_dir)
    preferences = quality_ranking.preferences_from_labels(
        read_labels(spark, data_dir).filter(~is_held_out())
    )
    ranker = quality_ranking.fit_ranker(docs, preferences)
    scored_docs = materialize(
        quality_ranking.with_strengths(docs, ranker, keep=["doc_id"])
    )
    score = quality_ranking.quality_score(
        quality_ranking.compute_strength_cutoff(scored_docs, ranker)
    )
    predicted = (score >= quality_ranking.QUALITY_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | Path | None = None,
) -> DataFrame:
    """Write and read back Huffman-coded token files, returning each document's offset, token count and CRC."""
    files = TokenFiles(spark, resolve_output_folder(spark, "token_files", output))
    files.write(
        read_documents(spark, data_dir),
        tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    n_tokens = (length("ids") / 4).cast("bigint")
    return files.read_packed().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's byte spans that repeat anywhere in the corpus, with a digest of the remaining bytes."""
    spans_df = repeats.find_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return spans_df.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        removed_bytes.cast("bigint").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(repeats.bytes_outside_spans(col("spans")), 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document, with the location and confidence of the first notice."""
    docs = read_documents(spark, data_dir)
    scanned = licenses.scan_licenses(
        docs, licenses.LicenseClassifier(licenses.sample_prose(docs)), keep=["doc_id"]
    )
    return scanned.select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("notices").alias("n_notices"),
        *(
            get("notices", 0)[name].alias(name)
            for name in ("family", "start", "stop", "probability", "similarity")
        ),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base checks and its language and source limits."""
    evaluated_docs = quality_rules.evaluate_documents(
        read_documents(spark, data_dir), keep=["doc_id"]
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated_docs.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )
