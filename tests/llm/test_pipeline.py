"""Each stage of the corpus pipeline processes the output of the previous stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sirenlake.llm import bpe, queries
from sirenlake.llm.vocabularies import read_ranks, tokenizer_file
from sirenlake.sources.workspace import materialize
from tests.llm.support import (
    make_arrow_documents,
    make_documents_df,
    make_edge_case_records,
    generate_text,
    make_record,
    utf8,
    with_extra_columns,
)


def test_each_stage_removes_its_injected_defects(spark):
    passage = generate_text(500, 60)
    long_text = generate_text(501, 3000)
    clean = {i: generate_text(i) for i in range(60)}
    injected = {
        100: generate_text(100).replace(" ", "### "),
        101: "too short",
        102: None,
        103: clean[3],
        104: long_text,
    }
    injected |= {
        105: f"{long_text} more",
        106: f"{generate_text(106)}<{passage}>",
        107: f"[{passage}]{generate_text(107)}",
    }
    injected |= {108: passage}
    records = [
        make_record(i, text, source="ab"[i < 60])
        for i, text in (clean | injected).items()
    ]

    docs = with_extra_columns(
        make_documents_df(spark, records), "kept", "spans", "copies", "ids"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        results.append(docs)
    assert all(
        result.dtypes == make_documents_df(spark, []).dtypes for result in results[:-1]
    )
    filtered, deduplicated, spans_removed, mixed = (
        result.collect() for result in results[:-1]
    )

    assert sorted(row.doc_id for row in filtered) == [
        *clean,
        103,
        104,
        105,
        106,
        107,
        108,
    ]
    assert sorted(row.doc_id for row in deduplicated) == [*clean, 104, 106, 107, 108]
    remaining_texts = {
        104: long_text,
        106: f"{generate_text(106)}<>",
        107: f"[]{generate_text(107)}",
    }
    assert {row.doc_id: row.text for row in spans_removed} == clean | remaining_texts
    assert all(row.n_chars == len(row.text) for row in spans_removed)
    assert set(mixed) < set(spans_removed)
    assert sum(
        len(row.text.split()) for row in mixed if row.source == "b"
    ) == pytest.approx(7960 * 2 / 7, abs=40)
    decoded = bpe.decode_ids(
        results[-1], read_ranks(tokenizer_file(queries.BYTE_RANKS_FILE))
    ).collect()
    assert sorted((row.doc_id, row.decoded) for row in decoded) == sorted(
        (row.doc_id, utf8(row.text)) for row in mixed
    )


@pytest.mark.parametrize(
    "records", [[], make_edge_case_records()], ids=["empty", "odd"]
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, records):
    pq.write_table(make_arrow_documents(records), tmp_path / "documents.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.columns == [
        "doc_id",
        "lang",
        "source",
        "ids",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ]
    assert bool(encoded_df.filter("n_tokens > 0").count()) == bool(records)
