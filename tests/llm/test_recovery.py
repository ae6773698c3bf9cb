"""Corpus jobs return the same rows when completed tasks are recomputed after shuffle output is lost."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sirenlake.llm import queries
from tests.llm.support import make_arrow_documents, generate_text, make_record
from tests.support import losing_shuffles, rows


@pytest.mark.parametrize("job", [corpus_pipeline.run, queries.token_file_round_trip])
def test_results_are_unchanged_after_shuffle_output_loss(spark, tmp_path, job):
    texts = [
        f"{generate_text(i % 40)}\n{generate_text(99, 60) if i % 8 == 0 else ''}"
        for i in range(50)
    ]
    records = [
        make_record(doc_id, text, source="abc"[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        make_arrow_documents(records + records[:5]), tmp_path / "documents.parquet"
    )
    expected = rows(job(spark, str(tmp_path)))
    with losing_shuffles(spark) as shuffle_losses:
        assert rows(job(spark, str(tmp_path))) == expected
    assert shuffle_losses and expected
