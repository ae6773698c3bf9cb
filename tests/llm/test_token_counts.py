"""The automaton's token counts match greedy WordPiece tokenization."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from sirenlake.llm import queries
from sirenlake.llm.token_counts import LongestMatchCounter, count_tokens
from sirenlake.llm.vocabularies import read_word_pieces, tokenizer_file
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_edge_case_records,
    read_shared_table,
    utf8,
    with_extra_columns,
)
from tests.support import data_dir


def count_tokens_greedy(word: str, vocab: set[str]) -> int:
    start = count = 0
    while start < len(word):
        ends = range(min(len(word), start + 20), start, -1)
        start = next(
            (end for end in ends if "##" * bool(start) + word[start:end] in vocab), None
        )
        if start is None:
            return 0
        count += 1
    return count


@pytest.fixture(scope="module")
def pieces():
    return read_word_pieces(tokenizer_file(queries.WORD_PIECES_FILE))


@settings(max_examples=500, deadline=None, database=None)
@given(
    *[st.sets(st.text("abé", min_size=1, max_size=4), max_size=12)] * 2,
    st.text("abé", min_size=1, max_size=14),
)
def test_counts_match_greedy_reference_for_any_vocabulary(
    initial_pieces, continuation_pieces, word
):
    vocab = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    assert LongestMatchCounter(vocab).count_pieces(
        word.encode()
    ) == count_tokens_greedy(word, vocab)


def test_failure_transition_can_pop_multiple_pieces():
    counter = LongestMatchCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        counter.count_pieces(word) for word in (b"abcdz", b"abcdx", b"abcd", b"abc")
    ] == [4, 1, 0, 3]


def test_reads_plain_text_vocabulary(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n")
    assert read_word_pieces(tmp_path / "vocab.txt") == ["un", "##able"]


def test_counts_tokens_in_edge_case_documents(spark, pieces):
    rows = count_tokens(
        with_extra_columns(
            make_documents_df(spark, make_edge_case_records()), "n_tokens"
        ),
        pieces,
    ).collect()
    assert len(rows) == len(make_edge_case_records())
    assert_extra_columns_preserved(rows)
    vocab = set(pieces)
    for row in rows:
        counts = [
            count_tokens_greedy(word.decode(), vocab) for word in utf8(row.text).split()
        ]
        n_unknown = counts.count(0)
        assert (row.n_words, row.n_tokens, row.n_unknown) == (
            len(counts),
            sum(counts) + n_unknown,
            n_unknown,
        )


def test_empty_input_returns_no_rows(spark, pieces):
    assert count_tokens(make_documents_df(spark, []), pieces).collect() == []


def test_report_matches_tokenizers_library(spark, pieces):
    vocab = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    model = WordPiece(vocab, max_input_chars_per_word=10**6)
    report = collect_by_id(queries.word_piece_counts(spark, data_dir("sf0.001")))
    for doc in read_shared_table(scale="sf0.001"):
        expected = sum(
            len(model.tokenize(word.decode())) for word in utf8(doc["text"]).split()
        )
        assert report[doc["doc_id"]].n_tokens == expected
