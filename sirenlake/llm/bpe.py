"""Byte-level BPE encoding in linear time, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent token pair is itself a valid encoding
(van Antwerpen and Neubeck, 2024). So instead of replaying merges, the encoder takes the longest token matched by an
Aho-Corasick automaton, accepts it if it is compatible with the previous token, and otherwise tries shorter tokens
or backtracks. Each prefix has exactly one valid encoding, so a dead-end position is never retried.
"""

import math
from array import array
from collections.abc import Mapping, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sirenlake.llm.arrays import (
    binary_rows,
    flatten_bytes,
    flatten_lists,
    list_rows,
    lengths_to_offsets,
)
from sirenlake.llm.tasks import BoundedCache, WorkerSingleton, map_columns, map_texts

# Pre-tokenization pattern of the 50k byte-level vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The regex module recognizes them, but tiktoken treats them as symbols.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CHAR_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
    )
    + "]"
)

_CHARS_PER_BATCH = 250_000
_PIECE_CACHE_SIZE = 500_000
_PAIR_CACHE_SIZE = 300_000


class BacktrackingEncoder:
    """BPE encoder for a token-to-rank mapping. Bytes are represented internally as Latin-1 characters."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._splitter = regex.compile(pattern)
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = BoundedCache(self._longest_prefix, len(ranks))
        self._compatible = BoundedCache(self._stays_apart, _PAIR_CACHE_SIZE)
        self._encoded = BoundedCache(self._encode_piece, _PIECE_CACHE_SIZE)

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        has_recent_chars = pc.match_substring_regex(
            texts.view(pa.string()), _RECENT_CHAR_CLASS
        ).to_pylist()
        encoded = list(map(self._encode_text, texts.to_pylist(), has_recent_chars))
        return list_rows(
            np.frombuffer(b"".join(encoded), np.int32),
            lengths_to_offsets([len(ids) // 4 for ids in encoded]),
        )

    def _encode_text(self, content: bytes, has_recent_chars: bool) -> bytes:
        text = content.decode(errors="surrogateescape")
        encode_piece = self._encoded.__getitem__
        if len(text) <= _CHARS_PER_BATCH and not has_recent_chars:
            return b"".join(
                map(encode_piece, self._splitter.findall(text, concurrent=False))
            )
        ids = bytearray()
        for match in self._splitter.finditer(
            regex.sub(_RECENT_CHAR_CLASS, "\N{REPLACEMENT CHARACTER}", text)
        ):
            ids += encode_piece(text[match.start() : match.end()])
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        text = piece.encode(errors="surrogateescape").decode("latin-1")
        tokens = [text] if text in self._ranks else self._backtrack(text)
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _backtrack(self, text: str) -> list[str]:
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_by_start = {
            last_index + 1 - len(token): token
            for last_index, token in self._automaton.iter(text)
        }
        tokens, dead_ends = [""], set()
        start, token = 0, longest_by_start.get(0)
        while token:
            end = start + len(token)
            if end not in dead_ends and self._compatible[tokens[-1], token]:
                tokens.append(token)
                start, token = end, longest_by_start.get(end)
            elif len(token) > 1:
                token = self._shorter[token]
            else:
                dead_ends.add(start)
                token = tokens.pop()
                start -= len(token)
        return tokens[1:]

    def _longest_prefix(self, token: str) -> str:
        return next(
            token[:length]
            for length in range(len(token) - 1, 0, -1)
            if token[:length] in self._ranks
        )

    def _stays_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether BPE-encoding the concatenated tokens reproduces the pair. The first token may be empty."""
        parts = list("".join(pair))
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == list(filter(None, pair))


class Decoder:
    """Decoder that maps token ids back to bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        token_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary()
        )

    def decode(self, rows: pa.ListArray) -> pa.BinaryArray:
        """Decode each row of token ids to bytes."""
        ids, offsets = flatten_lists(rows)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        content, token_offsets = flatten_bytes(tokens)
        return binary_rows(content, token_offsets[offsets])


def _per_worker_encoder(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str
) -> WorkerSingleton:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return WorkerSingleton(docs.sparkSession, BacktrackingEncoder, ranks, pattern)


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus ``ids``, the token ids of the text after pre-tokenizing with ``pattern``.

    Special tokens are not supported. Null or empty text yields an empty array. Does not trigger a shuffle.
    """
    encoder = _per_worker_encoder(docs, ranks, pattern)
    return map_texts(
        docs, lambda texts: [encoder.get().encode(texts)], "ids array<int>", keep
    )


def decode_ids(
    encoded: DataFrame, ranks: Mapping[bytes, int], keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ids yield empty bytes; an unknown id fails the job."""
    decoder = WorkerSingleton(encoded.sparkSession, Decoder, ranks)
    return map_columns(
        encoded,
        [col("ids")],
        lambda ids: [decoder.get().decode(ids)],
        "decoded binary",
        keep,
    )


def encode_and_decode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply :func:`encode_texts` then :func:`decode_ids`, fused to use one Python worker per task instead of two."""
    encoder = _per_worker_encoder(docs, ranks, pattern)
    decoder = WorkerSingleton(docs.sparkSession, Decoder, ranks)

    def round_trip(texts: pa.BinaryArray) -> tuple[pa.ListArray, pa.BinaryArray]:
        ids = encoder.get().encode(texts)
        return ids, decoder.get().decode(ids)

    return map_texts(docs, round_trip, "ids array<int>, decoded binary", keep)
