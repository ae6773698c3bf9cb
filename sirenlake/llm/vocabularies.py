"""Readers for public tokenizer vocabularies, which are only a few megabytes and are broadcast to the executors."""

import os
from base64 import b64decode
from pathlib import Path

import sentencepiece

CONTINUATION_PREFIX = "##"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "pass the folder of the tokenizer files, or name it in TOKENIZER_DIR"
        )
    return Path(folder, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. A token's rank is also its id."""
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {b64decode(token): int(rank) for token, rank in entries}


def read_word_pieces(path: str | Path) -> list[str]:
    """Read a WordPiece vocabulary, with continuation pieces prefixed by ``##``.

    Accepts a text file with one piece per line, or a SentencePiece ``.model``, which marks word-initial pieces instead.
    """
    path = Path(path)
    if path.suffix != ".model":
        return [piece.decode() for piece in path.read_bytes().split()]
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = (
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in reserved_checks)
    )
    word_pieces = (
        piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece
        for piece in pieces
    )
    return [piece for piece in word_pieces if piece and "▁" not in piece]
