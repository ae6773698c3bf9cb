"""Word-level caching for a ``tokenizers`` tokenizer, so that each distinct word is encoded only once."""

from array import array
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sirenlake.llm.arrays import binary_rows, flatten_bytes
from sirenlake.llm.tasks import BoundedCache, split_words

_WORD_CACHE_SIZE = 1_350_000
_PROBE_TEXT = (
    " It's  Two\twords,\r\n\n34 4\x0b!\x0c? camelCase... ÉTÉ?! straße 中文 "
    + " ".join(f"a{c}" for c in punctuation)
)


def _byte_alphabet() -> dict[int, str]:
    """Return the byte-level alphabet symbols for bytes that are not represented by their Latin-1 character."""
    alphabet = sorted(ByteLevel.alphabet())
    return dict(
        zip(
            (byte for byte in range(256) if chr(byte) not in alphabet),
            (c for c in alphabet if ord(c) > 255),
        )
    )


class CachingTokenizer:
    """Encodes each text as its token ids followed by ``end_id``, serialised as an array of ``id_type``.

    If the tokenizer drops whitespace and treats each run of letters as a pre-token, a word's encoding does not depend
    on its context, and its letters can be passed directly to the model. This is checked on a probe text; other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self._type_code = "H" if self.n_ids <= 1 << 16 else "I"
        self.id_type = np.dtype(self._type_code)
        self._end = np.array(end_id, self.id_type).tobytes()

        self._model = self._tokenizer.model
        self._alphabet = _byte_alphabet()
        self._normalize = (
            self._tokenizer.normalizer.normalize_str
            if self._tokenizer.normalizer
            else str
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks = "".join(set(punctuation).difference(*added_tokens)).encode()
        self._ascii_case = bytes.lower if self._normalize("A") == "a" else bytes
        self._words = BoundedCache(self._encode_word, _WORD_CACHE_SIZE)
        encoded_by_word = b"".join(map(self._encode_word, _PROBE_TEXT.encode().split()))
        self._is_by_word = not any(
            map(str.isalpha, added_tokens)
        ) and encoded_by_word == self._encode(_PROBE_TEXT.encode())

    def tokenize(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each UTF-8 text."""
        if not self._is_by_word:
            return pa.array(
                [self._encode(text) + self._end for text in texts.to_pylist()],
                pa.binary(),
            )
        words = split_words(texts)
        encoded = pa.array(
            [*map(self._words.__getitem__, words.distinct), self._end], pa.binary()
        )
        content, offsets = flatten_bytes(
            encoded.take(np.insert(words.codes, words.offsets[1:], len(words.distinct)))
        )
        return binary_rows(content, offsets[words.offsets + np.arange(len(texts) + 1)])

    def _encode(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array(self._type_code, encoding.ids).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        stem = word.rstrip(self._marks)
        if stem.isalpha():
            pre_token = self._ascii_case(stem)
        elif (normalized := self._normalize(stem.decode(errors="replace"))).isalpha():
            pre_token = normalized.encode()
        else:
            return self._encode(word)
        if pre_token != word:
            return self._words[pre_token] + self._words[word[len(stem) :]]
        byte_level_text = (
            pre_token.decode()
            if pre_token.isascii()
            else pre_token.decode("latin-1").translate(self._alphabet)
        )
        return array(
            self._type_code,
            [token.id for token in self._model.tokenize(byte_level_text)],
        ).tobytes()
