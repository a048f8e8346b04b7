"""Encode text as token IDs using a vocabulary file from the ``tokenizers`` library."""

import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# About 90 MB per task.
MAX_CACHED_WORDS = 650_000

# Latin-1 letters and common trailing punctuation.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_PUNCTUATION = '!"#$%&)*,.:;?'
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")
_PROBE_TEXT = " \t\n\v\f\r".join(
    [
        "",
        *_LETTERS,
        _LETTERS + _PUNCTUATION,
        *(f"Unheard{mark}" for mark in _PUNCTUATION),
        "it's 42 (x) ",
        "",
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task so executors do not need the file."""

    definition: str
    end_id: int
    dtype: str

    @classmethod
    def load(cls, end_id: int, path: str | None = None) -> "Vocabulary":
        """Read a vocabulary file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        definition = file.read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 2**16 else "<u4")

    def encoder(self) -> Callable[[bytes], np.ndarray]:
        """Build a function that encodes a full UTF-8 text as token IDs followed by ``end_id``.

        Call once per task. If the tokenizer ignores whitespace and case, encodings are cached per
        word, which gives the same IDs several times faster. Otherwise, texts are encoded whole.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = _WordCache(tokenizer, np.dtype(self.dtype).char)
        encode = cache.word_by_word if cache.suits_tokenizer() else cache.at_once
        end_token = cache.packed([self.end_id])
        return lambda text: np.frombuffer(encode(text) + end_token, self.dtype)


class _WordCache(dict):
    """A cache mapping words to their packed token IDs."""

    def __init__(self, tokenizer: Tokenizer, type_code: str) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._type_code = type_code
        self._model_spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}

    def suits_tokenizer(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if not all(re.fullmatch(r"[<\[]\S+[>\]]", token) for token in added_tokens):
            return False
        return self.word_by_word(_PROBE_TEXT.encode()) == self.at_once(
            _PROBE_TEXT.encode()
        )

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._type_code}", *ids)

    def at_once(self, text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        return self.packed(
            self._tokenizer.encode(decoded, add_special_tokens=False).ids
        )

    def word_by_word(self, text: bytes) -> bytes:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        decoded = word.decode(errors="replace")
        match = _PLAIN_WORD_PATTERN.fullmatch(decoded)
        if not match:
            ids = self.at_once(word)
        elif match[2] or not decoded.islower():
            ids = self[match[1].lower().encode()] + self[match[2].encode()]
        else:
            pretokenized = (
                decoded
                if decoded.isascii()
                else decoded.translate(self._model_spelling)
            )
            ids = self.packed([token.id for token in self._tokenize(pretokenized)])
        self[word] = ids
        return ids

    def _spell(self, letter: str) -> str:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return pre_tokenizer.pre_tokenize_str(letter)[0][0] if pre_tokenizer else letter
