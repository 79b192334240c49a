"""Token ids of whole text columns.

Texts repeat words far more often than they bring new ones, so each distinct word is encoded once
and a text's ids are put together from its words. That gives the tokenizer's own ids, as long as texts
are only cut where none of its tokens can reach across.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetpulse.llm.wordhash import text_slices

KEPT_WORDS = 1_500_000
KEPT_IDS = 20_000_000
"""Words that a worker keeps, and ids of theirs (about 300 MB)."""

LEARNED_AT_ONCE = 1 << 13
"""Words given to a tokenizer together."""

WHITE_SPACE = bytes([*range(0x09, 0x0E), *range(0x1C, 0x21)])
"""White space in ASCII."""
WIDE_SPACE_ENDS = bytes([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]), bytes([0xC2, 0x80, 0x81, 0x9A])
"""Last bytes of all other white-space characters in UTF-8, and the bytes before them. A few other characters end in
such a pair too."""
LETTERS_AND_DIGITS = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
MARKS = b",.;:!?"

_BEGINS, _JOINED, _WIDE_END, _BEFORE_WIDE_END, _LETTER, _MARK = (1 << k for k in range(6))


def flattened(encoded: list[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a list of words one after the other, and how many each word has."""
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(itertools.chain.from_iterable(encoded), np.uint32, int(sizes.sum())), sizes


class WordEncoder:
    """Encodes texts word by word, each with the white space before it.

    ``encode_words`` gives the ids of all words of a list one after the other, and how many each has. A word begins
    at the start of a text, and at a byte of ``begins`` that follows none of ``joined`` and no white space beyond
    ASCII. With ``marks``, one also begins at a punctuation mark right after a letter or digit of ASCII, so that a
    word before a comma is the same word as elsewhere.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        begins: bytes = b" \n",
        joined: bytes = WHITE_SPACE,
        marks: bool = True,
        kept_words: int = KEPT_WORDS,
    ):
        self.encode_words, self.kept_words = encode_words, kept_words
        kinds = np.zeros(256, np.uint8)
        wide_ends, before = WIDE_SPACE_ENDS
        for kind, members in (
            (_BEGINS, begins), (_JOINED, joined), (_WIDE_END, wide_ends), (_BEFORE_WIDE_END, before),
            (_LETTER, LETTERS_AND_DIGITS), (_MARK, MARKS if marks else b""),
        ):
            kinds[list(members)] |= kind
        self.kinds = kinds.tobytes()
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and number them on."""
        known = len(self.places)
        ids, sizes = self.encode_words(words)
        start = self.ends[known - 1] if known else 0
        while len(self.ids) < start + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.ends) < known + len(words):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[start : start + len(ids)] = ids
        self.ends[known : known + len(words)] = start + np.cumsum(sizes)
        self.places.update(zip(words, range(known, known + len(words))))

    def _begins(self, data: np.ndarray) -> np.ndarray:
        """Whether a word begins at each byte, but for starts of texts."""
        kinds = np.frombuffer(data.tobytes().translate(self.kinds), np.uint8)
        joined = kinds & _JOINED != 0
        joined[1:] |= (kinds[1:] & _WIDE_END != 0) & (kinds[:-1] & _BEFORE_WIDE_END != 0)
        begins = kinds & _BEGINS != 0
        begins[1:] &= ~joined[:-1]
        begins[1:] |= (kinds[1:] & _MARK != 0) & (kinds[:-1] & _LETTER != 0)
        return begins

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column; none for null."""
        for _, texts in text_slices(column):
            yield from self._encode_slice(texts)

    def _encode_slice(self, texts: pa.Array) -> Iterator[np.ndarray]:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        low, size = int(offsets[0]), int(offsets[-1] - offsets[0])
        if not size:
            yield from [np.zeros(0, np.uint32)] * len(texts)
            return
        offsets = offsets - low
        data = np.frombuffer(texts.buffers()[2], np.uint8, size, low)
        begins = self._begins(data)
        begins[offsets[:-1][offsets[:-1] < size]] = True
        cuts = np.append(np.flatnonzero(begins), size)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        if len(self.places) > self.kept_words or self.places and self.ends[len(self.places) - 1] > KEPT_IDS:
            self._forget()
        different = words.dictionary.to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self.places.get, different.tolist(), itertools.repeat(-1)), np.int64, len(different))
        new = np.flatnonzero(places < 0)
        places[new] = np.arange(len(new)) + len(self.places)
        for k in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(different[new[k : k + LEARNED_AT_ONCE]].tolist())
        # Where the ids of each different word begin, and how many there are.
        begin = np.where(places > 0, self.ends[places - 1], 0)
        sizes = self.ends[places] - begin
        order = words.indices.to_numpy()
        begin, sizes = begin[order], sizes[order]
        upto = np.cumsum(sizes)
        ids = self.ids[np.arange(upto[-1]) + np.repeat(begin - upto + sizes, sizes)]
        bounds = np.append(0, upto)[np.searchsorted(cuts, offsets)].tolist()
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield ids[start:end]


@functools.cache
def encoder(path: str, control_strings: bool = True, kept_words: int = KEPT_WORDS) -> WordEncoder:
    """The worker's own encoder with a tokenizer file of the ``tokenizers`` library, loaded once. With
    ``control_strings``, the names of special tokens inside texts stand for these tokens, as the library
    has it; else they are plain text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not control_strings

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))

    return WordEncoder(encode_words, kept_words=kept_words)
