"""Token ids of whole texts, by the tokenizers library, at the speed of looking words up.

Encoding a text afresh costs about a microsecond a byte, nearly all of it for
words that the same task has met before. Here a text is cut into pieces at
places where the tokenizer's own splitting always ends a token, distinct
pieces are encoded once per task process, and the ids are gathered from
there. The result is the same as that of encoding each text as a whole; a token
that the tokenizer file adds to its vocabulary, such as <|endoftext|>, is a piece of
its own where a text has it.

The cuts hold for tokenizers that split at white space and between letters
and signs, whether a space is dropped or belongs to the word behind it.
"""

from __future__ import annotations

import array
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.texts import flat, spread

#: Distinct pieces that a task process keeps before it starts over (about 70 MB).
KEPT_PIECES = 400_000
#: Bytes of text encoded at once, which bounds the arrays made of them; with less, more look-ups of pieces that the texts share.
ENCODED_BYTES = 1_500_000

_SIGN, _LETTER, _SPACE, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x21:0x7F] = _SIGN
for _first, _last in (("A", "Z"), ("a", "z")):
    _KIND[ord(_first) : ord(_last) + 1] = _LETTER
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[ord("'")] = _OTHER  # may belong to the letters behind it


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_starts(data: np.ndarray, ends: np.ndarray, added: re.Pattern[bytes] | None = None) -> np.ndarray:
    """Where the pieces of the texts start, with the end of the last one; what ``added`` matches is one piece."""
    if not len(data):
        return np.zeros(1, np.int64)
    kind = _KIND[data]
    before, here = kind[:-1], kind[1:]
    cut = (before != here) & (before <= _LETTER) & (here <= _LETTER)
    # a space behind a character that surely is no white space: ASCII, or one of two bytes from U+00C0 on
    plain = (before <= _LETTER) | (data[:-1] == ord("'"))
    wide = np.zeros(len(plain), bool)
    wide[1:] = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF) & (data[1:-1] >= 0x80)
    cut |= (here == _SPACE) & (plain | wide)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = cut
    if added and added.search(raw := data.tobytes()):
        for low, high in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            for found in added.finditer(raw, low, high):
                starts[found.start() : found.end()] = False
                starts[[found.start(), found.end()]] = True
    starts[ends] = True
    return np.flatnonzero(starts)


class Pieces(NamedTuple):
    """Texts cut into pieces: the distinct ones, which of them stands at each place, and at which place each text starts and ends."""

    distinct: list[bytes]
    each: np.ndarray
    ends: np.ndarray


def _pieces(data: np.ndarray, ends: np.ndarray, cuts: re.Pattern[bytes] | bool | None) -> Pieces:
    starts = np.unique(ends) if cuts is True else piece_starts(data, ends, cuts)
    column = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    coded = column.dictionary_encode()
    # by way of numpy, as Arrow's own list of Python objects takes several times longer
    return Pieces(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), np.searchsorted(starts, ends))


def _looked_up(slots: dict[bytes, int], pieces: list[bytes]) -> np.ndarray:
    return np.fromiter(map(slots.__getitem__, pieces), np.int64, len(pieces))


def latin_words(pieces: list[bytes], apart: set[bytes]) -> tuple[list[bytes], list[bytes]]:
    """The pieces that are one word of Latin letters, with or without a space before it, and all others, such as those in ``apart``."""
    words, others = [], []
    for piece in pieces:
        text = piece.decode()
        word = (text[1:] if text[0] == " " else text).isalpha() and max(text) <= "ÿ" and piece not in apart
        (words if word else others).append(piece)
    return words, others


class Encoder:
    """Encodes columns of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the work
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        tokens = self.tokenizer.get_added_tokens_decoder().values()
        # These look at the text around them or at its normalised form, where no cut is safe.
        self._whole = any(t.lstrip or t.rstrip or t.single_word or (t.normalized and self.tokenizer.normalizer) for t in tokens)
        self._added_tokens = {t.content.encode() for t in tokens}
        longest_first = sorted(self._added_tokens, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first))) if longest_first else None
        self._by_word = self._word_rule()
        self._clear()

    def _clear(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids, self._starts = array.array("I"), array.array("q", [0])

    def _word_rule(self):
        """How a space and Latin letters reach the vocabulary, taken from the library and tried out.

        None if the tokenizer treats words in neither of the two known ways;
        it then encodes every piece in full.
        """
        from tokenizers.pre_tokenizers import ByteLevel

        signs = ByteLevel(add_prefix_space=False, use_regex=False)
        spelled = {ord(c): signs.pre_tokenize_str(c)[0][0] for c in [" ", *map(chr, range(0xAA, 0x100))]}
        space = spelled[ord(" ")]

        def spell(word: str) -> str:
            return word.replace(" ", space) if word.isascii() else word.translate(spelled)

        rules = (spell, lambda word: spell(word.strip().lower()))
        for rule in rules:
            if all(
                [t.id for t in self.tokenizer.model.tokenize(rule(word))] == self.tokenizer.encode(word, add_special_tokens=False).ids
                for word in (" Thereupon", "strangeness", " a", "QX", " zqxjkv", " Übergrößen", "ÉTÉ")
            ):
                return rule
        return None

    def _words(self, words: list[bytes]) -> Iterator[list]:
        """Tokens of each word, for a tokenizer with a word rule."""
        return map(self.tokenizer.model.tokenize, map(self._by_word, map(bytes.decode, words)))

    def _others(self, pieces: list[bytes]) -> Iterator[list[int]]:
        """Ids of each other piece."""
        for at in range(0, len(pieces), 10_000):
            some = [p.decode() for p in pieces[at : at + 10_000]]
            yield from (e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False))

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces and keep their ids."""
        words, others = latin_words(pieces, self._added_tokens) if self._by_word else ([], pieces)
        kept = [[t.id for t in tokens] for tokens in self._words(words)] if words else []
        kept += self._others(others)
        self._slots.update(zip(words + others, range(len(self._slots), len(self._slots) + len(pieces)), strict=True))
        self._ids.extend(chain.from_iterable(kept))
        self._starts.extend((self._starts[-1] + np.cumsum([len(ids) for ids in kept], dtype=np.int64)).tolist())

    def _cuts(self, data: np.ndarray) -> re.Pattern[bytes] | bool | None:
        """What decides where these bytes are cut, besides the bytes: added tokens found there, True for whole texts, else None."""
        return self._whole or (self._added if self._added and self._added.search(data.tobytes()) else None)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and end."""
        data, ends = flat(texts)
        pieces = _pieces(data, ends, self._cuts(data))
        if len(self._slots) > KEPT_PIECES:
            self._clear()
        if new := [p for p in pieces.distinct if p not in self._slots]:
            self._learn(new)
        slots = _looked_up(self._slots, pieces.distinct)
        first = np.array(self._starts, np.int64)
        start, length = first[slots], first[slots + 1] - first[slots]
        lengths = length[pieces.each]
        ids = np.array(self._ids, np.uint32)[spread(start[pieces.each], lengths)]
        return ids, np.concatenate(([0], np.cumsum(lengths)))[pieces.ends]


class TokenCounter:
    """Counts the tokens of texts by several tokenizer files at once.

    The tokenizers share the cut pieces and the table of known ones, which holds counts only.
    """

    def __init__(self, paths: tuple[str, ...]):
        self.encoders = [Encoder(path) for path in paths]
        self._added_tokens = set().union(*(e._added_tokens for e in self.encoders))
        self._clear()

    def _clear(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._counts = [array.array("q") for _ in self.encoders]

    def _learn(self, pieces: list[bytes]) -> None:
        words, others = latin_words(pieces, self._added_tokens)
        self._slots.update(zip(words + others, range(len(self._slots), len(self._slots) + len(pieces)), strict=True))
        for own, counts in zip(self.encoders, self._counts, strict=True):
            counts.extend(map(len, own._words(words) if own._by_word else own._others(words)))
            counts.extend(map(len, own._others(others)))

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """The number of tokens of each text, by each tokenizer."""
        data, ends = flat(texts)
        if len(self._slots) > KEPT_PIECES:
            self._clear()
        cut: dict[re.Pattern[bytes] | bool | None, tuple[Pieces, np.ndarray]] = {}
        found = []
        for number, own in enumerate(self.encoders):
            cuts = own._cuts(data)
            if cuts not in cut:
                pieces = _pieces(data, ends, cuts)
                if new := [p for p in pieces.distinct if p not in self._slots]:
                    self._learn(new)
                cut[cuts] = pieces, _looked_up(self._slots, pieces.distinct)[pieces.each]
            pieces, slots = cut[cuts]
            lengths = np.array(self._counts[number], np.int64)[slots]
            found.append(np.diff(np.concatenate(([0], np.cumsum(lengths)))[pieces.ends]))
        return found


@lru_cache(maxsize=1)
def token_counter(paths: tuple[str, ...]) -> TokenCounter:
    """The counter of this process for some tokenizer files."""
    return TokenCounter(paths)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file."""
    return Encoder(path)


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` behind every text's."""
    return np.insert(ids, ends[1:], end_id).astype(np.uint32), ends + np.arange(len(ends))
