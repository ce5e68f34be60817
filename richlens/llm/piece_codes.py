"""Token ids of whole texts, with every distinct piece of text encoded only once.

Most tokenizers never merge across the border in front of a word, so a text's
ids are the ids of its space-separated pieces, one after the other.  Pieces are
found and hashed over a batch's bytes at once; the tokenizer library sees each
distinct piece once per worker, and numpy puts the ids of all texts together.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa

from richlens.llm.words import byte_flags, slices, span_hashes

KEPT_PIECES = 1_500_000
# A Latin word is one unit for a byte-level tokenizer, which can skip its own splitting.
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# The tokenizer libraries return large objects per string, so few are held at a time.
ENCODED_AT_ONCE = 5_000


class PieceCodes:
    """``encode`` turns a list of strings into a list of their ids.

    A new piece starts at one of the bytes ``borders`` whose neighbouring bytes are
    not in ``glued_before`` or ``glued_after``; ``drop_space`` leaves that byte out
    for tokenizers that put a word mark in front of every string themselves.
    ``more_starts`` may flag further bytes at which a new piece starts.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], glued_before: bytes, glued_after: bytes, drop_space: bool, borders: bytes = b" ",
                 more_starts: Callable[[np.ndarray], np.ndarray] | None = None):
        self.encode_strings, self.drop_space, self.borders = encode, drop_space, byte_flags(borders)
        self.before, self.after = ~byte_flags(glued_before), ~byte_flags(glued_after)
        self.more_starts = more_starts
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Border and first and last byte (exclusive) of each piece."""
        cut = self.borders[data]
        cut[1:-1] &= self.before[data[:-2]] & self.after[data[2:]]
        cut[:1] = cut[-1:] = False
        ends = offsets[1:-1]
        cut[ends[ends > 0] - 1] = False
        first = offsets[:-1][np.diff(offsets) > 0]
        cut[first] = False
        begin = cut.copy()
        begin[first] = True
        if self.more_starts:
            begin |= self.more_starts(data)
        borders = np.flatnonzero(begin)
        return borders, borders + (cut[borders] if self.drop_space else 0), np.append(borders[1:], len(data))

    def _learn(self, keys: np.ndarray, strings: list[str]) -> None:
        sizes, parts = np.zeros(len(strings), np.int32), [np.zeros(0, np.int32)]
        for at in range(0, len(strings), ENCODED_AT_ONCE):
            found = self.encode_strings(strings[at : at + ENCODED_AT_ONCE])
            sizes[at : at + len(found)] = list(map(len, found))
            parts.append(np.fromiter(chain.from_iterable(found), np.int32))
        flat = np.concatenate(parts)
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(flat), np.int32)])
        self.ids[self.used : self.used + len(flat)] = flat
        places = np.searchsorted(self.keys, keys)
        self.at = np.insert(self.at, places, self.used + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, places, sizes)
        self.keys = np.insert(self.keys, places, keys)
        self.used += len(flat)

    def _of_slice(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        borders, starts, ends = self._pieces(data, offsets)
        keys, firsts, places = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_PIECES:
            self._forget()
        where = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = where < len(self.keys)
        new[inside] = self.keys[where[inside]] != keys[inside]
        if new.any():
            content = data.tobytes()
            self._learn(keys[new], [content[a:b].decode() for a, b in zip(starts[firsts[new]].tolist(), ends[firsts[new]].tolist())])
            where = np.searchsorted(self.keys, keys)
        entries = where[places]
        sizes = self.sizes[entries]
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        ids = self.ids[np.repeat(self.at[entries] - total[:-1], sizes) + np.arange(total[-1])]
        bounds = total[np.searchsorted(borders, offsets)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield ids[a:b]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, whatever its length; a null text has none."""
        for _, _, data, offsets in slices(texts):
            if len(data):
                yield from self._of_slice(data, offsets)
            else:
                yield from (np.zeros(0, np.int32) for _ in offsets[1:])


def _shown_bytes() -> np.ndarray:
    """The character that stands for each byte in byte-level vocabularies: visible Latin-1
    characters for themselves, all others in order from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    out = np.arange(256, dtype="<u2")
    out[hidden] = 256 + np.arange(len(hidden))
    return out


def _shown(strings: list[str], characters: np.ndarray) -> list[str]:
    """Strings without NUL as byte-level vocabularies spell them, all translated at once."""
    content = np.frombuffer("\0".join(strings).encode(), np.uint8)
    return characters[content].tobytes().decode("utf-16-le").split(chr(characters[0]))


def _beside_words(signs: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """Flags ``signs`` right behind a Latin letter, and Latin letters right behind a line feed."""
    plain, leads = byte_flags(string.ascii_letters.encode()), byte_flags(bytes(range(0xC3, 0xCA)))
    # The letters from U+00C0 to U+024F have two bytes; the signs among them, × and ÷, end in 0x97 and 0xB7.
    firsts, tails, after = plain | leads, byte_flags(bytes({*range(0x80, 0xC0)} - {0x97, 0xB7})), byte_flags(signs)

    def starts(data: np.ndarray) -> np.ndarray:
        letter_ends, out = plain[data], np.zeros(len(data), bool)
        letter_ends[1:] |= leads[data[:-1]] & tails[data[1:]]
        out[1:] = letter_ends[:-1] & after[data[1:]] | (data[:-1] == ord("\n")) & firsts[data[1:]]
        return out

    return starts


@lru_cache(maxsize=2)
def byte_level_codes(tokenizer_file: str) -> PieceCodes:
    """Codes of a byte-level BPE file of the tokenizers library, without special
    tokens.  Its split pattern joins one space to the word behind it and keeps the
    last of several spaces apart, so a piece starts at each space or line feed with
    a visible character behind it.  Bytes that may begin a Unicode space or one of
    the vocabulary's special strings stay glued to the space before them.  Signs
    behind a word and the line feed before one are pieces of their own, so a word
    is merged once whatever stands beside it.  Plain words go straight to the
    library's merges.  The library runs on one thread, because Spark already runs
    one task on each core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    merges, characters = tokenizer.model, _shown_bytes()
    # An apostrophe may belong to the letters behind it, and special strings must stay whole.
    kept = {"'", *"".join(t.content for t in tokenizer.get_added_tokens_decoder().values())}
    signs = "".join(c for c in string.punctuation if c not in kept).encode()

    def encode(strings: list[str]) -> list[Sequence[int]]:
        plain = [m is not None for m in map(_WORD.fullmatch, strings)]
        words = iter(_shown(list(compress(strings, plain)), characters))
        others = iter(tokenizer.encode_batch_fast([s for s, m in zip(strings, plain) if not m], add_special_tokens=False))
        return [[t.id for t in merges.tokenize(next(words))] if m else next(others).ids for m in plain]

    return PieceCodes(encode, b"", bytes(range(33)) + b"<\x7f\xc2\xe1\xe2\xe3", False, b" \n", _beside_words(signs))


@lru_cache(maxsize=2)
def sentence_codes(model_file: str) -> PieceCodes:
    """Codes of a SentencePiece BPE model whose pieces hold the word mark only in
    front.  A single space between two visible characters starts a new piece;
    the library replaces that space by its word mark."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size())):
        raise ValueError("the model has pieces that span several words")
    return PieceCodes(lambda strings: model.encode(strings, num_threads=1), b" \x81", b" \xe2", True)
