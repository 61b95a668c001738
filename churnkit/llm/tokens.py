"""Encoding whole texts with a given tokenizer, many at a time.

Words repeat, so a worker encodes each distinct word once and puts the texts' ids together from
that.  Texts are cut before white space that follows a word, and between an ASCII letter and a
punctuation mark, where both supported kinds of byte-pair encodings (words with their leading
space, or words alone) always end a token.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from churnkit.llm.textbytes import WHITE, Texts

_MOST_KNOWN = 600_000
_TOGETHER = 500
_SIMPLE = re.compile(r" ?[^\s\x00-\x1f]+")

# Bytes as white space, letters, apostrophe, other ASCII marks, and the rest (digits, controls and
# non-ASCII).  A text may be cut where a byte of one kind meets one of another.
_SPACE, _LETTER, _APOSTROPHE, _SIGN, _REST = range(5)
_KIND = np.full(256, _REST, np.uint8)
_KIND[33:48] = _KIND[58:65] = _KIND[91:97] = _KIND[123:127] = _SIGN
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[39] = _APOSTROPHE
_KIND[WHITE] = _SPACE
_CUT = np.zeros((5, 5), bool)
_CUT[1:, _SPACE] = True
_CUT[_LETTER, [_APOSTROPHE, _SIGN]] = True
_CUT[_SIGN, _LETTER] = True
# White space outside ASCII, and separators that some engines count as white space: next to
# ASCII white space, these may join it in one token, so texts that hold them are encoded uncut, as
# are texts with the name of a token that the tokenizer looks for first.
_OTHER_WHITE = "[\x1c-\x1f\u0085   -     　]"


def tokenizer_json(path: str) -> str:
    """A tokenizer file's content, to hand to tasks; read once, by the driver."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given stretches of ``flat``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return flat[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]


_encoders: dict[tuple[str, bool], Encoder] = {}


def encoder(definition: str, names_are_text: bool = False) -> Encoder:
    """The worker's encoder for a tokenizer; it stays, with the words it knows, for later tasks."""
    kind = (definition, names_are_text)
    if kind not in _encoders:
        _encoders.clear()
        _encoders[kind] = Encoder(*kind)
    return _encoders[kind]


class Encoder:
    """Encodes texts to ids without adding special tokens.

    The name of a special token in a text becomes that token, or with ``names_are_text`` ordinary text.
    """

    def __init__(self, definition: str, names_are_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = names_are_text
        names = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._uncut = "|".join([_OTHER_WHITE, *names])
        self.size = self._tokenizer.get_vocab_size()
        self._known: dict[str, bytes] = {}
        # A text that always becomes one id of its own between two words, if there is one.
        self._between, self._mark = "", -1
        a, b = (self._tokenizer.encode(x, add_special_tokens=False).ids for x in "ab")
        for between in ("\n", " \x01 "):
            ids = self._tokenizer.encode(f"a{between}b", add_special_tokens=False).ids
            if len(ids) == len(a) + 1 + len(b) and ids[: len(a)] == a and ids[len(a) + 1 :] == b:
                self._between, self._mark = between, ids[len(a)]
                break

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces not seen before; simple words go to the tokenizer in one text."""
        simple, other = [], []
        for p in pieces:
            (simple if self._between and _SIMPLE.fullmatch(p) else other).append(p)
        for k in range(0, len(simple), _TOGETHER):
            part = simple[k : k + _TOGETHER]
            ids = np.array(self._tokenizer.encode_batch_fast([self._between.join(part)], add_special_tokens=False)[0].ids, "<u4")
            marks = np.flatnonzero(ids == self._mark)
            if len(marks) != len(part) - 1:
                other += part
                continue
            raw = ids.tobytes()
            starts, ends = [0, *(4 * marks + 4).tolist()], [*(4 * marks).tolist(), len(raw)]
            self._known.update((p, raw[s:e]) for p, s, e in zip(part, starts, ends, strict=True))
        self._known.update(zip(other, self._plain(other), strict=True))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids start (and the end)."""
        n, size = len(texts), len(texts.data)
        if not size:
            return np.zeros(0, "<u4"), np.zeros(n + 1, np.int64)
        kind = _KIND[texts.data]
        begin = np.zeros(size + 1, bool)
        begin[1:size] = _CUT[kind[:-1], kind[1:]]
        begin[texts.offsets] = True
        data = pa.py_buffer(texts.data)
        whole = pa.LargeStringArray.from_buffers(n, pa.py_buffer(texts.offsets), data)
        for i in np.flatnonzero(pc.match_substring_regex(whole, self._uncut).to_numpy(zero_copy_only=False)):
            begin[texts.offsets[i] + 1 : texts.offsets[i + 1]] = False
        begin[size] = True
        edges = np.flatnonzero(begin)
        units = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), data).dictionary_encode()
        pieces = units.dictionary.to_pylist()
        if len(self._known) > _MOST_KNOWN:
            self._known.clear()
        self._learn([p for p in pieces if p not in self._known])
        ids = [self._known[p] for p in pieces]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        which = units.indices.to_numpy()
        flat = gathered(np.frombuffer(b"".join(ids), "<u4"), (np.cumsum(lengths) - lengths)[which], lengths[which])
        ends = np.concatenate(([0], np.cumsum(lengths[which])))
        return flat, ends[np.searchsorted(edges, texts.offsets)]
