"""SentencePiece BPE encoding by a table of last tokens, and decoding.

For every prefix of a text, BPE ends in one certain token. It is the only vocabulary
entry that ends there, survives its own encoding, and is compatible with the last
token of the prefix before it: the two, encoded side by side, stay as they are. An
automaton lists the entries that end at each position, the table keeps the token
that fits, and the ids follow by walking the table backwards. The work grows with
the length of the text, however long a word is.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlens.llm.common import map_column

SPACE = "▁"
#: Encoded words remembered in each Python worker; a full memory is emptied and filled anew.
REMEMBERED_WORDS = 150_000
REMEMBERED_PAIRS = 250_000


class Vocabulary(NamedTuple):
    """What encoding and decoding need of a model file; sent to the tasks, which need no file."""

    pieces: list[str]
    scores: list[float]
    kinds: str  # per piece: n normal, b byte, c control, u unknown


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a BPE model with byte fallback, a leading space and no text normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    kind = lambda i: "b" if model.is_byte(i) else "c" if model.is_control(i) else "u" if model.is_unknown(i) else "n"
    if model.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE * 2}a{SPACE}":
        raise ValueError("only models without text normalisation and with a leading space are supported")
    return Vocabulary([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], "".join(map(kind, ids)))


class Encoder:
    """Encodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = vocabulary.pieces
        self.ids = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.kinds[i] == "n"}
        self.scores = vocabulary.scores
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(vocabulary.pieces) if vocabulary.kinds[i] == "b"}
        self.fits: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        # Characters in no piece never join their neighbours, and no piece goes on after a word's end
        # with a space, so texts can be cut there and repeated words looked up.
        joined = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.ids))
        self.cut = None if joined else re.compile(f"[{alone}]|{SPACE}*[^{SPACE}{alone}]*" if alone else f"{SPACE}*[^{SPACE}]*")

    def merged(self, text: str) -> list[str]:
        """Plain BPE of a short text: join the best-scored neighbours, leftmost first, until none join."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores[i], k) for k in range(len(parts) - 1)
                     if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not found:
                break
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay as they are."""
        key = (left, right)
        known = self.fits.get(key)
        if known is None:
            if len(self.fits) >= REMEMBERED_PAIRS:
                self.fits.clear()
            a, b = self.pieces[left], self.pieces[right]
            known = self.fits[key] = self.merged(a + b) == [a, b]
        return known

    def encode_span(self, span: str) -> list[int]:
        """Fill the table of last tokens for each prefix, then recover the ids backwards.

        A prefix without an entry ends in a character that is in no piece; it becomes bytes.
        """
        token_at, length_at = [-1] * (len(span) + 1), [1] * (len(span) + 1)
        fits, compatible = self.fits, self.compatible
        for end, (length, token) in self.automaton.iter(span):
            end += 1
            if token_at[end] < 0:
                before = token_at[end - length]
                known = before < 0 or fits.get((before, token))
                if known or known is None and compatible(before, token):
                    token_at[end], length_at[end] = token, length
        ids: list[int] = []
        end = len(span)
        while end:
            token = token_at[end]
            if token >= 0:
                ids.append(token)
            else:
                ids.extend(self.bytes[b] for b in reversed(span[end - 1].encode("utf-8")))
            end -= length_at[end]
        ids.reverse()
        return ids

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        text = SPACE + text.replace(" ", SPACE)
        if self.cut is None:
            return np.array(self.encode_span(text), np.int32)
        words, found = self.words, []
        for word in self.cut.findall(text):
            ids = words.get(word)
            if ids is None:
                ids = array("i", self.encode_span(word)).tobytes()
                if len(word) <= 64:
                    if len(words) >= REMEMBERED_WORDS:
                        words.clear()
                    words[word] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


class Decoder:
    """Turns ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        kinds = vocabulary.kinds
        surface = {"n": lambda p: p.replace(SPACE, " ").encode(), "b": lambda p: bytes([int(p[3:5], 16)]),
                   "c": lambda p: b"", "u": lambda p: " ⁇ ".encode()}
        self.surfaces = np.array([surface[k](p) for k, p in zip(kinds, vocabulary.pieces)] + [None], dtype=object)[:-1]
        self.silent = np.array([k == "c" for k in kinds])
        self.spaced = np.array([k == "n" and p.startswith(SPACE) for k, p in zip(kinds, vocabulary.pieces)])

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids without the leading space; broken UTF-8 gives U+FFFD for each byte at fault."""
        ids = np.asarray(ids, dtype=np.int64)
        text = b"".join(self.surfaces[ids])
        heard = ids[~self.silent[ids]]
        if len(heard) and self.spaced[heard[0]]:
            text = text[1:]
        return text.decode("utf-8", "replace-each-byte")


@lru_cache(maxsize=1)
def _encoder(vocabulary_key: str) -> list[Encoder]:
    """A place for the encoder that stays with a worker process, so that its tasks share what they remember."""
    return []


def _worker_encoder(key: str, vocabulary: Callable[[], Vocabulary]) -> Encoder:
    place = _encoder(key)
    if not place:
        place.append(Encoder(vocabulary()))
    return place[0]


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text, without begin or end ids. Null and empty texts have none."""
    def make(encoder: Encoder, decoder: Decoder) -> Callable:
        return lambda column: _lists([encoder.encode(t or "") for t in column.to_pylist()])

    return _map_texts(df, vocabulary, text, ids, "array<int>", make)


def encode_checked(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``ids`` as ``encode_texts`` does, and ``reversible``: whether decoding them gives the text back.

    One Python process per task does both, which takes half the memory of two steps. A
    null text counts as empty.
    """
    def make(encoder: Encoder, decoder: Decoder) -> Callable:
        def convert(column: pa.Array) -> pa.Array:
            texts = [t or "" for t in column.to_pylist()]
            found = [encoder.encode(t) for t in texts]
            same = [decoder.decode(ids) == t for ids, t in zip(found, texts)]
            return pa.StructArray.from_arrays([_lists(found), pa.array(same, pa.bool_())], ["ids", "reversible"])

        return convert

    both = _map_texts(df, vocabulary, text, "_encoded", "struct<ids:array<int>,reversible:boolean>", make)
    return both.select(*[c for c in df.columns if c.lower() not in ("ids", "reversible")], "_encoded.*")


def _lists(found: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *found]), pa.int32()))


def _map_texts(df: DataFrame, vocabulary: Vocabulary, text: str, result: str, kind: str, make: Callable) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    key = hashlib.sha256("\n".join([*vocabulary.pieces, *map(str, vocabulary.scores)]).encode()).hexdigest()
    return map_column(df, text, result, kind, lambda: make(_worker_encoder(key, lambda: shared.value), Decoder(shared.value)))


def decode_ids(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for. A null list gives an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        decoder = Decoder(shared.value)
        return lambda column: pa.array([decoder.decode(v.values.to_numpy(zero_copy_only=False)) if v.is_valid else ""
                                        for v in column], pa.string())

    return map_column(df, ids, text, "string", make)
