"""Word-wise BPE encoding in batched NumPy merge rounds, and decoding.

The words of many texts lie in one flat array of symbols. Each round looks up all
neighbouring pairs at once, by binary search over the sorted keys of the known pairs,
and joins every word's lowest-ranked pair. Words that nothing can join any more leave
the array, so rounds get shorter.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from matchlens.llm.common import map_column, pieces

NEVER = np.iinfo(np.int32).max
#: Texts are cut behind a space into pieces of about this many characters, which bounds the words held at once.
PIECE_CHARS = 1 << 20
WHITE = re.compile(r"[ \n]")
#: Encoded words remembered in each Python worker; a full memory is emptied and filled anew.
REMEMBERED_WORDS = 500_000
#: Words with more symbols also join pairs that are lowest only among their neighbours.
LONG_WORD = 128


class Vocabulary(NamedTuple):
    """A tokenizer's definition, and the characters that its own word splitter must judge."""

    definition: str
    newer_characters: str


def load_vocabulary(file: str) -> Vocabulary:
    """Read a tokenizer file with word ends and lower-cased text, the kind this module encodes.

    Characters that Python's Unicode tables do not know yet are listed, as other
    tables may class them differently.
    """
    with open(file, encoding="utf-8") as f:
        definition = f.read()
    parts = json.loads(definition)
    kinds = [p["type"] for p in [*parts["normalizer"]["normalizers"], *parts["pre_tokenizer"]["pretokenizers"]]]
    plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in parts["added_tokens"])
    if kinds != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or parts["decoder"] or not plain:
        raise ValueError("only tokenizers with lower-cased text, word ends and no decoder are supported")
    unknown = [c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn"]
    judged = regex.findall(r"[\p{L}\p{N}\p{M}\p{P}\p{S}]", "".join(map(chr, unknown)))
    ranges: list[list[int]] = []
    for c in map(ord, judged):
        if ranges and ranges[-1][1] == c - 1:
            ranges[-1][1] = c
        else:
            ranges.append([c, c])
    return Vocabulary(definition, "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges))


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: itself, or the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _around(ranks: np.ndarray, reach: int) -> np.ndarray:
    """The lowest rank within ``reach`` places of each place."""
    lowest, width, span = np.pad(ranks, reach, constant_values=NEVER), 1, 2 * reach + 1
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    return np.minimum(lowest[:len(ranks)], lowest[span - width:][:len(ranks)])


class Encoder:
    """Encodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        parts = json.loads(vocabulary.definition)
        ids, end = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        self.vocabulary, self.library = vocabulary, Tokenizer.from_str(vocabulary.definition)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")")
        newer = vocabulary.newer_characters
        self.newer = re.compile(f"[{newer}]") if newer else None
        self.high = re.compile(f"[{min(newer.replace('-', ''), default='')}-\U0010ffff]") if newer else None
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word = regex.compile(split)
        self.inner = np.array([ids[c] for c in _byte_letters()], np.int64)
        self.final = np.array([ids[c + end] for c in _byte_letters()], np.int64)
        self.bytes = {letter: b for b, letter in enumerate(_byte_letters())}
        self.words: dict[str, bytes] = {}

        merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        left, right = (np.array([ids[m[k]] for m in merges], np.int64) for k in (0, 1))
        joined = np.array([ids[a + b] for a, b in merges], np.int64)
        made = np.full(max(ids.values()) + 1, -1)
        made[joined] = ranks = np.arange(len(merges))
        if len(np.unique(joined)) < len(joined) or (np.maximum(made[left], made[right]) >= ranks).any():
            raise ValueError("each token must come from one merge, later than those of its parts")
        self.size = len(made)
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.joined = keys[order], order.astype(np.int32), joined[order]
        self.reach = max(len(t.removesuffix(end)) for t in ids)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers.

        Merges with lower ranks come first, and a token's parts have lower ranks than
        itself. So a pair can be joined at once if no lower rank lies in its word, or, in
        long words, none within the length of the longest token.
        """
        encoded = [w.encode() for w in words]
        lengths = np.array([len(w) for w in encoded])
        flat, ends = np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(lengths)
        symbols = self.inner[flat]
        symbols[ends - 1] = self.final[flat[ends - 1]]
        owner = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            keys = symbols[:-1] * self.size + symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[place] == keys) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(known, self.ranks[place], NEVER), NEVER)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(first, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            chosen = (ranks == lowest) & (ranks < NEVER)
            if sizes.max() > LONG_WORD:
                chosen |= (ranks == _around(ranks, self.reach)) & (ranks < NEVER)
            # Neighbouring places of one rank are a run of one symbol: join it from the run's start, two by two.
            places = np.arange(len(ranks))
            run = np.maximum.accumulate(np.where(np.diff(ranks, prepend=-1) != 0, places, 0))
            chosen &= chosen[run] & ((places - run) % 2 == 0)
            at = np.flatnonzero(chosen)
            symbols[at] = self.joined[place[at]]
            kept = lowest < NEVER
            if not kept.all():
                done.append((owner[~kept], symbols[~kept]))
            kept[at + 1] = False
            symbols, owner = symbols[kept], owner[kept]
        owners, found = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(owners, kind="stable")
        data, stops = found[order].astype("<u4").tobytes(), 4 * np.cumsum(np.bincount(owners, minlength=len(words)))
        return [data[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens, in lower case.

        Unicode versions differ in how they compose and class some characters. Texts that
        need composing, or hold newer characters, are left to the library's own tables.
        """
        newer = self.newer and self.high.search(text) and self.newer.search(text)
        if newer or not unicodedata.is_normalized("NFC", text):
            text = self.library.normalizer.normalize_str(text)
        else:
            text = text.replace("Σ", "σ").lower()
        if not newer:
            return self.word.findall(text)
        return [bytes(self.bytes[c] for c in word).decode() for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text. New words of up to ``PIECE_CHARS`` characters of text are merged together."""
        waiting: list[list[list[str] | bytes]] = []
        held = 0
        for text in texts:
            waiting.append([])
            for piece in pieces(text, WHITE, PIECE_CHARS):
                for part in self.special_pattern.split(piece) if "<" in piece else [piece]:
                    special = self.special.get(part)
                    waiting[-1].append(self.split(part) if special is None else np.array([special], "<u4").tobytes())
                held += len(piece)
                if held >= PIECE_CHARS:
                    self._settle(waiting)
                    yield from (np.frombuffer(b"".join(parts), "<u4") for parts in waiting[:-1])
                    waiting, held = waiting[-1:], 0
        self._settle(waiting)
        yield from (np.frombuffer(b"".join(parts), "<u4") for parts in waiting)

    def _settle(self, waiting: list[list[list[str] | bytes]]) -> None:
        """Replace the words that wait in each text by their ids."""
        held = set().union(*(part for parts in waiting for part in parts if isinstance(part, list)))
        new = list(held - self.words.keys())
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words.clear()
            new = list(held)
        if new:
            self.words.update(zip(new, self.merge_words(new)))
        ids = self.words.__getitem__
        for parts in waiting:
            parts[:] = [b"".join(map(ids, part)) if isinstance(part, list) else part for part in parts]


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text, without added begin or end ids.

    Null and empty texts, and those of white space alone, have no ids. Special tokens
    written out in a text get their own ids. Repeated rows are encoded alike; a column
    already named ``ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        encoder = Encoder(shared.value)

        def convert(column: pa.Array) -> pa.Array:
            found = [f.astype(np.int32) for f in encoder.encode(t or "" for t in column.to_pylist())]
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *found]), pa.int32()))

        return convert

    return map_column(df, text, ids, "array<int>", make)


def decode_ids(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the tokens that the ids stand for, special ones too, joined by spaces.

    Word ends stay marked, as in the vocabulary. A null or empty list gives an empty text.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        parts = json.loads(shared.value.definition)
        known = {i: t for t, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
        tokens = np.array([known.get(i, "") for i in range(max(known) + 1)], object)
        return lambda column: pa.array([" ".join(tokens[v.values.to_numpy()].tolist()) if v.is_valid else "" for v in column], pa.string())

    return map_column(df, ids, text, "string", make)
