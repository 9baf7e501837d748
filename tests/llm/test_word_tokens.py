"""Word-wise BPE against the tokenizers library, on small texts made up for these tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from matchlens.llm import word_bpe


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


def test_ids_equal_the_library(file, library):
    rng = random.Random(3)
    odd = ["", " \n ", "a", "a" * 5000 + "b", "it's they'LL 'twas 12³½", "ΑΣ ΟΔΟΣ İstanbul é ﬁ", "\x1c\x85x　y", "日本語のテキスト" * 60,
           "x<|endoftext|>Y <|ENDOFTEXT|><|startoftext|>", "😀🇩 \U0001e6c0 Ꟛ Ᲊ", "th" * 999, "﻿​ x"]
    drawn = ["".join(rng.choice(letters) for _ in range(rng.randrange(600))) for letters in ("ab", "aabehnt's 1!é", "the and ") for _ in range(300)]
    every = ["".join(map(chr, range(a, a + 500))) for a in range(0, 0xD000, 500)]
    texts = odd + drawn + every
    encoder = word_bpe.Encoder(word_bpe.load_vocabulary(file))
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    assert [ids.tolist() for ids in encoder.encode(reversed(texts))] == expected[::-1]


def test_long_texts_are_cut_behind_spaces(file, monkeypatch):
    text = "one two\nthree " * 50 + "x" * 100
    cut = list(word_bpe.pieces(text, word_bpe.WHITE, 20))
    assert "".join(cut) == text and max(map(len, cut[:-1])) < 30 and all(c[-1] in " \n" for c in cut[:-1])
    encoder = word_bpe.Encoder(word_bpe.load_vocabulary(file))
    whole = [ids.tolist() for ids in encoder.encode([text, "end", text])]
    monkeypatch.setattr(word_bpe, "PIECE_CHARS", 20)
    monkeypatch.setattr(word_bpe, "REMEMBERED_WORDS", 2)
    assert [ids.tolist() for ids in word_bpe.Encoder(encoder.vocabulary).encode([text, "end", text])] == whole


def test_table_round_trip(spark, file, library):
    rows = [(1, "Hello, wörld's end", "kept"), (1, "Hello, wörld's end", "kept"), (2, None, None), (3, "", "x"), (None, "<|endoftext|>", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, IDS string")
    vocabulary = word_bpe.load_vocabulary(file)
    found = word_bpe.decode_ids(word_bpe.encode_texts(docs, vocabulary), vocabulary)
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    for r in found.collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)
    assert word_bpe.encode_texts(docs.limit(0), vocabulary).count() == 0
