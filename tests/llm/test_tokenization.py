"""Token ids and decoded texts equal those of the tokenizer's own library."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adlens.llm.lexicon import Lexicon, compile_lexicon
from adlens.llm.tokenization import (
    WordBpe, decode_ids, encode_texts, encoded_documents, read_tokenizer,
)

ODD_TEXTS = [None, "", " ", "\n\t", "Hello, THE world's été", "a <|endoftext|>b<|STARTOFTEXT|><|startoftext|>", "ΑΣ ΣΑΣ",
             "é Å İ", "x\x1cy\x85z​ w\0v", "12²Ⅷ٣", "don't we'LL 'S 's'd", "Ᲊ \U0001e6c0ab 漢字かな",
             "z" * 5000, "!?" * 3000, "👩‍👩‍👧 ok", "a\0b \0c"]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer()


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def bpe(definition):
    return WordBpe(definition)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text("thein's. \n<|endoftx>ÉΣσ1", max_size=60))
def test_any_text(library, bpe, text):
    ids = [i for p in bpe.parts(text) for i in
           ([p] if isinstance(p, int) else [i for w in bpe.words(p) for i in bpe.merge(w.encode())])]
    assert ids == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(words=st.dictionaries(st.binary(min_size=0, max_size=5), st.lists(st.integers(0, 99), max_size=3)),
       other=st.lists(st.binary(max_size=5)))
def test_lexicon_is_the_dictionary(words, other):
    lexicon = Lexicon(compile_lexicon(words))
    for word in [*words, *other]:
        assert lexicon.get(word) == words.get(word)


def test_lexicon_shares_endings():
    many = {bytes([a, b]) + b"tioning": [1] for a in range(97, 123) for b in range(97, 123)}
    assert len(compile_lexicon(many)) < 16 * len(many)


@pytest.mark.parametrize("lexicon_words", [1, 50_000])
def test_round_trip(spark, definition, library, lexicon_words):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(None, "the the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_ids(encode_texts(docs, definition, lexicon_words=lexicon_words), definition).collect()
    assert len(got) == len(rows)
    for r in got:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), definition).count() == 0


def test_job_on_tables(spark, sf0001, library):
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id] = (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert {r.doc_id: tuple(r)[1:] for r in encoded_documents(spark, sf0001).collect()} == want
