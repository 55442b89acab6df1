"""Byte-pair encoding of whole texts, and decoding them again.

The corpus's most frequent words are compiled, with their token ids, into a
minimal acyclic transducer (:mod:`adlens.llm.lexicon`) that every task maps
into memory; other words go through the vocabulary's merges one by one.  The
ids are exactly those of the tokenizer file, whichever words the lexicon
holds: it decides only how often merges run.

Read are tokenizer files with a BPE model with word ends, the NFC and
lower-case normaliser, and words of letters, single digits and runs of other
signs; :class:`WordBpe` refuses others.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.lexicon import Lexicon, compile_lexicon
from adlens.session import stored
from adlens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
LEXICON_WORDS = 50_000
REMEMBERED = 500_000
SHORT_WORD = 40  # bytes
Part = str | tuple[str] | int
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself
    if it prints, else the next free one from U+0100 on."""
    printing = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    free = iter(range(256, 512))
    return [chr(b) if b in printing else chr(next(free)) for b in range(256)]


class WordBpe:
    """One tokenizer file: text to words, words to ids, ids to tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        if (model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["normalizer"]["normalizers"] != NORMALIZER
                or steps[0]["pattern"]["Regex"] != WORD or steps[1]["type"] != "ByteLevel" or spec["decoder"]):
            raise ValueError("not a lower-case BPE tokenizer with word ends")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocabulary | added).items()}
        self.added = added
        letters = _byte_letters()
        self._inner = [vocabulary[c] for c in letters]
        self._final = [vocabulary[c + end] for c in letters]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._merged = [vocabulary[a + b] for a, b in pairs]
        self._added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._word = regex.compile(WORD)
        # Letters newer than Python's tables: the tokenizer's own code splits those texts.
        unassigned = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn"]
        edges = [c for i, c in enumerate(unassigned) if not i or unassigned[i - 1] != c - 1]
        ends = [c for i, c in enumerate(unassigned) if i + 1 == len(unassigned) or unassigned[i + 1] != c + 1]
        self._newer = re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(edges, ends)) + "]")
        self._first_newer = chr(unassigned[0])
        self._definition = definition

    def parts(self, text: str) -> Iterator[Part]:
        """The text in order: normalised stretches without spaces or line
        ends, single words (as tuples), and ids of added tokens."""
        pieces = self._added.split(text) if self._added and "<" in text else [text]
        for piece in pieces:
            if piece in self.added:
                yield self.added[piece]
            elif piece.isascii() or max(piece) < self._first_newer or not self._newer.search(piece):
                plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                yield from plain.replace("\n", " ").split(" ")
            else:
                yield from self._split_by_library(piece)

    def _split_by_library(self, piece: str) -> Iterator[Part]:
        from tokenizers import Tokenizer

        own = Tokenizer.from_str(self._definition)
        normal = own.normalizer.normalize_str(piece)
        for _, (start, end) in own.pre_tokenizer.pre_tokenize_str(normal):
            yield (normal[start:end],)

    def words(self, part: str | tuple[str]) -> list[str]:
        if isinstance(part, str) and not part.isalpha():
            return self._word.findall(part)
        return [part] if isinstance(part, str) else list(part)

    def merge(self, word: bytes) -> list[int]:
        """The word's ids: always merge the leftmost pair of the lowest rank."""
        ids: list[int | None] = [self._inner[b] for b in word]
        ids[-1] = self._final[word[-1]]
        if len(ids) <= SHORT_WORD:
            return self._merge_short(ids)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(rank, i) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := self._ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] is None or j == len(ids) or self._ranks.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = self._merged[rank], None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if (rank := self._ranks.get((ids[i], ids[after[i]]))) is not None:
                    heapq.heappush(heap, (rank, i))
            if before[i] >= 0 and (rank := self._ranks.get((ids[before[i]], ids[i]))) is not None:
                heapq.heappush(heap, (rank, before[i]))
        return [i for i in ids if i is not None]


    def _merge_short(self, ids: list[int]) -> list[int]:
        """The same, by looking at all pairs each time."""
        rank, none = self._ranks.get, len(self._merged)
        pairs = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while pairs and (best := min(pairs)) != none:
            i = pairs.index(best)
            ids[i] = new = self._merged[best]
            del ids[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank((new, ids[i + 1]), none)
            if i:
                pairs[i - 1] = rank((ids[i - 1], new), none)
        return ids


@lru_cache(maxsize=1)
def tokenizer(definition: str) -> WordBpe:
    """The tokenizer of a definition, made once in each Python process."""
    return WordBpe(definition)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default the word BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def frequent_words(docs: DataFrame, definition: str, text: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The ``limit`` most frequent words of all texts (ties by word)."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches):
        bpe = tokenizer(shared.value)
        seen: Counter = Counter()

        def out():
            words: Counter = Counter()
            for part, n in seen.items():
                for word in () if isinstance(part, int) else bpe.words(part):
                    words[word] += n
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())],
                                              names=["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                seen.update(bpe.parts(value.as_py() or ""))
                if len(seen) > REMEMBERED:
                    yield out()
        yield out()

    counts = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Written first: collected as they are, every task's best words would go to the driver.
    return [r.word for r in stored(counts.orderBy(F.desc("n"), "word").limit(limit)).collect()]


class _Known(dict):
    """Results by part of a text, made when first asked for."""

    def __init__(self, make: Callable[[Part], Any]):
        self._make = make

    def __missing__(self, part: Part) -> Any:
        if len(self) > REMEMBERED:
            self.clear()
        self[part] = made = self._make(part)
        return made


def _encoder(docs: DataFrame, definition: str, text: str, lexicon_words: int) -> Callable[[], tuple[WordBpe, Callable[[Part], list[int]]]]:
    """For tasks: the tokenizer and a function from a text's parts to their ids."""
    bpe = tokenizer(definition)
    compiled = compile_lexicon({w.encode(): bpe.merge(w.encode())
                                for w in frequent_words(docs, definition, text, lexicon_words)})
    shared = docs.sparkSession.sparkContext.broadcast((definition, compiled))

    def load():
        bpe, lexicon = tokenizer(shared.value[0]), Lexicon(shared.value[1])
        return bpe, lambda part: [part] if isinstance(part, int) else [
            i for w in map(str.encode, bpe.words(part)) for i in lexicon.get(w) or bpe.merge(w)]
    return load


def encode_texts(docs: DataFrame, definition: str, text: str = "text", ids: str = "ids",
                 lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` with the token ids of each whole text in the column ``ids``
    (array of int, replacing a column of that name).  A null or empty text has
    no ids."""
    load = _encoder(docs, definition, text, lexicon_words)
    kept = docs.drop(ids)
    at = kept.columns.index(text)

    def encode(batches):
        bpe, ids_of = load()
        known = _Known(lambda part: np.array(ids_of(part), np.int32).tobytes())
        for batch in batches:
            rows = [b"".join(map(known.__getitem__, bpe.parts(value.as_py() or ""))) for value in batch.column(at)]
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, ids])

    return kept.mapInArrow(encode, kept.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def round_trip_digests(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text",
                       lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text encoded and
    decoded again in one task, to compare tokenizers or corpora by.

    The digests are those of the decimal ids, joined by single spaces, and of
    the text that :func:`decode_ids` gives.  A null text is empty.
    """
    load = _encoder(docs, definition, text, lexicon_words)
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches):
        bpe, ids_of = load()

        def both_texts(part: Part) -> tuple[str, str]:
            """Ids and tokens, with a space before each, so that parts can be joined as they are."""
            ids = ids_of(part)
            return "".join([f" {i}" for i in ids]), "".join([f" {bpe.tokens[i]}" for i in ids])

        known = _Known(both_texts)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                found = list(map(known.__getitem__, bpe.parts(value.as_py() or "")))
                ids, decoded = ("".join(texts) for texts in zip(*found)) if found else ("", "")
                rows.append((ids.count(" "), *(hashlib.sha256(t[1:].encode()).hexdigest() for t in (ids, decoded))))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
                                             names=[doc_id, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def decode_ids(encoded: DataFrame, definition: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each row's ids in the column ``decoded``:
    the tokens joined by single spaces, as the tokenizer file (which names no
    decoder) has it.  Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    kept = encoded.drop(decoded)
    at = kept.columns.index(ids)

    def decode(batches):
        tokens = tokenizer(shared.value).tokens
        for batch in batches:
            texts = [" ".join([tokens[i] for i in row.values.to_numpy().tolist()]) if row.is_valid else ""
                     for row in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, decoded])

    return kept.mapInArrow(decode, kept.withColumn(decoded, F.lit(None).cast("string")).schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the
    text decoded from them."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"), read_tokenizer())
