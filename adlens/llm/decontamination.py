"""Benchmark decontamination with suffix arrays of the training texts.

Every shard of training documents (a bounded slice of whole texts inside a
task) is turned into a word-level suffix array.  Each suffix of each benchmark
item is looked up in every shard's array by binary search; the suffixes found
are followed word by word to their longest verbatim match.  A document is
contaminated when it holds a *window*: ``window_words`` consecutive words of
an item (a shorter item is one window).

Documents never move between tasks.  The benchmark is sent to the tasks in
blocks of bounded size, one pass over the documents for each block.  Only
training suffixes that begin with two words standing next to each other in
some item enter an array: no other can match a window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.text_arrays import (
    ALPHANUMERIC, FOLDED_BYTE_VALUES, Fingerprints, slices,
)
from adlens.session import materialize
from adlens.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_FOUND = ("n_words long, n_hit long, item_ids array<string>, longest_match long, longest_item string, "
          "longest_start long")
_KEY = "__document_key"


class TestSuffixes:
    """Every suffix of a block of items that starts a window."""

    __test__ = False

    def __init__(self, ids: list[str], texts: list[str], window: int):
        words, starts, lengths, items, places = [], [], [], [], []
        at = 0
        for s in slices(pa.array(texts, pa.string())):
            start, end, first = s.words(ALPHANUMERIC)
            h = Fingerprints(s.data, FOLDED_BYTE_VALUES).spans(start, end)
            for row in range(s.rows):
                own = h[first[row]:first[row + 1]]
                n = min(window, len(own))
                if not n:
                    continue
                words.append(own)
                places.append(np.arange(len(own) - n + 1))
                starts.append(places[-1] + at)
                lengths.append(np.full(len(places[-1]), n))
                items.append(np.full(len(places[-1]), s.first + row))
                at += len(own)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.ids, self.window = ids, window
        self.words = join(words, np.uint64)
        self.start, self.length = join(starts, np.int64), join(lengths, np.int64)
        self.item, self.place = join(items, np.int64), join(places, np.int64)
        self.item_end = np.zeros(len(ids), np.int64)
        np.maximum.at(self.item_end, self.item, self.start + self.length)
        pairs = self.length > 1
        self.lone = np.unique(self.words[self.start[~pairs]])
        self.pairs = np.unique(_pair(self.words[self.start[pairs]], self.words[self.start[pairs] + 1]))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a * np.uint64(3) + b


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values the sorted table holds; most are ruled out by a bitmap."""
    if not len(table):
        return np.zeros(len(values), bool)
    bits = np.zeros(1 << 20, bool)
    bits[table & np.uint64(0xFFFFF)] = True
    found = bits[values & np.uint64(0xFFFFF)]
    some = values[found]
    at = np.searchsorted(table, some)
    at[at == len(table)] = 0
    found[found] = table[at] == some
    return found


def _prefixes(words: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """One row for each suffix: its first words, 0 past the end."""
    at = start[:, None] + np.arange(depth)
    rows = words[np.minimum(at, max(0, len(words) - 1))]
    rows[at >= end[:, None]] = 0
    return rows


def _below(rows: np.ndarray, keys: np.ndarray, length: np.ndarray, upper: bool) -> np.ndarray:
    """Binary search of all keys at once in sorted suffixes: how many suffixes
    sort below each key (``upper``: below or starting with it)."""
    low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(rows), np.int64)
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        suffix, key = rows[middle], keys[open_]
        differ = (suffix != key) & (np.arange(rows.shape[1]) < length[open_, None])
        first = differ.argmax(axis=1)
        one = np.arange(len(open_))
        less = np.where(differ[one, first], suffix[one, first] < key[one, first], upper)
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    return low


def _shard_matches(words: np.ndarray, first: np.ndarray, test: TestSuffixes):
    """(document, its word, item suffix, words matched) for every place in this
    shard where a window occurs."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[row + 1]
    pick = _among(words, test.lone)
    pick[:-1] |= _among(_pair(words[:-1], words[1:]), test.pairs)
    suffix = np.flatnonzero(pick)
    rows = _prefixes(words, suffix, end[suffix], test.window)
    order = np.lexsort(rows.T[::-1])  # the shard's suffix array, as deep as a window
    suffix, rows = suffix[order], rows[order]
    keys = _prefixes(test.words, test.start, test.start + test.length, test.window)
    low = _below(rows, keys, test.length, upper=False)
    high = _below(rows, keys, test.length, upper=True)
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    place = suffix[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]]
    inside = place + test.length[which] <= end[place]
    which, place = which[inside], place[inside]
    matched = test.length[which].copy()
    growing = np.arange(len(which))
    while growing.size:  # follow each match to its end
        a = place[growing] + matched[growing]
        b = test.start[which[growing]] + matched[growing]
        more = (a < end[place[growing]]) & (b < test.item_end[test.item[which[growing]]])
        growing, a, b = growing[more], a[more], b[more]
        growing = growing[words[a] == test.words[b]]
        matched[growing] += 1
    return row[place], place - first[row[place]], which, matched


def _items_in_blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[tuple[list, bool]]:
    """The benchmark's items a block at a time, and whether it is the last."""
    items = benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t")) \
        .where("i is not null and t is not null")
    total = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("i"), F.lit(blocks)) == block).orderBy("i", "t").collect(), block == blocks - 1


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text",
                   window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What each document shares with the benchmark.

    One row for each row of ``docs``: its id, ``n_words``, ``n_hit`` (words
    inside windows), ``item_ids`` (sorted), ``longest_match`` (words of the
    longest verbatim match; 0 without one) with ``longest_item`` and
    ``longest_start`` (the word it starts at; of several, the first by place,
    then by item).  Null or empty texts have no words and no hits; items with
    a null id or text count as absent.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    for block, last in _items_in_blocks(benchmark, item_id, item_text, block_bytes):
        test = TestSuffixes([r.i for r in block], [r.t for r in block], window_words)
        source = source.mapInArrow(_scan(test, last), f"doc {kind}, {_FOUND}" + ("" if last else ", text string, hit binary"))
        if not last:  # written before the next block is collected, so that the driver need not hold them all
            source = materialize(source)
    return source.withColumnRenamed("doc", doc_id)


def _scan(test: TestSuffixes, last: bool):
    """The task over one block of the benchmark.  Between blocks, rows carry
    their text and one bit for each word hit so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.to_pylist() if "hit" in batch.schema.names else None
            texts, out, masks = batch.column(batch.schema.get_field_index("text")), [], []
            for s in slices(texts):
                start, end, first = s.words(ALPHANUMERIC)
                words = Fingerprints(s.data, FOLDED_BYTE_VALUES).spans(start, end)
                row, place, which, matched = _shard_matches(words, first, test)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, first[row] + place, 1)
                np.add.at(edges, first[row] + place + test.length[which], -1)
                hit = np.cumsum(edges)[:-1] > 0
                by_row = np.lexsort((test.item[which], place, -matched, row))
                cuts = np.searchsorted(row[by_row], np.arange(s.rows + 1))
                for r in range(s.rows):
                    own = by_row[cuts[r]:cuts[r + 1]]
                    ids = {test.ids[i] for i in np.unique(test.item[which[own]])}
                    best = (int(matched[own[0]]), test.ids[test.item[which[own[0]]]], int(place[own[0]])) \
                        if len(own) else (0, None, None)
                    mask = hit[first[r]:first[r + 1]]
                    if before:
                        old = before[s.first + r]
                        mask = mask | np.unpackbits(np.frombuffer(old["hit"], np.uint8), count=len(mask)).astype(bool)
                        ids |= set(old["item_ids"])
                        if best[0] <= old["longest_match"]:
                            best = (old["longest_match"], old["longest_item"], old["longest_start"])
                    out.append((len(mask), int(mask.sum()), sorted(ids), *best))
                    if not last:
                        masks.append(np.packbits(mask).tobytes())
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * len(kinds), kinds)]
            names = ["doc", "n_words", "n_hit", "item_ids", "longest_match", "longest_item", "longest_start"]
            if not last:
                columns += [texts, pa.array(masks, pa.binary())]
                names += ["text", "hit"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)
    return run


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                        text: str = "text", **options) -> DataFrame:
    """The documents without any window of the benchmark, columns as they came.

    A document is judged by its id and text, so rows without an id are judged
    by their text alone.
    """
    key = F.xxhash64(doc_id, text)
    keyed = docs.withColumn(_KEY, key)
    hits = benchmark_hits(keyed, benchmark, _KEY, text, **options).where("n_hit > 0").select(_KEY).distinct()
    return keyed.join(hits, _KEY, "left_anti").drop(_KEY)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, items found."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "longest_item", "longest_start")
