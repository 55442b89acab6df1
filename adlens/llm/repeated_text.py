"""Bytes covered by long strings that occur more than once in the corpus.

A suffix array of the whole corpus would show such strings as neighbours with
long common prefixes.  It need not be built in full: as in difference-cover
suffix sorting, a sample of suffixes is named and sorted first, chosen so that
any two equal strings of ``length`` bytes hold a sampled position at the same
offset, and the others are settled through the sampled one that they hold.

* **Sample.**  Of every ``length / 2`` neighbouring positions the one whose
  next bytes have the least fingerprint is sampled (for 400 bytes about one
  position in 100).  Each start of a string belongs to the first such position after it.
* **Name and sort.**  A sampled suffix is named by the bytes that all strings
  of its starts have in common.  Names found once cannot repeat and drop out.
* **Recurse.**  Starts with one sampled position form a range.  If the bytes
  around a whole range occur twice, all of its strings repeat.  Ranges that
  share a name but not their surroundings lie at the edges of repeated
  passages; they are cut into blocks of ``BLOCK`` starts and named again.
* **Merge the rest.**  Starts in blocks that are still open are compared one by
  one, by name and remaining bytes.

Every step groups small rows by name.  Equal ranges count together before
they are compared, so a passage with thousands of copies is one row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.text_arrays import SLICE_BYTES, Fingerprints, mix, signed, slices
from adlens.session import stored
from adlens.sources.tables import read_table

LENGTH = 400
SAMPLE_BYTES = 12
BLOCK = 16
_KEY, _STARTS = "__text_key", "__repeated_starts"


def _least_ahead(values: np.ndarray, window: int) -> np.ndarray:
    """The least of each ``window`` neighbours, by where they begin."""
    least, width = values, 1
    while width * 2 <= window:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    rest = window - width
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def sampled_ranges(data: np.ndarray, end: np.ndarray, length: int, window: int):
    """(first start, last start, sampled position) of each range of starts;
    ``end`` has for each byte where its text ends."""
    starts = len(data) - length + 1
    if starts <= 0:
        return (np.zeros(0, np.int64),) * 3
    place = np.arange(len(data) - SAMPLE_BYTES + 1)
    prints = Fingerprints(data).spans(place, place + SAMPLE_BYTES)
    order = (prints & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    sampled = (_least_ahead(order, window)[:starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = place[:starts]
    whole = start + length <= end[:starts]
    new = np.ones(starts, bool)
    new[1:] = (sampled[1:] != sampled[:-1]) | (end[1:starts] != end[:starts - 1])
    first = start[new & whole]
    group = np.cumsum(new)[whole]
    last = start[whole][np.r_[group[1:] != group[:-1], True]] if len(group) else first
    return first, last, sampled[first]


def _name_ranges(length: int, window: int):
    """Tasks that list every text's ranges with their names."""
    def run(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for s in slices(batch.column(1)):
                end = np.repeat(s.offsets[1:], np.diff(s.offsets))
                for at in range(0, len(s.data), SLICE_BYTES):  # long texts piece by piece
                    piece = s.data[at:at + SLICE_BYTES + length - 1]
                    first, last, sampled = sampled_ranges(piece, end[at:at + len(piece)] - at, length, window)
                    prints = Fingerprints(piece)
                    name = prints.spans(sampled, sampled + length - window + 1)
                    around = mix(prints.spans(first, last + length) + (sampled - first).astype(np.uint64))
                    row = np.searchsorted(s.offsets, first + at, "right") - 1
                    begin = first + at - s.offsets[row]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signed(name)), pa.array(signed(around)), pa.array(keys[s.first + row]), pa.array(begin),
                         pa.array((last - first).astype(np.int32)), pa.array((sampled - first).astype(np.int32))],
                        names=["name", "around", "key", "first", "more", "ahead"])
    return run


def _settle(rows: DataFrame, around: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split named rows into those that repeat as a whole and those, one of
    each kind, that share a name with rows of other surroundings."""
    names = stored(rows.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name"))
    shared = stored(rows.join(names, "name"))
    place = [c for c in rows.columns if c not in ("name", *around)]
    kinds = stored(shared.groupBy("name", *around).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*place)).alias("at")))
    whole = shared.join(kinds.where("n > 1").select("name", *around), ["name", *around])
    mixed = kinds.groupBy("name").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")) \
        .where("kinds > 1 and least = 1").select("name")
    return whole, kinds.join(stored(mixed), "name").select("name", *around, "at.*")


def _cut_into_blocks(length: int):
    """Tasks that cut open ranges into blocks of starts at the same distance
    from the sampled position.  A block is named by the bytes that its strings
    have in common; ``edges`` are the bytes before and after these."""
    def run(batches):
        for batch in batches:
            out = []
            for key, text, ranges in zip(*(batch.column(i) for i in range(3))):
                data, key = text.as_py().encode(), key.as_py()
                for r in ranges.as_py():
                    sampled = r["first"] + r["ahead"]
                    for block in range((r["ahead"] - r["more"]) // BLOCK, r["ahead"] // BLOCK + 1):
                        last = sampled - block * BLOCK
                        first = last - BLOCK + 1
                        name = hashlib.blake2b(data[last:first + length], digest_size=8).digest()
                        before = data[max(0, first):last].rjust(BLOCK - 1, b"\0")
                        after = data[first + length:last + length].ljust(BLOCK - 1, b"\0")
                        low, high = max(first, r["first"]), min(last, r["first"] + r["more"])
                        out.append((int.from_bytes(name, "little", signed=True), before + after,
                                    low - first, high - first, key, first))
            kinds = (pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 6, kinds)],
                                             names=["name", "edges", "low", "high", "key", "first"])
    return run


def repeated_starts(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, first, last): where strings of ``length`` bytes start that also
    start elsewhere in ``texts`` (key, text)."""
    ranges = texts.mapInArrow(_name_ranges(length, length // 2), "name long, around long, key long, first long, more int, ahead int")
    whole, open_ranges = _settle(ranges, ["around"])
    by_text = open_ranges.groupBy("key").agg(F.collect_list(F.struct("first", "more", "ahead")).alias("ranges"))
    blocks = texts.dropDuplicates(["key"]).join(by_text, "key").select("key", "text", "ranges") \
        .mapInArrow(_cut_into_blocks(length), "name long, edges binary, low int, high int, key long, first long")
    whole_blocks, open_blocks = _settle(stored(blocks), ["edges", "low", "high"])
    singles = stored(open_blocks.select("name", "edges", "key", "first", F.explode(F.sequence("low", "high")).alias("i")).select(
        "name", F.substring("edges", F.col("i") + 1, F.lit(BLOCK - 1)).alias("edge"), "i", "key", (F.col("first") + F.col("i")).alias("first")))
    twice = stored(singles.groupBy("name", "edge", "i").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return (whole.select("key", "first", (F.col("first") + F.col("more")).alias("last"))
            .unionByName(whole_blocks.select("key", (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last")))
            .unionByName(singles.join(twice, ["name", "edge", "i"]).select("key", "first", F.col("first").alias("last"))))


def _with_starts(docs: DataFrame, text: str, length: int) -> DataFrame:
    """``docs`` behind a column with the repeated starts of each text."""
    keyed = docs.withColumn(_KEY, F.xxhash64(text))
    texts = keyed.select(F.col(_KEY).alias("key"), F.col(text).alias("text")).where(F.octet_length("text") >= length)
    # Written out, so that Spark can split the join where many rows hold one text.
    starts = stored(repeated_starts(texts, length).groupBy(F.col("key").alias(_KEY))
                         .agg(F.collect_set(F.struct("first", "last")).alias(_STARTS)))
    return keyed.join(starts, _KEY, "left").select(_STARTS, *docs.columns)


def _covered(size: int, starts: pa.Scalar, length: int) -> np.ndarray:
    """Which of a text's bytes lie in a repeated string."""
    edges = np.zeros(size + 1, np.int64)
    if starts.is_valid:
        np.add.at(edges, starts.values.field(0).to_numpy(), 1)
        np.add.at(edges, starts.values.field(1).to_numpy() + length, -1)
    return np.cumsum(edges)[:-1] > 0


def without_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with the columns ``kept`` (binary: the text's UTF-8 bytes outside
    all repeated strings), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    runs), which replace columns of those names.

    Strings are judged on the input and never span two rows; repeated rows
    repeat each other.  A null text is empty.
    """
    found = _with_starts(docs.drop("kept", "n_bytes", "n_removed", "n_spans"), text, length)
    at = found.columns.index(text)

    def cut(batches):
        for batch in batches:
            out = []
            for value, starts in zip(batch.column(at), batch.column(0)):
                data = np.frombuffer((value.as_py() or "").encode(), np.uint8)
                gone = _covered(len(data), starts, length)
                runs = np.count_nonzero(gone[:1]) + np.count_nonzero(gone[1:] & ~gone[:-1])
                out.append((data[~gone].tobytes(), len(data), int(gone.sum()), runs))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            made = [pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], names=[
                *batch.schema.names[1:], "kept", "n_bytes", "n_removed", "n_spans"])

    number = F.lit(None).cast("long")
    return found.mapInArrow(cut, found.drop(_STARTS).select(
        "*", F.lit(None).cast("binary").alias("kept"), *[number.alias(c) for c in ("n_bytes", "n_removed", "n_spans")]).schema)


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut out of the text, other columns as they
    came.  Characters that a cut has split are left out as well; a null text
    stays null."""
    found = _with_starts(docs, text, length)
    at = found.columns.index(text)

    def cut(batches):
        for batch in batches:
            texts = []
            for value, starts in zip(batch.column(at), batch.column(0)):
                own = value.as_py()
                if starts.is_valid:
                    data = np.frombuffer(own.encode(), np.uint8)
                    own = data[~_covered(len(data), starts, length)].tobytes().decode(errors="ignore")
                texts.append(own)
            columns = batch.columns
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns[1:], names=batch.schema.names[1:])

    return found.mapInArrow(cut, docs.schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in strings of 400 bytes found
    elsewhere too, in how many runs, and a digest of the others."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
