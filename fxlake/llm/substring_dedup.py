"""Removal of long passages that an earlier document holds already.

A passage is a run of at least `size` words.  Each word is removed that lies in a window of `size`
words whose sequence also starts in a document with a smaller doc_id.

Such words are found with suffix automata of the earlier documents, which give the longest run of
words that ends at each place of a text and that an earlier document holds.  To stream every
document past an automaton of every other would be work in the square of the corpus.  So each
window is filed under the least hash of the short runs in it.  Neighbouring windows mostly share
that run, and equal windows always do, so a document falls into stretches of some twenty windows,
and only stretches with the same key can share a passage:

1. of equal stretches, all but that of the earliest document are removed at once, so a passage
   that a third of all documents share is one row from each task;
2. the different stretches of a key stream, by doc_id, past an automaton of those before them;
3. where a key has more of them than an automaton may hold, its stretches are cut into their
   windows, and equal windows are found by their hash.

Defined results: a null text has no words; windows are judged on the input, not on what is left;
rows with the same doc_id don't remove each other's words, and each text of them is judged by itself; a row without a doc_id stays whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.llm.suffix_automaton import SuffixAutomaton
from fxlake.llm.words import Words, run_hashes, words_of
from fxlake.sources.tables import read_table
from fxlake.sources.workspace import materialise

PASSAGE_WORDS = 50
KEY_WORDS = 10
AUTOMATON_WORDS = 100_000
"""Words that one automaton may hold, about 1 KB of memory each."""


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each `width` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _stretches(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Row, key, first word, number of windows and hash of each stretch of windows with one key."""
    starts, _ = words.windows(size)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    n = len(words.hashes)
    at = np.arange(n - KEY_WORDS + 1)
    least = _sliding_least(run_hashes(words.hashes, at, at + KEY_WORDS), size - KEY_WORDS + 1)[starts]
    row = words.row[starts]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (row[1:] != row[:-1])])
    count = np.diff(np.r_[new, len(starts)])
    first = starts[new]
    hashes = run_hashes(words.hashes, first, first + count + size - 1)
    return row[new], least[new].view(np.int64), first - words.offsets[row[new]], count, hashes.view(np.int64)


def _with_version(docs: DataFrame) -> DataFrame:
    """doc_id, text and `version`, which tells apart different texts with the same doc_id."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("version"))


def _stretch_table(docs: DataFrame, size: int) -> DataFrame:
    names = ["doc_id", "version", "key", "first", "windows", "wording"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                row, key, first, count, hashes = _stretches(words, size)
                owner = [batch[c].take(pa.array(row + words.first)) for c in names[:2]]
                yield pa.record_batch([*owner, key, first.astype(np.int32), count.astype(np.int32), hashes], names)

    return _with_version(docs).where("doc_id is not null and text is not null").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, version long, key long, first int, windows int, wording long")


def _stretch_words(docs: DataFrame, stretches: DataFrame, size: int) -> DataFrame:
    """Each of `stretches` (doc_id, version, key, crowded, first, windows) with the hashes of its words."""
    names = ["doc_id", "version", "key", "crowded", "first", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                wanted = batch["stretches"].slice(words.first, words.rows)
                row = np.repeat(np.arange(words.rows), pc.list_value_length(wanted))
                key, crowded, first, windows = (pc.struct_field(wanted.flatten(), i) for i in range(4))
                length = windows.to_numpy() + size - 1
                ends = np.r_[0, np.cumsum(length)]
                at = np.arange(ends[-1]) + np.repeat(first.to_numpy() + words.offsets[row] - ends[:-1], length)
                owner = [batch[c].take(pa.array(row + words.first)) for c in names[:2]]
                yield pa.record_batch([*owner, key, crowded, first, pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(words.hashes[at].view(np.int64)))], names)

    wanted = stretches.groupBy("doc_id", "version").agg(F.collect_set(F.struct("key", "crowded", "first", "windows")).alias("stretches"))
    return _with_version(docs).where("text is not null").join(wanted, ["doc_id", "version"]).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, version long, key long, crowded boolean, first int, words array<long>")


def _matched_spans(stretches: DataFrame, size: int) -> DataFrame:
    """(doc_id, version, first, n) of what an earlier stretch with the same key holds, found with an automaton for each key."""
    names = ["doc_id", "version", "first", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = doc_id = None
        earlier, same = SuffixAutomaton(), {}
        for batch in batches:
            ends = np.r_[0, np.cumsum(pc.list_value_length(batch["words"]))]
            hashes = batch["words"].flatten().to_numpy()
            rows, found = [], []
            for i, owner in enumerate(zip(batch["key"].to_pylist(), batch["doc_id"].to_pylist(), strict=True)):
                if owner[0] != key:
                    earlier, same = SuffixAutomaton(), {}
                elif owner[1] != doc_id:
                    for text in same.values():
                        earlier.add(text)
                    same = {}
                key, doc_id = owner
                part = hashes[ends[i] : ends[i + 1]]
                text = same.setdefault(part.tobytes(), part.tolist())
                spans = earlier.spans(text, size)
                rows += [i] * len(spans)
                found += spans
            first, n = np.array(found, np.int32).reshape(-1, 2).T
            at = pa.array(rows, pa.int64())
            yield pa.record_batch(
                [batch["doc_id"].take(at), batch["version"].take(at), pc.add(batch["first"].take(at), pa.array(first)), pa.array(n)], names)

    return stretches.repartition("key").sortWithinPartitions("key", "doc_id").select("key", "doc_id", "version", "first", "words").mapInArrow(
        run, f"doc_id {dict(stretches.dtypes)['doc_id']}, version long, first int, n int")


def _equal_windows(stretches: DataFrame, size: int) -> DataFrame:
    """(doc_id, version, first, n) of each window that also starts in an earlier one of `stretches`."""
    hashes = F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: F.xxhash64(F.slice("words", i, size)))
    windows = stretches.select("doc_id", "version", "first", F.posexplode(hashes).alias("place", "window"))
    earliest = materialise(windows.groupBy("window").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where(
        "holder < last").select("window", "holder"), "shared-windows")
    return windows.join(earliest, "window").where("doc_id > holder").select(
        "doc_id", "version", (F.col("first") + F.col("place")).alias("first"), F.lit(size).alias("n"))


def repeated_spans(docs: DataFrame, size: int = PASSAGE_WORDS, automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """(doc_id, version, spans) of the documents that repeat a passage of an earlier one.

    A span is (first, n): n words from word `first` on, counted from 0.  Spans may overlap.
    """
    stretches = _stretch_table(docs, size)
    shared = stretches.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key")
    stretches = materialise(stretches.join(shared, "key", "left_semi"), "shared-stretches")
    holders = stretches.groupBy("key", "wording").agg(F.min("doc_id").alias("holder"), F.max("windows").alias("windows"))
    several = holders.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.col("windows") + size - 1).alias("words")).where("n > 1").select(
        "key", (F.col("words") > automaton_words).alias("crowded"))
    judged = stretches.join(holders.drop("windows").join(several, "key", "left"), ["key", "wording"])
    whole = judged.where("doc_id > holder").select(
        "doc_id", "version", "first", (F.col("windows") + size - 1).alias("n"))
    different = materialise(_stretch_words(docs, judged.where("doc_id = holder and crowded is not null"), size), "different-stretches")
    return (
        whole.unionByName(_matched_spans(different.where("not crowded"), size)).unionByName(_equal_windows(different.where("crowded"), size))
        .groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "n")).alias("spans")))


def _kept(words: Words, row: int, spans: list[dict]) -> np.ndarray:
    """Which words of a row no span covers."""
    n = int(words.offsets[row + 1] - words.offsets[row])
    edge = np.zeros(n + 1, np.int64)
    first = np.minimum(np.array([s["first"] for s in spans], np.int64), n)
    last = np.minimum(first + np.array([s["n"] for s in spans], np.int64), n)
    np.add.at(edge, first, 1)
    np.add.at(edge, last, -1)
    return np.cumsum(edge[:-1]) == 0


def remove_repeats(docs: DataFrame, size: int = PASSAGE_WORDS, report: str = "repeats") -> DataFrame:
    """`docs` without the repeated words, and a column `report` (n_words, n_removed, kept_sha256).

    A column of `docs` with that name is replaced.  A text that loses words comes back as its other words, with the white space that stood before
    each.  The digest is of the kept words joined by single spaces.
    """
    counts = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given, spans, texts, repeats = batch["text"], batch[report], [], []
            for words in words_of(given):
                data = words.data.tobytes()
                for row in range(words.rows):
                    a, b = words.offsets[row], words.offsets[row + 1]
                    starts, ends = words.starts[a:b], words.ends[a:b]
                    text, found = given[words.first + row].as_py(), spans[words.first + row].as_py()
                    if found:
                        keep = _kept(words, row, found)
                        before = np.r_[starts[:1], ends[:-1]][keep].tolist()
                        text = b"".join(data[i:j] for i, j in zip(before, ends[keep].tolist(), strict=True)).decode()
                        starts, ends = starts[keep], ends[keep]
                    texts.append(text)
                    joined = b" ".join([data[i:j] for i, j in zip(starts.tolist(), ends.tolist(), strict=True)])
                    repeats.append((int(b - a), int(b - a) - len(starts), hashlib.sha256(joined).hexdigest()))
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns |= {"text": pa.array(texts, pa.string()), report: pa.array(repeats, counts)}
            yield pa.record_batch(list(columns.values()), list(columns))

    docs = docs.drop(report)
    spans = repeated_spans(docs, size).alias("found")
    same = (F.col("d.doc_id") == F.col("found.doc_id")) & (F.xxhash64("d.text") == F.col("found.version"))
    kind = T.StructType().add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    return docs.alias("d").join(spans, same, "left").select("d.*", F.col("found.spans").alias(report)).mapInArrow(
        run, T.StructType([*docs.schema, T.StructField(report, kind)]))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of the words left."""
    return remove_repeats(read_table(spark, folder, "documents", "doc_id", "text")).select("doc_id", "repeats.*")
