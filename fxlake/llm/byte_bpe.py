"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

No token crosses the place between a visible character and a following space, because the
split pattern lets a space only start a piece.  Such places are where pre-tokenisation falls
into step again, wherever it began.  A long text is therefore cut into chunks that overlap; both
neighbours look for the first such place in the overlap, and the chunk before it ends
where the next one begins.  A text without such a place in every overlap stays whole.

Defined results: a null text encodes as an empty one; strings that look like special tokens
are ordinary text; rows with the same id keep their own results; other columns are carried on.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from fxlake.sources.tables import read_table

# the split pattern of these vocabularies
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
CACHED_PIECES = 400_000

_STEP = re.compile("[!-~] ")
_INNER_SPACE = re.compile(r"\s ")
_PIECE = re.compile(r"(?<=[!-~]) ")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file (.tiktoken) or a tokenizer description (.json)."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # these files write each byte as a printable character: itself, or the next one from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, file)}


class _Pieces(dict):
    """Encoded pieces by text; a missing one is encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]], lead: str):
        super().__init__()
        self.encode, self.lead = encode, lead

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = np.array(self.encode(self.lead + piece), np.uint32).tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts piece by piece, cut where a space follows a visible character."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.first = _Pieces(self.encoding.encode_ordinary, "")
        self.rest = _Pieces(self.encoding.encode_ordinary, " ")

    def __call__(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        pieces = _PIECE.split(text) if _INNER_SPACE.search(text) else text.split(" ")
        return self.first[pieces[0]] + b"".join(map(self.rest.__getitem__, pieces[1:]))


_encoders: dict[str, Encoder] = {}


def shared_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Gives tasks an encoder of the vocabulary in `path`, which only this process reads.

    Each Python worker builds it once.
    """
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(path))

    def get() -> Encoder:
        if path not in _encoders:
            _encoders[path] = Encoder(vocabulary.value)
        return _encoders[path]

    return get


def _chunks(text, size: int, overlap: int):
    """Array of (no, last, text): each chunk with the overlap that follows it."""
    cuts = F.when(F.length(text) > size, F.sequence(F.lit(1), F.floor((F.length(text) - 1) / size).cast("int")))
    steps = F.forall(cuts, lambda i: F.substring(text, i * size + 1, F.lit(overlap)).rlike(_STEP.pattern))
    whole = F.array(F.struct(F.lit(0).alias("no"), F.lit(True).alias("last"), text.alias("text")))
    cut = F.transform(
        F.concat(F.array(F.lit(0)), cuts),
        lambda i: F.struct(i.alias("no"), ((i + 1) * size >= F.length(text)).alias("last"),
                           F.substring(text, i * size + 1, F.lit(size + overlap)).alias("text")))
    return F.when(steps, cut).otherwise(whole)


def _own_part(no: int, last: bool, text: str, size: int) -> str:
    """The part of a chunk from the first step in it to the first step of the next one."""
    start = _STEP.search(text).start() + 1 if no else 0
    end = None if last else _STEP.search(text, size).start() + 1
    return text[start:end]


def _encode_batches(get: Callable[[], Encoder], size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get()
        for batch in batches:
            parts = zip(*(batch[c].to_pylist() for c in ("no", "last", "text")), strict=True)
            ids = [encode(_own_part(no, last, text, size)) for no, last, text in parts]
            yield pa.record_batch([*batch.columns[:-1], pa.array(ids, pa.binary())], [*batch.schema.names[:-1], "ids"])

    return run


def encode_texts(docs: DataFrame, vocabulary: str, *, key: str = "doc_id", text: str = "text",
                 chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(key, ids) of every row: the token ids as little-endian unsigned 32-bit integers.

    Only the chunks of long texts are shuffled, to be joined in order.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), body.alias("body"))
    kind = dict(docs.dtypes)[key]
    encode = _encode_batches(shared_encoder(docs.sparkSession, vocabulary), chunk_chars)
    short = (
        rows.where(F.length("body") <= chunk_chars)
        .select("key", F.lit(0).alias("no"), F.lit(True).alias("last"), F.col("body").alias("text"))
        .mapInArrow(encode, f"key {kind}, no int, last boolean, ids binary").select("key", "ids")
    )
    # rows that share a key stay apart by their place in the scan and their text
    chunks = (
        rows.where(F.length("body") > chunk_chars)
        .withColumn("row", F.struct(F.monotonically_increasing_id().alias("at"), F.xxhash64("body").alias("hash")))
        .select("key", "row", F.explode(_chunks(F.col("body"), chunk_chars, overlap)).alias("c"))
        .select("key", "row", "c.no", "c.last", "c.text").repartition("key", "row", "no")
        .mapInArrow(encode, f"key {kind}, row struct<at: bigint, hash: bigint>, no int, last boolean, ids binary")
    )
    joined = (
        chunks.groupBy("key", "row").agg(F.sort_array(F.collect_list(F.struct("no", "ids"))).alias("c"))
        .select("key", F.aggregate("c", F.lit(b""), lambda done, c: F.concat(done, c["ids"])).alias("ids"))
    )
    return short.unionByName(joined).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, vocabulary: str, *, ids: str = "ids") -> DataFrame:
    """`encoded` with the column `decoded`: the bytes of its tokens, one after another."""
    tokens = encoded.sparkSession.sparkContext.broadcast(
        [token for token, _ in sorted(read_vocabulary(vocabulary).items(), key=lambda item: item[1])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(x, np.uint32).tolist())) for x in batch[ids].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the decoded bytes."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, folder, "documents", "doc_id", "text"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
