"""Byte-pair encoding that encodes repeated passages once.

Texts are cut into chunks where a rolling hash of the last bytes says so, so
equal passages give equal chunks wherever they stand.  A chunk's ids are
reused for every later copy in the same task.  Cutting may change the ids
around a cut; they are repaired by encoding a window around each join again,
widened until it reaches places on both sides where no context can matter.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from maplens.llm.common import read_table, tokenizer_file
from maplens.llm.word_codes import byte_alphabet

# How a byte-level vocabulary splits text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A cut follows about one in CUT_MASK + 1 positions, at least LEAST_CHUNK bytes apart.
CUT_MASK, LEAST_CHUNK = 0x3FF, 256
# Bytes of ids and chunks remembered at a time in one task.
CACHE_BYTES = 96 << 20
# Between two letters a blank always starts a new token, and what stands on
# one side never changes the ids on the other.
STEADY = re.compile(rb"(?<=[A-Za-z]) (?=[A-Za-z])")
# The merging library gives up on much longer runs of white space than this.
LONG_BLANKS = re.compile(r"\s{20000}")


def cuts(data: bytes) -> list[int]:
    """Cut positions that depend only on the 16 bytes before each."""
    if len(data) <= LEAST_CHUNK:
        return []
    at = np.frombuffer(data, np.uint8)
    rolling = (at.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    factor = 0x85EBCA6B
    for width in (1, 2, 4, 8):
        rolling = rolling[:-width] * np.uint32(factor) + rolling[width:]
        factor = factor * factor & 0xFFFFFFFF
    found = np.flatnonzero((rolling >> np.uint32(12)) & np.uint32(CUT_MASK) == 0) + 16
    found = found[found < len(data)]
    found = found[(at[found] & 0xC0) != 0x80]  # never inside a character
    kept, last = [], 0
    for position in found.tolist():
        if position - last >= LEAST_CHUNK:
            kept.append(position)
            last = position
    return kept


class ChunkEncoder:
    """Encodes texts as the vocabulary's own library does, reusing chunks."""

    def __init__(self, vocabulary: str):
        spec, alphabet = json.loads(vocabulary), byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._vocabulary, self._own = vocabulary, None
        self._chunks: dict[bytes, tuple[bytes, np.ndarray, bytes]] = {}
        self._size = 0
        self.reused = 0

    def _ids(self, data: bytes) -> np.ndarray:
        return np.array(self._encoding.encode(data.decode(), allowed_special="all"), np.int32)

    def _chunk(self, data: bytes) -> tuple[bytes, np.ndarray, bytes] | None:
        """Text before the first steady place, ids up to the last one, and the text after it."""
        known = self._chunks.get(data)
        if known is not None:
            self.reused += 1
            return known
        first = STEADY.search(data)
        if first is None:
            return None
        last = first.start()
        for reach in (64, 1024, len(data)):
            if places := [m.start() for m in STEADY.finditer(data, max(last, len(data) - reach))]:
                last = places[-1]
                break
        known = data[: first.start()], self._ids(data[first.start() : last]), data[last:]
        size = len(data) + known[1].nbytes + 200
        if self._size + size > CACHE_BYTES:
            self._chunks.clear()
            self._size = 0
        self._chunks[data] = known
        self._size += size
        return known

    def encode(self, text: str) -> np.ndarray:
        if LONG_BLANKS.search(text):
            self._own = self._own or Tokenizer.from_str(self._vocabulary)
            return np.array(self._own.encode(text, add_special_tokens=False).ids, np.int32)
        data = text.encode()
        places = [0, *cuts(data), len(data)]
        ids, join = [], b""
        for start, end in zip(places, places[1:]):
            chunk = self._chunk(data[start:end])
            if chunk is None:  # no steady place: the join grows over the whole chunk
                join += data[start:end]
                continue
            ids += [self._ids(join + chunk[0]), chunk[1]]
            join = chunk[2]
        ids.append(self._ids(join))
        return np.concatenate(ids)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace the text column by its token ids, an array of ints.

    NULL and empty texts give no ids.  Other columns are kept, except one
    that is already named like the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    carried = [c for c in docs.columns if c not in (text_col, ids_col)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(shared.value)
        for batch in batches:
            found = [encoder.encode(t.as_py() or "") for t in batch.column(len(carried))]
            if found:
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*carried, ids_col])

    schema = T.StructType([*(docs.schema[c] for c in carried), T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    return docs.select(*carried, F.col(text_col).alias("_text")).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of the token ids, special tokens included.

    No ids give an empty text.  A column named like the text is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    carried = [c for c in encoded.columns if c not in (text_col, ids_col)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, alphabet = json.loads(shared.value), byte_alphabet()
        tokens = {i: bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        for batch in batches:
            texts = [
                b"".join(map(tokens.__getitem__, ids.values.to_pylist() if ids.is_valid else ())).decode(errors="replace")
                for ids in batch.column(len(carried))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*carried, ids_col, text_col])

    schema = T.StructType([*(encoded.schema[c] for c in [*carried, ids_col]), T.StructField(text_col, T.StringType())])
    return encoded.select(*carried, ids_col).mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.json").decode()
    encoded = encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
