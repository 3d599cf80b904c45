"""Questions about hashed word sequences, asked by chunks of documents and answered by hash buckets.

Corpus statistics need every word sequence of every document to meet its equals.
Documents are dealt into chunks of bounded size. A chunk sends each bucket one
packed row with the distinct hashes it holds, and gets one row back. So repeats
within a chunk are combined before the shuffle, and a sequence that is frequent
everywhere costs its bucket one entry for each chunk, not for each document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import filled

CHUNK_BYTES = 8 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def in_chunks(df: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """The rows with their number of a chunk, ``_chunk``, and how many chunks there are.

    Rows are dealt by a hash, so a chunk holds about CHUNK_BYTES of text, or
    one text if that is larger. Null texts become empty.
    """
    spark = df.sparkSession
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(math.ceil(total / CHUNK_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.withColumn(text, filled(text)).withColumn("_chunk", F.pmod(F.xxhash64(doc_id, text), F.lit(chunks)).cast("int")), chunks


@dataclass(frozen=True)
class Words:
    """Words of some texts: for each its number in ``hashes``, the distinct words' XXH64; text i has ids[ends[i-1]:ends[i]]."""

    ids: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, lower: bool = False) -> Words:
        one = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        one = one.cast(pa.large_string())
        lists = pc.ascii_split_whitespace(pc.ascii_lower(one) if lower else one)
        coded = lists.flatten().dictionary_encode()
        coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
        distinct, ids = coded.dictionary.cast(pa.large_binary()), coded.indices.to_numpy()
        text = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        bounds = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset : distinct.offset + len(distinct) + 1].tolist()
        data = distinct.buffers()[2].to_pybytes() if len(distinct) and distinct.buffers()[2] else b""
        hashes = np.fromiter((xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)), np.uint64)
        full = np.diff(np.array(bounds if len(distinct) else [0]))[ids] > 0 if ids.size else np.zeros(0, bool)
        before = np.concatenate(([0], np.cumsum(full)))
        return cls(ids[full].astype(np.int64), hashes, np.diff(before[text]))

    def rolled(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows of so many words within one text: their hashes, first words' positions and texts."""
        hashes = self.hashes[self.ids] if self.ids.size else np.zeros(0, np.uint64)
        of = np.repeat(np.arange(self.counts.size), self.counts)
        ends = np.cumsum(self.counts)
        at = np.flatnonzero(ends[of] - np.arange(of.size) >= width) if of.size else np.zeros(0, np.int64)
        made = np.zeros(max(0, hashes.size - width + 1), np.uint64)
        for i in range(width):
            made = made * MIX + hashes[i : i + made.size]
        made ^= made >> np.uint64(31)
        return (made[at] * MIX), at, of[at]


def pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of unsigned 64-bit integers, byte plane by byte plane: sorted ones then compress well."""
    return np.ascontiguousarray(values.astype("<u8", copy=False)).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """What ``pack`` was given, without the higher bytes."""
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


class Buckets:
    """Equal ranges of the 64-bit hashes, so that sorted hashes lie bucket by bucket."""

    def __init__(self, number: int):
        self.number = number
        self.lows = np.array([-(-b * 2**64 // number) for b in range(number)], np.uint64)

    def cuts(self, hashes: np.ndarray) -> np.ndarray:
        """Where each bucket begins in sorted hashes, and the end."""
        return np.append(np.searchsorted(hashes, self.lows), hashes.size)

    def short(self, hashes: np.ndarray, bits: int) -> np.ndarray:
        """The leading ``bits`` of where each hash lies in its bucket, in the same order."""
        low = self.lows[np.searchsorted(self.lows, hashes, "right") - 1]
        return (hashes - low) >> np.uint64(max(0, 65 - self.number.bit_length() - bits))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's bucket."""
        return np.searchsorted(self.lows, hashes, "right") - 1


def starts(values: np.ndarray) -> np.ndarray:
    """Where each distinct value begins in sorted values."""
    return np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0)
