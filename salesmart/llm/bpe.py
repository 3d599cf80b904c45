"""Byte-level BPE encoding and decoding with matrices of token ids.

A text is cut into pieces by the tokenizer's split pattern. Pieces not seen
before in a task are grouped by length into padded matrices. In each round
every row merges its leftmost pair of lowest rank, looked up in a hash table,
and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import map_texts, parts

NONE = np.int32(2**31 - 1)
#: Longer pieces merge one pair at a time from a heap, as a matrix row would take quadratic time.
WIDEST = 256
#: Characters or tokens of a batch worked on at a time: a piece or an index takes many times its text's size.
AT_ONCE = 1 << 19
#: Pieces remembered in a task; beyond it the memory starts anew.
REMEMBERED = 300_000
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairRanks:
    """Ranks of mergeable pairs of ids in an open-addressing hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        keys = np.fromiter(pairs, np.uint64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = max(4, int(2 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        slot = self._slot(keys)
        while keys.size:
            free = self.keys[slot] == np.uint64(2**64 - 1)
            _, first = np.unique(np.where(free, slot, -1 - np.arange(slot.size)), return_index=True)
            put = first[free[first]]
            self.keys[slot[put]], self.values[slot[put]] = keys[put], values[put]
            rest = np.ones(keys.size, bool)
            rest[put] = False
            keys, values, slot = keys[rest], values[rest], (slot[rest] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NONE where it doesn't merge; negative ids are padding."""
        out = np.full(left.shape, NONE, np.int32)
        at = np.flatnonzero((right >= 0).ravel())
        keys = (left.ravel()[at].astype(np.uint64) << np.uint64(32)) | right.ravel()[at].astype(np.uint64)
        slot, flat = self._slot(keys), out.reshape(-1)
        while at.size:
            there = self.keys[slot]
            same = there == keys
            flat[at[same]] = self.values[slot[same]]
            on = ~same & (there != np.uint64(2**64 - 1))
            at, keys, slot = at[on], keys[on], (slot[on] + 1) & ((1 << self.bits) - 1)
        return out


class Encoder:
    """Ids of texts, equal to merging each piece by rank, lowest and leftmost first."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.pairs, self.split = ranks, PairRanks(ranks), regex.compile(split)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.start, self.length, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        groups: list[list[str]] = [[]]
        size = 0
        for text in texts:
            if size > AT_ONCE:
                groups.append([])
                size = 0
            groups[-1].append(text)
            size += len(text)
        ids, counts = zip(*map(self._encode, groups), strict=True)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self.split.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        self._learn([p for p in set(chain.from_iterable(pieces)) if p not in self.known])
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), np.int64)
        lengths = self.length[codes]
        before = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.pool[np.repeat(self.start[codes] - before[:-1], lengths) + np.arange(before[-1])]
        ends = np.cumsum([len(p) for p in pieces], dtype=np.int64) if pieces else np.zeros(0, np.int64)
        return ids, np.diff(before[ends], prepend=0)

    def _learn(self, pieces: list[str]) -> None:
        if not pieces:
            return
        raw = [p.encode() for p in pieces]
        found: list[np.ndarray | None] = [np.array([self.ranks[r]], np.int32) if r in self.ranks else None for r in raw]
        rest = sorted((i for i, ids in enumerate(found) if ids is None), key=lambda i: len(raw[i]))
        at = 0
        while at < len(rest):
            width = 1 << (len(raw[rest[at]]) - 1).bit_length()
            if width > WIDEST:
                found[rest[at]] = self._merge_long(raw[rest[at]])
                at += 1
                continue
            group = []
            while at < len(rest) and len(raw[rest[at]]) <= width and len(group) * width < 1 << 19:
                group.append(rest[at])
                at += 1
            for i, ids in zip(group, self._merge_rows([raw[i] for i in group], width), strict=True):
                found[i] = ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = self.pool.size + np.cumsum(lengths) - lengths
        self.known.update(zip(pieces, range(self.start.size, self.start.size + len(pieces)), strict=True))
        self.start, self.length = np.concatenate((self.start, starts)), np.concatenate((self.length, lengths))
        self.pool = np.concatenate((self.pool, *found))

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < length[:, None], self.byte_ids[flat], np.int32(-1))
        out: list[np.ndarray] = [ids[0]] * len(pieces)
        row = np.arange(len(pieces))
        while row.size:
            ranks = self.pairs(ids[:, :-1], ids[:, 1:]) if ids.shape[1] > 1 else np.full((row.size, 1), NONE)
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(row.size), best]
            done = rank == NONE
            for i, final in zip(row[done], ids[done], strict=True):
                out[i] = final[final >= 0]
            ids, row, best, rank = ids[~done], row[~done], best[~done], rank[~done]
            each = np.arange(row.size)
            ids[each, best] = rank
            stay = np.ones(ids.shape, bool)
            stay[each, best + 1] = False
            ids = ids[stay].reshape(row.size, -1) if row.size else ids
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (rank := self.ranks.get(parts[i] + parts[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, len(parts[i]) + len(parts[after[i]])))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, size = heapq.heappop(heap)
            if parts[i] is None or after[i] >= len(parts) or len(parts[i]) + len(parts[after[i]]) != size:
                continue
            j = after[i]
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ranks[p] for p in parts if p is not None], np.int32)


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, without special tokens. An empty text has none."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encoder = Encoder(shared.value)

        def run(texts: list[bytes]) -> list[pa.Array]:
            ids, counts = encoder.encode([t.decode() for t in texts])
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))]

        return run

    return map_texts(df, text, "ids array<int>", start, keep)


class Decoder:
    """Bytes that token ids stand for."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        self.index = np.full(max(ranks.values()) + 1, -1, np.int64)
        self.index[[ranks[t] for t in tokens]] = np.arange(len(tokens))
        self.size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.first, self.pool = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All bytes in a row, and where each id's bytes begin, with the end."""
        bound = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(self.size[self.index[ids]], out=bound[1:])
        data = np.empty(bound[-1], np.uint8)
        for at in range(0, len(ids), AT_ONCE):
            token = self.index[ids[at : at + AT_ONCE]]
            start = bound[at : at + len(token)]
            size = self.size[token]
            end = start[-1] + size[-1]
            data[start[0] : end] = self.pool[np.repeat(self.first[token] - start, size) + np.arange(start[0], end)]
        return data, bound


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ids stand for. Null ids give none."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    source = df.drop("decoded")
    schema = source.withColumn("decoded", F.lit(b"")).schema
    at = source.columns.index(ids)

    def run(batches):
        decoder = Decoder(shared.value)
        for batch in batches:
            for part in parts(batch, at):
                lists = part.column(at)
                data, bound = decoder.decode(lists.flatten().to_numpy(zero_copy_only=False))
                offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                decoded = pa.BinaryArray.from_buffers(
                    pa.binary(), len(lists), [None, pa.py_buffer(bound[offsets].astype(np.int32)), pa.py_buffer(data)]
                )
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], schema.names)

    return source.mapInArrow(run, schema)
