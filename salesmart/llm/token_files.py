"""Token ids of documents in ORC files, in the order of the document ids.

ORC packs the ids with its integer run-length encoding and keeps row indexes
and a Bloom filter on the document id. Readers split files by stripes, and a
filter on ``doc_id`` skips files, stripes and row groups by this metadata.
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.texts import filled

#: Words that a worker remembers; beyond it those used once since the last time are forgotten.
REMEMBERED = 500_000
#: Characters of the texts that are put together at once.
PORTION = 1_000_000
#: Longest runs of letters (in bytes) and of closing marks that are merged in matrices.
WIDEST, MARKS = 32, 8
NONE = np.int32(2**31 - 1)


class Codes(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones themselves, others from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


class WordEncoder:
    """Ids of texts by a tokenizer that never joins characters across blanks.

    Words repeat far more often than texts, so each distinct word between
    blanks is encoded once and remembered. New words of Latin letters, which
    the tokenizer only lower-cases, are merged together in matrices, each row
    its leftmost pair of lowest rank in every round. All others go through the
    tokenizer itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        model = json.loads(definition)["model"]
        vocab = model["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + model["end_of_word_suffix"]] for c in letters], np.int32)
        self.codes, self.uses = Codes(), np.zeros(0, np.int64)
        self.start, self.length, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _gather(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and where each begins; the last entry is the end."""
        lengths = self.length[codes]
        before = np.concatenate(([0], np.cumsum(lengths)))
        return self.pool[np.repeat(self.start[codes] - before[:-1], lengths) + np.arange(before[-1])], before

    def _forget(self) -> None:
        """Keep the words used more than once lately, or none if these are too many themselves."""
        kept = np.flatnonzero(self.uses > 1)
        kept = kept[: 0 if 2 * len(kept) > REMEMBERED else None]
        words = list(self.codes)
        self.codes = Codes(zip([words[i] for i in kept.tolist()], range(len(kept)), strict=True))
        self.pool, before = self._gather(kept)
        self.start, self.length, self.uses = before[:-1], self.length[kept], np.zeros(len(kept), np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, NONE where it has none; negative ids are padding."""
        wanted = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NONE)

    def _merge(self, words: list[bytes], width: int) -> np.ndarray:
        """One row of ids for each word, filled up with -1."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        place = np.arange(width)
        ids = np.where(place < length[:, None] - 1, self.inner[raw], np.where(place == length[:, None] - 1, self.last[raw], np.int32(-1)))
        out, row, ranks = np.full(ids.shape, np.int32(-1)), np.arange(len(words)), self._ranks(ids[:, :-1], ids[:, 1:])
        while row.size:
            best = ranks.argmin(1)
            rank = ranks[np.arange(row.size), best]
            done = rank == NONE
            out[row[done], : ids.shape[1]] = ids[done]
            ids, ranks, row, best, rank = ids[~done], ranks[~done], row[~done], best[~done], rank[~done]
            if ids.shape[1] == 2:
                out[row, 0] = self.merged[rank]
                break
            each = np.arange(row.size)
            ids[each, best] = self.merged[rank]
            stay = np.ones(ids.shape, bool)
            stay[each, best + 1] = False
            ids = ids[stay].reshape(row.size, ids.shape[1] - 1)
            stay = np.ones(ranks.shape, bool)
            stay[each, best] = False
            ranks = ranks[stay].reshape(row.size, ranks.shape[1] - 1)
            # Only the pairs beside the merged one are new.
            for at, some in ((best - 1, best > 0), (best, best < ranks.shape[1])):
                ranks[each[some], at[some]] = self._ranks(ids[each[some], at[some]], ids[each[some], at[some] + 1])
        return out

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words, numbered from the known ones on, to the pool."""
        groups: dict[int, list[tuple[int, bytes, str]]] = {}
        other: list[int] = []
        for i, word in enumerate(words):
            # A word of letters and closing marks is cut before the marks, as the tokenizer would.
            letters = word.rstrip(".,!?;:#*$%&|")
            if letters.isalpha() and len(word) - len(letters) <= MARKS and (letters.isascii() or max(letters) <= "\xff"):
                raw = letters.lower().encode()
                if len(raw) <= WIDEST:
                    groups.setdefault(max(4, 1 << (len(raw) - 1).bit_length()), []).append((i, raw, word[len(letters) :]))
                    continue
            other.append(i)
        start, length, pools, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [self.pool], len(self.pool)

        def add(places: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
            nonlocal size
            start[places], length[places] = size + np.cumsum(counts) - counts, counts
            pools.append(ids)
            size += len(ids)

        for width, members in groups.items():
            places, raw, marks = zip(*members, strict=True)
            kinds = {m: n for n, m in enumerate(dict.fromkeys(marks))}
            closing = [self.tokenizer.encode(m, add_special_tokens=False).ids for m in kinds]
            closing = np.array([[*ids, *[-1] * (MARKS - len(ids))] for ids in closing], np.int32)
            ids = np.hstack([self._merge(list(raw), width), closing[[kinds[m] for m in marks]]])
            add(np.array(places), ids[ids >= 0], (ids >= 0).sum(1))
        found = [x.ids for x in self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)]
        add(np.array(other, np.int64), np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)))
        self.start, self.length, self.pool = np.append(self.start, start), np.append(self.length, length), np.concatenate(pools)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        ids, counts, at = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
        while at < len(texts):
            split, size = [], 0
            while at < len(texts) and size < PORTION:
                split.append(texts[at].replace("\n", " ").split(" "))
                size, at = size + len(texts[at]), at + 1
            if len(self.codes) > REMEMBERED:
                self._forget()
            codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(split)), np.int64)
            self._learn(list(islice(self.codes, len(self.start), None)))
            self.uses = np.bincount(codes, minlength=len(self.start)) + np.pad(self.uses, (0, len(self.start) - len(self.uses)))
            found, before = self._gather(codes)
            ids.append(found)
            counts.append(np.diff(before[np.cumsum([len(words) for words in split])], prepend=0))
        return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(definition)


def write_tokens(
    df: DataFrame, path: str, definition: str, end: int, doc_id: str = "doc_id", text: str = "text", files: int | None = None
) -> None:
    """Write each row's ids, followed by ``end``, as ORC under ``path``.

    ``definition`` is the tokenizer's JSON. Rows are dealt to files by ranges
    of the document id and sorted in them. ``part`` and ``part_start`` place a
    document: how many ids precede it in its file. Null texts hold only the
    end id; rows without a document id come first.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    by_id = df.select(F.col(doc_id).cast("long").alias("doc_id"), filled(text).alias("text"))
    by_id = (by_id.repartitionByRange(files, "doc_id") if files else by_id.repartitionByRange("doc_id")).sortWithinPartitions(
        "doc_id", "text"
    )

    def encode(batches):
        encoder, before = worker_encoder(shared.value), 0
        for batch in batches:
            found, counts = encoder.encode(batch.column("text").to_pylist())
            offsets = np.concatenate(([0], np.cumsum(counts + 1)))
            ids = pa.array(np.insert(found, np.cumsum(counts), end))
            columns = [
                batch.column("doc_id"),
                pa.array(before + offsets[:-1]),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), ids),
            ]
            before += int(offsets[-1])
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part_start", "ids"])

    (
        by_id.mapInArrow(encode, "doc_id long, part_start long, ids array<int>")
        .select("doc_id", F.spark_partition_id().alias("part"), "part_start", "ids")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """The stored rows; a condition on ``doc_id`` prunes by the files' metadata."""
    df = spark.read.schema("doc_id long, part int, part_start long, ids array<int>").orc(path)
    return df if where is None else df.filter(where)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """For each stored document: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def measure(batches):
        for batch in batches:
            lists = batch.column("ids")
            data = np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False), "<i4").view(np.uint8).data
            cuts = ((lists.offsets.to_numpy() - lists.offsets[0].as_py()).astype(np.int64) * 4).tolist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            columns = [*batch.columns[:3], pa.array(np.diff(cuts) // 4, pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, path).mapInArrow(
        measure, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long"
    )
    # One row for each file: its documents' ids lie between those of the files before and after it.
    sizes = read_tokens(spark, path).groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )
