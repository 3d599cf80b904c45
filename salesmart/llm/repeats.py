"""Removal of word passages that an earlier document already has.

The index holds non-overlapping blocks of each document. Every rolling window
of a block's length probes it. Only around hits are the full windows compared,
and adjoining ones together make up the maximal exact repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.exchange import Buckets, Words, in_chunks, pack, starts, unpack

LAST = np.iinfo(np.int64).max
#: Bits of a block's hash that travel beside two flags. Blocks that only seem equal are told apart by the full windows.
SHORT = 30


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(LAST).to_numpy()


def _firsts(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, each with its smallest document id."""
    order = np.argsort(hashes, kind="stable")
    hashes, docs = hashes[order], docs[order]
    new = starts(hashes)
    return hashes[new], np.minimum.reduceat(docs, new) if new.size else docs


def drop_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Each row with ``kept``, ``n_words`` and ``n_removed``.

    A word goes if it lies in a window of ``window`` words whose sequence also
    occurs in a document with a smaller id. Windows are judged on the input.
    ``kept`` joins the other words by one blank. Ids are whole numbers. Rows
    without one count as the last; rows of the same id don't count as copies
    of each other. Null texts have no words.
    """
    # Any window holds a whole block, wherever the blocks of the other document begin.
    block = (window + 1) // 2
    docs, chunks = in_chunks(df.drop("kept", "n_words", "n_removed"), doc_id, text)
    buckets = Buckets(chunks)
    answer = "_chunk int, bucket int, hashes binary, firsts binary"

    def rows(chunk: int, hashes: np.ndarray, *columns: tuple[np.ndarray, int]) -> pa.Table:
        """One row for each bucket that gets something; columns go with sorted hashes and have a width in bytes."""
        cuts = buckets.cuts(hashes)
        full = np.flatnonzero(np.diff(cuts))
        made = [[pack(values[cuts[b] : cuts[b + 1]], width) for b in full] for values, width in columns]
        return pa.table(
            [pa.array(full, pa.int32()), pa.array([chunk] * full.size, pa.int32()), *(pa.array(m, pa.binary()) for m in made)],
            names=["bucket", "_chunk", "hashes", "firsts"][: 2 + len(made)],
        )

    def anchors(table: pa.Table) -> pa.Table:
        """Hashes of all rolling blocks; the two low bits say if one is in the index, and if two documents have it."""
        words = Words.of(table[text])
        hashes, at, of = words.rolled(block)
        start = (np.cumsum(words.counts) - words.counts)[of]
        order = np.argsort(hashes)
        hashes, indexed, owner = hashes[order], ((at - start) % block == 0)[order], _ids(table[doc_id])[of][order]
        new = starts(hashes)
        flags = np.zeros(0, np.uint64)
        if new.size:
            several = np.minimum.reduceat(owner, new) != np.maximum.reduceat(owner, new)
            flags = np.maximum.reduceat(indexed, new).astype(np.uint64) | several.astype(np.uint64) << np.uint64(1)
        asked = buckets.short(hashes[new], SHORT) << np.uint64(2) | flags
        return rows(table["_chunk"][0].as_py(), hashes[new], (asked, 4))

    def shared(table: pa.Table) -> pa.Table:
        """To each chunk those of its hashes that are in the index and in two documents."""
        asked = [unpack(x, 4) for x in table["hashes"].to_pylist()]
        every = np.concatenate(asked)
        order = np.argsort(every)
        hashes = every[order] >> np.uint64(2)
        new = starts(hashes)
        size, flags = np.diff(new, append=hashes.size), np.bitwise_or.reduceat(every[order], new)
        hit = np.zeros(every.size, bool)
        hit[order] = np.repeat((flags & np.uint64(1) > 0) & ((size > 1) | (flags & np.uint64(2) > 0)), size)
        hits = np.split(hit, np.cumsum([a.size for a in asked])[:-1])
        found = [pack(a[h] >> np.uint64(2), 4) for a, h in zip(asked, hits, strict=True)]
        return pa.table([table["_chunk"], table["bucket"], pa.array(found, pa.binary()), pa.nulls(len(found), pa.binary())], names=["_chunk", "bucket", "hashes", "firsts"])

    def around_hits(table: pa.Table, hits: pa.Table) -> pa.Table:
        """Full windows that hold a hit, with the first document of this chunk that has them."""
        if not table.num_rows:
            return rows(0, np.zeros(0, np.uint64), (np.zeros(0, np.uint64), 8), (np.zeros(0, np.uint64), 8))
        words = Words.of(table[text])
        hashes, at, _ = words.rolled(block)
        answered = zip(hits["bucket"].to_pylist(), hits["hashes"].to_pylist(), strict=True)
        known = [np.zeros(0, np.uint64), *(unpack(h, 4) | np.uint64(b << SHORT) for b, h in answered)]
        codes = buckets.numbers(hashes).astype(np.uint64) << np.uint64(SHORT) | buckets.short(hashes, SHORT)
        hit = np.zeros(words.ids.size + 1, np.int64)
        hit[at[np.isin(codes, np.concatenate(known))] + 1] = 1
        hit = np.cumsum(hit)
        full, first, of = words.rolled(window)
        near = hit[first + window - block + 1] > hit[first]
        hashes, firsts = _firsts(full[near], _ids(table[doc_id])[of[near]])
        return rows(table["_chunk"][0].as_py(), hashes, (hashes, 8), (firsts.view(np.uint64), 8))

    def earliest(table: pa.Table) -> pa.Table:
        """To each chunk its windows that an earlier document of another chunk has, with that document."""
        asked = [unpack(x, 8) for x in table["hashes"].to_pylist()]
        own = [unpack(x, 8).view(np.int64) for x in table["firsts"].to_pylist()]
        hashes, firsts = _firsts(np.concatenate(asked), np.concatenate(own))
        least = [firsts[np.searchsorted(hashes, a)] for a in asked]
        found = [(pack(a[f < o], 8), pack(f[f < o].view(np.uint64), 8)) for a, o, f in zip(asked, own, least, strict=True)]
        columns = [pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)]
        return pa.table([table["_chunk"], table["bucket"], *columns], names=["_chunk", "bucket", "hashes", "firsts"])

    result = docs.drop("_chunk").selectExpr("*", "'' as kept", "0L as n_words", "0L as n_removed").schema

    def removed(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table([pa.nulls(0, f.type) for f in table.schema if f.name != "_chunk"] + [pa.nulls(0, t) for t in (pa.string(), pa.int64(), pa.int64())], names=result.names)
        words, ids = Words.of(table[text]), _ids(table[doc_id])
        hashes, at, of = words.rolled(window)
        others = [np.concatenate([np.zeros(0, np.uint64), *(unpack(x, 8) for x in answers[c].to_pylist())]) for c in ("hashes", "firsts")]
        known, firsts = _firsts(np.concatenate((hashes, others[0])), np.concatenate((ids[of], others[1].view(np.int64))))
        late = at[firsts[np.searchsorted(known, hashes)] < ids[of]] if hashes.size else at
        edges = np.bincount(late, minlength=words.ids.size + 1) - np.bincount(late + window, minlength=words.ids.size + 1)
        stay = np.cumsum(edges)[: words.ids.size] == 0
        ends = np.cumsum(words.counts)
        left = np.concatenate(([0], np.cumsum(stay)))
        gone = words.counts - (left[ends] - left[ends - words.counts])
        kept = []
        for value, end, count, lost in zip(table[text].to_pylist(), ends, words.counts, gone, strict=True):
            parts = value.encode().split()
            if lost:
                parts = [p for p, s in zip(parts, stay[end - count : end].tolist(), strict=True) if s]
            kept.append(b" ".join(parts).decode())
        own = table.drop_columns(["_chunk"])
        return pa.table([*own.columns, pa.array(kept, pa.string()), pa.array(words.counts), pa.array(gone)], names=result.names)

    chunks = docs.groupBy("_chunk")
    hits = chunks.applyInArrow(anchors, "bucket int, _chunk int, hashes binary").groupBy("bucket").applyInArrow(shared, answer)
    full = chunks.cogroup(hits.groupBy("_chunk")).applyInArrow(around_hits, "bucket int, _chunk int, hashes binary, firsts binary")
    answers = full.groupBy("bucket").applyInArrow(earliest, answer)
    return docs.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(removed, result)
