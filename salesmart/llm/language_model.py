"""An interpolated modified Kneser-Ney bigram model of a corpus, and texts' probabilities by it.

Spark counts all word pairs by hash. Each worker gets the part of the model
that its documents need, as sorted hash arrays in a memory-mapped file, so
neither the driver nor any worker holds the whole model.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.exchange import MIX, Buckets, Words, in_chunks, pack, starts, unpack

START, END = np.uint64(0x5D1B2C3A49F6E807), np.uint64(0xA3C59AC2F0E1D4B7)
#: Bits of a pair's hash that travel, beside its bucket.
SHORT = 40
ANSWER = "_chunk int, bucket int, kind int, data binary, totals array<long>"


class Pairs:
    """The tokens of a chunk's texts, each text closed by an end, and the pairs with the token before."""

    def __init__(self, table: pa.Table, text: str):
        words = Words.of(table[text], lower=True)
        self.counts = words.counts + 1
        ends = np.cumsum(self.counts) - 1
        vocabulary = np.concatenate((words.hashes, [START, END]))
        order = np.argsort(vocabulary)
        #: Distinct hashes in order; start is among them, though it is never a token.
        self.vocabulary = vocabulary[order]
        number = np.empty(order.size, np.int64)
        number[order] = np.arange(order.size)
        self.start, self.end = number[-2], number[-1]
        self.token = np.full(int(self.counts.sum()), self.end)
        inner = np.ones(self.token.size, bool)
        inner[ends] = False
        self.token[inner] = number[words.ids]
        self.before = np.roll(self.token, 1)
        self.before[ends - self.counts + 1] = self.start
        train = np.repeat(table["_train"].to_numpy(), self.counts)
        self.seen = np.bincount(self.token[train], minlength=order.size)
        self.seen[self.start] = table["_train"].to_numpy().sum()
        # Distinct pairs in the order of their hashes; ``pair`` is each token's pair.
        code, first, inverse = np.unique(self.before * order.size + self.token, return_index=True, return_inverse=True)
        mixed = (self.vocabulary[code // order.size] * MIX + self.vocabulary[code % order.size]) * MIX
        mixed ^= mixed >> np.uint64(32)
        rank = np.argsort(mixed)
        place = np.empty(rank.size, np.int64)
        place[rank] = np.arange(rank.size)
        self.hashes, self.pair, self.first = mixed[rank], place[inverse], first[rank]
        self.pair_seen = np.bincount(self.pair[train], minlength=rank.size)


def _frequencies(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3, 4, and 3 or more."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)] + [int((counts >= 3).sum())]


def _discounts(ones: int, twos: int, threes: int, fours: int, *_: int) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2, and 3 or more; a half where counts are too few."""
    found = [0.0]
    y = ones / (ones + 2 * twos) if ones else 0
    for k, (low, high) in enumerate(((ones, twos), (twos, threes), (threes, fours)), 1):
        d = k - (k + 1) * y * high / low if low and high else 0.5
        found.append(d if 0 < d < k else 0.5)
    return np.array(found)


class _Mapped:
    """Arrays of one length in an unnamed temporary file, mapped into memory."""

    def __init__(self, *arrays: np.ndarray):
        self.file = tempfile.TemporaryFile()
        for array in arrays:
            array.tofile(self.file)
        self.file.flush()
        self.arrays, at = [], 0
        for a in arrays:
            self.arrays.append(np.memmap(self.file, a.dtype, "r", at, a.shape) if a.size else a)
            at += a.nbytes


def score_texts(df: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row with the log10 probability of its whole text, ``score``, by a model of the rows where ``train`` is true.

    A-Z count as lower-case; tokens are the words and one end for each text.
    Also added: ``n_tokens``, ``n_known`` (tokens that the training texts
    hold), ``train_tokens``, and ``base_score`` by single tokens with one
    added to each count. Null texts hold only the end; a null ``train`` is
    false. Without training texts the model knows one token only, which is certain.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs, chunks = in_chunks(df.withColumn("_train", F.coalesce(train, F.lit(False))).drop(*added), doc_id, text)
    buckets = Buckets(chunks)
    ask = "bucket int, _chunk int, data binary, counts binary"

    def pairs_of(table: pa.Table) -> pa.Table:
        pairs = Pairs(table, text)
        cuts, short = buckets.cuts(pairs.hashes), buckets.short(pairs.hashes, SHORT)
        spans = [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.table(
            [
                pa.array(range(chunks), pa.int32()),
                pa.array([table["_chunk"][0].as_py()] * chunks, pa.int32()),
                pa.array([pack(short[s], SHORT // 8) for s in spans], pa.binary()),
                pa.array([pack(pairs.pair_seen[s], 4) for s in spans], pa.binary()),
            ],
            names=["bucket", "_chunk", "data", "counts"],
        )

    def count_pairs(table: pa.Table) -> pa.Table:
        """Total counts, for each chunk in its order; the low bit tells one chunk to report the pair on behalf of all."""
        asked = [unpack(x, SHORT // 8) for x in table["data"].to_pylist()]
        counts = np.concatenate([unpack(x, 4) for x in table["counts"].to_pylist()]).astype(np.int64)
        every = np.concatenate(asked)
        order = np.lexsort((counts == 0, every))
        new = starts(every[order])
        total = np.add.reduceat(counts[order], new) if new.size else counts
        out = np.empty(every.size, np.int64)
        out[order] = np.repeat(total, np.diff(new, append=every.size)) * 2
        out[order[new[total > 0]]] += 1
        return _answers(table, np.split(out, np.cumsum([a.size for a in asked])[:-1]), 0, _frequencies(total))

    def _answers(table: pa.Table, parts: list[np.ndarray], kind: int, totals: list[int]) -> pa.Table:
        n = table.num_rows
        return pa.table(
            [
                table["_chunk"],
                table["bucket"],
                pa.array([kind] * n, pa.int32()),
                pa.array([pack(p.ravel(), 5) for p in parts], pa.binary()),
                pa.array([totals] * n, pa.list_(pa.int64())),
            ],
            names=["_chunk", "bucket", "kind", "data", "totals"],
        )

    def _received(answers: pa.Table, kind: int) -> tuple[np.ndarray, list[int], list[int]]:
        """All buckets' values in a row, the sizes by bucket, and the sums of their totals."""
        rows = sorted((r for r in answers.to_pylist() if r["kind"] == kind), key=lambda r: r["bucket"])
        parts = [unpack(r["data"], 5).astype(np.int64) for r in rows]
        return np.concatenate(parts), [p.size for p in parts], np.sum([r["totals"] for r in rows], axis=0).tolist()

    def words_of(table: pa.Table, answers: pa.Table) -> pa.Table:
        """For each distinct word: its count, pairs that it begins (seen once, twice, more often), and pairs that it ends."""
        if not table.num_rows:
            return pa.table([pa.nulls(0, t) for t in (pa.int32(), pa.int32(), pa.binary(), pa.binary())], names=["bucket", "_chunk", "data", "counts"])
        pairs = Pairs(table, text)
        value = _received(answers, 0)[0]
        own, seen, size = value & 1 > 0, value >> 1, pairs.vocabulary.size
        before, token = pairs.before[pairs.first], pairs.token[pairs.first]
        columns = [pairs.seen]
        columns += [np.bincount(before[own & m], minlength=size) for m in (seen == 1, seen == 2, seen >= 3)]
        columns.append(np.bincount(token[own], minlength=size))
        facts, cuts = np.stack(columns), buckets.cuts(pairs.vocabulary)
        spans = [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.table(
            [
                pa.array(range(chunks), pa.int32()),
                pa.array([table["_chunk"][0].as_py()] * chunks, pa.int32()),
                pa.array([pack(pairs.vocabulary[s], 8) for s in spans], pa.binary()),
                pa.array([pack(facts[:, s].ravel(), 5) for s in spans], pa.binary()),
            ],
            names=["bucket", "_chunk", "data", "counts"],
        )

    def count_words(table: pa.Table) -> pa.Table:
        asked = [unpack(x, 8) for x in table["data"].to_pylist()]
        facts = np.concatenate([unpack(x, 5).astype(np.int64).reshape(5, -1) for x in table["counts"].to_pylist()], axis=1)
        every = np.concatenate(asked)
        order = np.argsort(every)
        new = starts(every[order])
        total = np.add.reduceat(facts[:, order], new, axis=1) if new.size else facts
        out = np.empty_like(facts)
        out[:, order] = np.repeat(total, np.diff(new, append=every.size), axis=1)
        token = every[order][new] != START
        totals = [int((total[0] > 0)[token].sum()), int(total[0][token].sum()), int(total[4].sum()), *_frequencies(total[4])]
        return _answers(table, np.split(out, np.cumsum([a.size for a in asked])[:-1], axis=1), 1, totals)

    result = docs.drop("_chunk", "_train").selectExpr(
        "*", "0L as n_tokens", "0L as n_known", "0L as train_tokens", "0D as base_score", "0D as score"
    ).schema

    def probabilities(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = table.drop_columns(["_chunk", "_train"])
        if not table.num_rows:
            return pa.table([*own.columns, *(pa.nulls(0, t) for t in [pa.int64()] * 3 + [pa.float64()] * 2)], names=result.names)
        pairs = Pairs(table, text)
        value, _, pair_totals = _received(answers, 0)
        facts, sizes, (distinct, tokens, types, *word_totals) = _received(answers, 1)
        facts = np.concatenate([p.reshape(5, -1) for p in np.split(facts, np.cumsum(sizes)[:-1])], axis=1)
        model = _Mapped(pairs.hashes, value >> 1, pairs.vocabulary, *facts)
        _, pair_count, _, count, once, twice, often, ended = model.arrays
        # Single words: in how many different pairs each comes second, discounted; the rest is shared evenly.
        cut = _discounts(*word_totals)
        rest = (cut[1] * word_totals[0] + cut[2] * word_totals[1] + cut[3] * word_totals[4]) / types if types else 1.0
        single = np.maximum(ended - cut[np.minimum(ended, 3)], 0) / max(types, 1) + rest / (distinct + 1)
        cut = _discounts(*pair_totals)
        context = np.maximum(count, 1)
        back_off = np.where(count > 0, (cut[1] * once + cut[2] * twice + cut[3] * often) / context, 1.0)
        seen = pair_count[pairs.pair]
        chance = np.maximum(seen - cut[np.minimum(seen, 3)], 0) / context[pairs.before] + back_off[pairs.before] * single[pairs.token]
        base = np.log10((count[pairs.token] + 1) / (tokens + distinct + 1))
        at = np.cumsum(pairs.counts) - pairs.counts
        columns = [
            pairs.counts,
            np.add.reduceat((count[pairs.token] > 0).astype(np.int64), at),
            np.full(at.size, tokens),
            np.add.reduceat(base, at),
            np.add.reduceat(np.log10(chance), at),
        ]
        return pa.table([*own.columns, *map(pa.array, columns)], names=result.names)

    grouped = docs.groupBy("_chunk")
    pair_answers = grouped.applyInArrow(pairs_of, ask).groupBy("bucket").applyInArrow(count_pairs, ANSWER)
    word_asks = grouped.cogroup(pair_answers.groupBy("_chunk")).applyInArrow(words_of, ask)
    word_answers = word_asks.groupBy("bucket").applyInArrow(count_words, ANSWER)
    answers = pair_answers.unionByName(word_answers)
    return docs.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(probabilities, result)
