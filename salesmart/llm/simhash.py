"""Near-duplicate groups by SimHash fingerprints.

Linked fingerprints are found by a generalised pigeonhole search: the 64 bits
are split into parts, each with its own threshold, such that two fingerprints
within the maximum distance must agree within the threshold in some part.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import map_texts
from salesmart.operators.graph import connected_components
from salesmart.session import checkpoint_dir

BITS = 64
#: Fingerprints of one key that a task compares; larger keys are split into blocks, and every two blocks meet.
BLOCK = 4096
#: Cost of comparing two fingerprints, in rows written to a shuffle.
COMPARE = 0.005


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of the text's word shingles, A-Z lower-cased, as a signed number.

    A text of fewer words has one shingle, its whole word sequence; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Add ``simhash``, the fingerprint of each whole text as a long."""
    return map_texts(
        df, text, "simhash long", lambda: lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())], keep
    )


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_counts(codes: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, over all of them."""

    def count(batches):
        both = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
            both += np.rint(bits.T @ bits).astype(np.int64)
        at = np.arange(BITS * BITS)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(both.ravel())], ["at", "n"])

    rows = codes.select("simhash").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    both = np.zeros(BITS * BITS, np.int64)
    both[[r["at"] for r in rows]] = [r["n"] for r in rows]
    return both.reshape(BITS, BITS)


def plan_parts(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, at the least estimated cost.

    Correlated bits come to lie in the same part. The thresholds t satisfy
    sum(t + 1) = distance + 1, so any two fingerprints within the distance
    agree within t bits in at least one part; a part with t = -1 isn't used.
    Dynamic programming picks them by the keys written and the candidates
    expected from how often two fingerprints differ in each bit.
    """
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    order, left = [int(np.argmax(spread))], set(range(BITS))
    left.discard(order[0])
    while left:
        order.append(max(left, key=lambda b: (related[order[-4:], b].sum(), -b)))
        left.discard(order[-1])
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for parts in range(1, distance + 2):
        split = [[int(b) for b in part] for part in np.array_split(order, parts)]
        table = {distance + 1: (0.0, [])}
        for bits in split:
            differ = np.array([1.0])
            for b in bits:
                p = 2 * share[b] * (1 - share[b])
                differ = np.convolve(differ, [1 - p, p])
            nxt: dict[int, tuple[float, list]] = {}
            for need, (cost, chosen) in table.items():
                for t in range(-1, min(need, 3, len(bits) - 1)):
                    pairs = total * total / 2 * differ[: t + 1].sum()
                    more = cost + (total * math.comb(len(bits), t) + COMPARE * pairs if t >= 0 else 0)
                    if more < nxt.get(need - t - 1, (math.inf,))[0]:
                        nxt[need - t - 1] = (more, [*chosen, (bits, t)])
            table = nxt
        if 0 in table and table[0][0] < best[0]:
            best = table[0]
    return [(bits, t) for bits, t in best[1] if t >= 0]


def _keys(values: np.ndarray, plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray]:
    """Search keys: a part's bits with each choice of t of them masked, and the row each belongs to."""
    keys, tag = [], 0
    for bits, t in plan:
        for masked in combinations(bits, t):
            mask = np.uint64(sum(1 << b for b in bits if b not in masked))
            tag += 1
            mixed = ((values & mask) ^ np.uint64(tag)) * np.uint64(0x9E3779B97F4A7C15)
            keys.append((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))
    return np.concatenate(keys).view(np.int64), np.tile(np.arange(values.size), len(keys))


def _forest(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within the distance that connect whatever any such links connect: fewer than there are values."""
    left, links = np.unique(values), []
    while left.size > 1:
        queue, left = [left[0]], left[1:]
        while queue and left.size:
            one = queue.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                links += [(one, other) for other in left[near]]
                queue.extend(left[near])
                left = left[~near]
    return links


def links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (``src``, ``dst``) that join every two distinct ``simhash`` values within the distance, directly or by others."""
    total = codes.count()
    plan = plan_parts(total, bit_counts(codes), distance)

    def probe(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part in np.array_split(values, max(1, values.size // 4096)):
                keys, row = _keys(part, plan)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[row].view(np.int64))], ["key", "code"])

    probes = codes.select("simhash").mapInArrow(probe, "key long, code long")
    large = probes.groupBy("key").count().filter(F.col("count") > BLOCK)
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("code"), blocks).cast("int")
    dealt = (
        probes.join(large, "key", "left")
        .withColumn("own", F.coalesce(own, F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(blocks, F.lit(1)) - 1)))
        .select("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "code")
    )

    def verify(batches):
        held: tuple | None = None
        values: list[np.ndarray] = []

        def found(parts):
            pairs = _forest(np.concatenate(parts).view(np.uint64), distance) if parts else []
            return np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)

        for batch in batches:
            key, a, b, code = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)) + 1
            out = []
            for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), key.size], strict=True):
                if i == j:
                    continue
                if (group := (key[i], a[i], b[i])) != held:
                    out.append(found(values))
                    held, values = group, []
                values.append(code[i:j])
            pairs = np.concatenate(out or [np.zeros((0, 2), np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])
        pairs = found(values)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    sorted_ = dealt.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")
    return sorted_.mapInArrow(verify, "src long, dst long").distinct()


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Every row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Rows are linked if their fingerprints differ in at most ``distance`` bits;
    a component is what links reach, named by its smallest id. Equal texts
    count once in the search, so large groups of copies cost no more than one
    text. Rows without an id belong to components too but never name one.
    """
    checkpoint_dir(df.sparkSession)
    codes = fingerprints(df, text, shingle, [doc_id]).checkpoint()
    firsts = codes.groupBy("simhash").agg(F.min(doc_id).alias("first")).checkpoint()
    labels = connected_components(firsts.select(F.col("simhash").alias("id")), links(firsts, distance))
    members = firsts.join(labels, F.col("simhash") == F.col("id")).select("simhash", "first", "label")
    named = members.groupBy("label").agg(F.min("first").alias("component_id"))
    classes = members.join(named, "label").select("simhash", "component_id")
    return codes.join(classes, "simhash").select(
        doc_id, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
