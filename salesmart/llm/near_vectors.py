"""Groups of vectors that nearly point the same way, without leaving out a pair.

Unit vectors are rotated and cut into blocks of few dimensions. Two of them
whose squared distance stays within a budget must, in some block, stay within
that block's share of it. So each block finds its own pairs within range, and
the pairs found are compared as a whole. A pair counts in the first block that
finds it.

For each block a small tree over a sample cuts the space where few vectors
lie near the cut; a vector also visits the far side of each cut within range.
Leaves too large for one task are dealt to chunks, and every two chunks meet
in one task. Tasks return a count for each vector and one link for each vector
of a group, never pairs. Equal vectors are joined beforehand and weighted.

Coordinates are rounded to whole numbers that float32 products keep exact, so
all tasks agree on which block finds a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.vector_codes import is_finite
from salesmart.operators.graph import connected_components
from salesmart.session import checkpoint_dir

#: Steps of a unit vector's coordinates. Squares then stay below 2**24.
UNIT = 1024
#: Vectors in a chunk; a task compares two chunks.
CHUNK = 65_536
#: Vectors compared with a whole chunk at once.
TILE = 256
#: Vectors that shape the trees. They don't change which pairs are found.
SAMPLE = 10_000
#: A cut is worth making if both sides together hold at most so many times the vectors.
WORTH = 1.5


@lru_cache
def _turn(length: int) -> np.ndarray:
    """A rotation with entries 1 and -1: random signs, then the Hadamard matrix of the next power of two."""
    size = 1 << max(0, length - 1).bit_length()
    matrix = np.ones((1, 1))
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:length] * np.random.default_rng(length).choice([-1.0, 1.0], length)[:, None]


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one. Only element-wise steps, so that a vector's result never depends on its neighbours."""
    vectors = vectors / np.abs(vectors).max(1)[:, None]
    return vectors / np.sqrt(sum(column * column for column in vectors.T))[:, None]


def _rotated(unit: np.ndarray) -> np.ndarray:
    """Rotated coordinates as whole numbers; sums of whole numbers are the same in any order."""
    matrix = _turn(unit.shape[1])
    return np.rint((np.rint(unit * 2**20) @ matrix) * (UNIT / 2**20 / np.sqrt(matrix.shape[1])))


def _ranges(size: int, blocks: int, least: float) -> list[tuple[slice, int]]:
    """Each block's coordinates and how far apart near vectors are in it at most, in steps."""
    cuts = np.linspace(0, size, min(blocks, size) + 1).astype(int).tolist()
    # Rounding moves each end of a difference by half a step in every coordinate.
    return [
        (slice(a, b), int(np.ceil(np.sqrt(2 * (1 - least) * (b - a) / size) * UNIT + np.sqrt(b - a))) + 1) for a, b in zip(cuts, cuts[1:], strict=False)
    ]


def _grow(points: np.ndarray, reach: int, share: float) -> tuple | None:
    """A tree of cuts (coordinate, place, lower side, upper side) that ends where it has few vectors or no good cut."""
    if len(points) * share <= CHUNK or len(points) < 16:
        return None
    middles = np.median(points, axis=0)
    near = (np.abs(points - middles) <= reach).sum(0)
    axis = int(near.argmin())
    if len(points) + near[axis] > WORTH * len(points):
        return None
    lower, upper = points[:, axis] <= middles[axis] + reach, points[:, axis] > middles[axis] - reach
    if lower.all() or upper.all():
        return None
    return axis, float(middles[axis]), _grow(points[lower], reach, share), _grow(points[upper], reach, share)


def _leaves(tree: tuple | None, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The leaves that points visit: number, rows and whether each is at home there."""
    todo = [(tree, 1, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, leaf, rows, home = todo.pop()
        if node is None:
            yield leaf, rows, home
            continue
        axis, place, below, above = node
        at = points[rows, axis]
        for side, number, visits, lives in ((below, 2 * leaf, at <= place + reach, at <= place), (above, 2 * leaf + 1, at > place - reach, at > place)):
            todo.append((side, number, rows[visits], (home & lives)[visits]))


def _found(a: np.ndarray, b: np.ndarray, block: slice, reach: int) -> np.ndarray:
    """Which of two sets of rotated vectors are within reach in a block."""
    a, b = a[:, block], b[:, block]
    left = np.column_stack([2 * a, -(a * a).sum(1), np.full(len(a), -1)]).astype(np.float32)
    right = np.column_stack([b, np.ones(len(b)), (b * b).sum(1)]).astype(np.float32)
    return left @ right.T >= -(reach**2)


class _Groups:
    """Rows joined to groups; each row names its group's first row."""

    def __init__(self, size: int):
        self.first = np.arange(size)

    def join(self, row: int, others: np.ndarray) -> None:
        firsts = self.first[others]
        low, high = min(firsts.min(), self.first[row]), max(firsts.max(), self.first[row])
        if low != high:
            self.first[np.isin(self.first, np.append(firsts, self.first[row]))] = low


def _compare(ids: np.ndarray, copies: np.ndarray, unit: np.ndarray, split: int | None, both: bool, block: int, ranges: list, least: float) -> tuple:
    """Links of the rows before ``split`` with those after it, or of all with all if it is None.

    Gives the number of links of each row (of the later ones only if ``both``)
    and the first row of each one's group.
    """
    rotated, counts, groups = _rotated(unit), np.zeros(len(ids), np.int64), _Groups(len(ids))
    for start in range(0, len(ids) if split is None else split, TILE):
        stop = min(start + TILE, len(ids) if split is None else split)
        after = start if split is None else split
        near = _found(rotated[start:stop], rotated[after:], *ranges[block])
        if split is None:  # each pair once
            near[:, : stop - start] &= np.tri(stop - start, dtype=bool).T & ~np.eye(stop - start, dtype=bool)
        rows, others = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(rows):
            continue
        near, rows, others = near[np.ix_(rows, others)], rows + start, others + after
        near &= unit[rows] @ unit[others].T >= least
        for earlier in ranges[:block]:
            near &= ~_found(rotated[rows], rotated[others], *earlier)
        counts[rows] += near @ copies[others]
        if both:
            counts[others] += copies[rows] @ near
        for i in np.flatnonzero(near.any(1)):
            groups.join(rows[i], others[near[i]])
    return counts, groups.first


def near_vectors(vectors: DataFrame, least: float = 0.95, blocks: int = 4, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row the number of others whose cosine with it is ``least`` or more, and the group they form.

    Output: ``vec_id``, ``n_links``, ``component_id`` (the smallest id that
    links lead to, the row's own included). Vectors that are null, zero or
    hold null or non-finite components link with nothing, and vectors of
    different lengths not with each other. Rows without an id count as links
    of others but get a null group. Repeated rows are rows like any other.
    Other columns are ignored.

    Where vectors spread evenly over many dimensions no cut pays, and the
    comparisons grow with the square of the number of different vectors.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0), F.col("vector")))
    rows = rows.withColumn("low", F.xxhash64("vector")).withColumn("high", F.xxhash64(F.lit(1), "vector"))
    usable = rows.filter(F.col("vector").isNotNull())
    # A key made of both hashes stands for the vector; ids of equal vectors may all be null.
    classes = usable.groupBy("low", "high").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    classes = classes.withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)

    total, trees = classes.count(), {}
    sample = classes.orderBy("low", "high").limit(SAMPLE).select("vector").collect()
    for length in {len(r.vector) for r in sample}:
        points = _rotated(_unit(np.array([r.vector for r in sample if len(r.vector) == length])))
        for block, (part, reach) in enumerate(_ranges(points.shape[1], blocks, least)):
            trees[length, block] = _grow(points[:, part], reach, total / len(sample))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                same = batch.filter(pa.array(lengths == length))
                points = _rotated(_unit(same.column("vector").flatten().to_numpy().reshape(-1, length)))
                for block, (part, reach) in enumerate(_ranges(points.shape[1], blocks, least)):
                    for leaf, at, home in _leaves(trees.get((length, block)), points[:, part], reach):
                        place = [pa.array(np.full(len(at), x)) for x in (length, block, leaf)]
                        yield pa.RecordBatch.from_arrays([*same.take(pa.array(at)).columns, *place, pa.array(home)], names)

    names = ["id", "copies", "vector", "length", "block", "leaf", "home"]
    placed = classes.select(*names[:3]).mapInArrow(deal, "id long, copies long, vector array<double>, length long, block long, leaf long, home boolean")
    place = ["length", "block", "leaf"]
    # One row for each leaf; the trees have fewer leaves than the sample has vectors.
    chunks = placed.groupBy(*place).agg(
        F.ceil(F.count_if("home") / CHUNK).alias("homes"), F.ceil(F.count_if(~F.col("home")) / CHUNK).alias("guests")
    )
    own = F.when(F.col("home"), F.pmod(F.xxhash64("id"), "homes")).otherwise(F.col("homes") + F.pmod(F.xxhash64("id"), "guests"))
    dealt = placed.join(F.broadcast(chunks), place).filter("homes > 0").withColumn("chunk", own)
    partners = F.sequence(F.lit(0), F.when(F.col("home"), F.col("homes") + F.col("guests")).otherwise(F.col("homes")) - 1)
    dealt = dealt.withColumn("partner", F.explode(partners)).withColumns(
        {"a": F.least("chunk", "partner"), "b": F.greatest("chunk", "partner"), "both": F.greatest("chunk", "partner") < F.col("homes")}
    )

    def meet(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        first = {name: table.column(name)[0].as_py() for name in ("length", "block", "a", "b", "both")}
        order = np.argsort(table.column("chunk").to_numpy(), kind="stable")
        ids, copies, chunk = (table.column(name).to_numpy()[order] for name in ("id", "copies", "chunk"))
        unit = _unit(table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, first["length"])[order])
        split = None if first["a"] == first["b"] else int((chunk == first["a"]).sum())
        ranges = _ranges(_turn(first["length"]).shape[1], blocks, least)
        counts, group = _compare(ids, copies, unit, split, first["both"], first["block"], ranges, least)
        some = (counts > 0) | (group != np.arange(len(ids)))
        return pa.table({"id": ids[some], "links": counts[some], "to": ids[group[some]]})

    found = (
        dealt.select("id", "copies", "vector", "length", "block", "leaf", "a", "b", "both", "chunk")
        .groupBy(*place, "a", "b")
        .applyInArrow(meet, "id long, links long, to long")
        .checkpoint(eager=True)
    )
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    # Stored, as its plan is long and the steps below read it twice.
    labels = connected_components(linked, found.select(F.col("id").alias("src"), F.col("to").alias("dst"))).checkpoint(eager=True)
    classes = classes.drop("vector").join(linked, "id", "left").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    smallest = classes.groupBy("label").agg(F.min("vec_id").alias("component_id"))
    classes = classes.join(smallest, "label").select("low", "high", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    keyed = rows.select("vec_id", *[F.when(F.col("vector").isNotNull(), F.col(h)).alias(h) for h in ("low", "high")])
    return keyed.join(classes, ["low", "high"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    )
