"""Short codes for vectors: each part is replaced by the nearest entry of its position's codebook.

Codebooks are learned in rounds, and all arithmetic is on whole numbers, so
results don't depend on how rows are dealt. Parts live in packed blocks that
belong to one (position, entry, salt) and stay in their partition: the owner
of an entry averages the members it holds, then looks for their nearest
entries again, and only members whose entry changed are shuffled to new
owners. The salt deals a crowded entry to many partitions. The driver holds
nothing but the codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir

#: Whole numbers from here on would not stay exact when squared and added up as doubles.
LIMIT = 2**24
#: Owners of one entry.
SALTS = 64
#: Members of a block that are compared at once.
ROWS = 16_384

BLOCK = "position int, entry int, salt int, moved boolean, ids binary, members binary"


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def _nearest(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each member's nearest entry, the lower one of equals, and the squared distance."""
    away = (members**2).sum(1)[:, None] - 2 * members @ entries.T + (entries**2).sum(1)
    found = away.argmin(1)
    return found, away[np.arange(len(members)), found].astype(np.int64)


def _blocks(position: int, old: int | None, ids: np.ndarray, members: np.ndarray, entries: np.ndarray) -> Iterator[tuple]:
    """The members dealt to blocks by their nearest entry."""
    found = _nearest(members, entries)[0]
    order = np.argsort(found, kind="stable")
    starts = np.flatnonzero(np.diff(found[order], prepend=-1))
    for rows in np.split(order, starts[1:]):
        entry = int(found[rows[0]])
        salt = int(ids[rows[0]]) % SALTS
        yield position, entry, salt, entry != old, ids[rows].tobytes(), members[rows].astype("<i4").tobytes()


def _as_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    rows = list(rows)
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


_BLOCK_TYPES = [pa.int32()] * 3 + [pa.bool_(), pa.binary(), pa.binary()]
_BLOCK_NAMES = ["position", "entry", "salt", "moved", "ids", "members"]


def _read(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of a batch, those of one owner joined: position, entry, ids and members."""
    owned: dict[tuple[int, int], list] = {}
    for position, entry, ids, members in zip(*(batch.column(n).to_pylist() for n in ("position", "entry", "ids", "members")), strict=True):
        owned.setdefault((position, entry), []).append((ids, members))
    for (position, entry), blocks in owned.items():
        ids, members = (b"".join(part) for part in zip(*blocks, strict=True))
        yield position, entry, np.frombuffer(ids, "<i8"), np.frombuffer(members, "<i4").reshape(-1, width).astype(float)


def compress(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (position, entry, component) that decode them.

    Components x become floor(``scale`` * x). The codebooks start from the
    vectors with the smallest ids and take ``rounds`` rounds; an entry without
    members stays. Output: ``vec_id``, ``code`` (an entry for each part) and
    ``error`` (squared distance to the decoded vector).

    Left out are vectors that are null or hold null or non-finite components,
    rows without an id, and vectors whose length differs from that of the
    smallest id. Of rows with the same id the vector that sorts first counts.
    With fewer vectors than entries the codebooks are smaller. Other columns
    are ignored. Components of ``LIMIT`` / ``scale`` or more raise an error.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & is_finite(F.col("vector"))).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = rows.checkpoint(eager=True)
    smallest = rows.orderBy("vec_id").first()
    if smallest is None:
        return spark.createDataFrame([], "vec_id long, code array<int>, error long"), np.zeros((parts, 0, 0), int)
    length, width = len(smallest.vector), len(smallest.vector) // parts
    if length % parts:
        raise ValueError(f"{length} components cannot be cut into {parts} equal parts")
    rows = rows.filter(F.size("vector") == length)
    first = [np.floor(np.array(r.vector, float) * scale) for r in rows.orderBy("vec_id").limit(entries).collect()]
    codebooks = np.stack(first).reshape(-1, parts, width).swapaxes(0, 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                some = batch.slice(start, ROWS)
                values = np.floor(some.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float) * scale).reshape(-1, length)
                if np.abs(values).max() >= LIMIT:
                    raise ValueError(f"vector components must stay below {LIMIT // scale}")
                ids = some.column("vec_id").to_numpy()
                for p in range(parts):
                    yield from _as_batches(_blocks(p, None, ids, values[:, p * width : (p + 1) * width], codebooks[p]), _BLOCK_NAMES, _BLOCK_TYPES)

    def reassigned(state: DataFrame, books: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for p, entry, ids, members in _read(batch, width):
                    for i in range(0, len(ids), ROWS):
                        yield from _as_batches(_blocks(p, entry, ids[i : i + ROWS], members[i : i + ROWS], books[p]), _BLOCK_NAMES, _BLOCK_TYPES)

        return state.mapInArrow(run, BLOCK)

    def moved_home(blocks: DataFrame) -> DataFrame:
        """The blocks with their owners: those that stay as they lie, the others shuffled."""
        blocks = blocks.checkpoint(eager=True)
        return blocks.filter("not moved").unionByName(blocks.filter("moved").repartition("position", "entry", "salt"))

    state = moved_home(rows.mapInArrow(deal, BLOCK))
    for turn in range(rounds):
        codebooks = _averages(state, codebooks, width)
        if turn < rounds - 1:
            state = moved_home(reassigned(state, codebooks))
    return _codes(state, codebooks, width), codebooks.astype(np.int64)


def _averages(state: DataFrame, codebooks: np.ndarray, width: int) -> np.ndarray:
    """The codebooks with each entry replaced by the floor of its members' mean."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for position, entry, ids, members in _read(batch, width):
                total = np.array([len(ids), *members.sum(0)], np.int64)
                sums[position, entry] = sums.get((position, entry), 0) + total
        yield from _as_batches(((*k, v.tolist()) for k, v in sums.items()), ["position", "entry", "sums"], [pa.int32(), pa.int32(), pa.list_(pa.int64())])

    sums = state.mapInArrow(add_up, "position int, entry int, sums array<long>").groupBy("position", "entry")
    after = codebooks.copy()
    # One row for each entry of each codebook.
    for row in sums.agg(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width + 1)]).collect():
        after[row[0], row[1]] = [int(total) // int(row[2]) for total in row[3:]]
    return after


def _codes(state: DataFrame, codebooks: np.ndarray, width: int) -> DataFrame:
    """Each vector's nearest entries and its squared distance from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, _, ids, members in _read(batch, width):
                for i in range(0, len(ids), ROWS):
                    found, away = _nearest(members[i : i + ROWS], codebooks[position])
                    columns = [pa.array(ids[i : i + ROWS]), pa.array(np.full(len(found), position, np.int32)), pa.array(found.astype(np.int32)), pa.array(away)]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "position", "entry", "away"])

    chosen = [F.max(F.when(F.col("position") == p, F.col("entry"))).alias(f"_{p}") for p in range(len(codebooks))]
    found = state.mapInArrow(run, "vec_id long, position int, entry int, away long").groupBy("vec_id").agg(F.sum("away").alias("error"), *chosen)
    return found.select("vec_id", F.array(*[f"_{p}" for p in range(len(codebooks))]).alias("code"), "error")
