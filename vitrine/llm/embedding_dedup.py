"""Near-equal embeddings by a dual traversal of cover trees.

Distances between unit vectors follow from their cosine, so a cosine threshold
is a largest distance. A cover tree nests balls of halving radii. Two balls whose
centres are farther apart than both radii and that distance hold no pair, so
whole branches are passed over; the pairs that are found are exact. A ball whose
smaller balls would hold only a few vectors each stays whole, because one matrix
product over it takes less time than the branches.

The upper level of the tree spreads all vectors over balls around a sample of
them. A vector also visits other balls that could hold a partner, so the tasks of
a ball find all partners of the vectors at home in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.session import checkpoint_dir

# Vectors of a ball that one task searches, and most balls in the upper tree, whose centres every task holds.
BALL_VECTORS, MOST_BALLS = 16_000, 20_000
_LEAF, _ROWS = 64, 512
_SLACK = 1e-9  # keeps rounding from passing over a pair; cosines decide in the end


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class _Ball:
    """Some vectors within `radius` of a centre, and smaller balls that cover them."""

    def __init__(self, units: np.ndarray, members: np.ndarray, distances: np.ndarray, scale: float):
        self.centre, self.members, self.radius = units[members[0]], members, float(distances.max())
        self.children: list[_Ball] = []
        while len(members) > _LEAF and self.radius > _SLACK and not self.children:
            left, scale = members, scale / 2
            while len(left):
                if len(self.children) >= 8 and len(members) - len(left) < _LEAF * len(self.children):
                    self.children = []
                    return
                away = _distances(units[left[:1]], units[left])[0]
                away[0] = 0
                near = away <= scale
                self.children.append(_Ball(units, left[near], away[near], scale))
                left = left[~near]
            if len(self.children) == 1:
                self.children = []
        if self.children:
            self.centres = np.stack([c.centre for c in self.children])
            self.radii = np.array([c.radius for c in self.children])


def _parts(ball: _Ball) -> tuple[np.ndarray, np.ndarray, list[_Ball]]:
    return (ball.centres, ball.radii, ball.children) if ball.children else (ball.centre[None], np.array([ball.radius]), [ball])


def threshold_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a row of `left` and one of `right` with at least that cosine, in arrays."""
    if not len(left) or not len(right):
        return
    reach = np.sqrt(2 - 2 * cosine) + _SLACK
    # products in single precision choose what is worth one in double precision
    left32, right32 = left.astype(np.float32), right.astype(np.float32)
    least = np.float32(cosine - (left.shape[1] + 8) * 2.0**-22)
    waiting = [tuple(_Ball(x, np.arange(len(x)), _distances(x[:1], x)[0], 2.0) for x in (left, right))]
    while waiting:
        a, b = waiting.pop()
        if not a.children and not b.children:
            others = right32[b.members].T
            for at in range(0, len(a.members), _ROWS):
                some = a.members[at : at + _ROWS]
                close = left32[some] @ others >= least
                some, partners = some[close.any(1)], b.members[close.any(0)]
                i, j = np.nonzero(left[some] @ right[partners].T >= cosine)
                yield some[i], partners[j]
            continue
        (ca, ra, la), (cb, rb, lb) = _parts(a), _parts(b)
        for at in range(0, len(la), _ROWS):
            near = _distances(ca[at : at + _ROWS], cb) <= ra[at : at + _ROWS, None] + rb + reach
            waiting += [(la[at + i], lb[j]) for i, j in zip(*np.nonzero(near), strict=True)]


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one, in double precision; others than finite, non-zero ones are null.

    Only vectors of one space, a label and a number of components, are compared.
    """
    for batch in batches:
        units, copies = [], []
        for label, vector in zip(batch.column("label").to_pylist(), batch.column("embedding"), strict=True):
            values = np.array([np.nan if x is None else x for x in vector.as_py() or []], np.float64) if vector.is_valid else np.zeros(0)
            top = np.abs(values).max(initial=0)
            usable = label is not None and bool(np.isfinite(values).all()) and top > 0
            unit = values / top / np.linalg.norm(values / top) if usable else values
            units.append(unit.tobytes() if usable else None)
            copies.append(hashlib.blake2b(repr((label, len(unit))).encode() + (unit + 0.0).tobytes(), digest_size=16).digest() if usable else None)
        spaces = [None if u is None else f"{label}:{len(u) // 8}" for label, u in zip(batch.column("label").to_pylist(), units, strict=True)]
        columns = [batch.column("vec_id"), pa.array(spaces, pa.string()), pa.array(copies, pa.binary()), pa.array(units, pa.binary())]
        yield pa.record_batch(columns, names=["vec_id", "space", "copy", "unit"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1) if values else np.zeros((0, 1))


class _Centres:
    """The balls of the upper tree: one centre each, by space."""

    def __init__(self, rows: list):
        self.by_space: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for space in {r["space"] for r in rows}:
            own = sorted((r["vec_id"], bytes(r["unit"])) for r in rows if r["space"] == space)
            self.by_space[space] = np.array([i for i, _ in own]), np.frombuffer(b"".join(u for _, u in own), np.float64).reshape(len(own), -1)
        self.radius: dict[tuple[str, int], float] = {}

    def distances(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of one space, the balls there, distances from rows to balls, and from each row's nearest ball to all."""
        units, keys = batch.column("unit").to_pylist(), batch.column("space").to_pylist()
        for key in sorted(set(keys)):
            rows = np.array([i for i, k in enumerate(keys) if k == key])
            balls, centres = self.by_space.get(key, (np.array([-1]), np.zeros((1, int(key.partition(":")[2])))))
            own = np.frombuffer(b"".join(units[i] for i in rows), np.float64).reshape(len(rows), -1)
            for at in range(0, len(rows), _ROWS):
                distance = _distances(own[at : at + _ROWS], centres)
                homes, home = np.unique(distance.argmin(1), return_inverse=True)
                yield rows[at : at + _ROWS], balls, distance, _distances(centres[homes], centres)[home]


def near_embeddings(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine is at least `cosine`, and what they connect.

    `embeddings` has vec_id, embedding and label. Returns vec_id, n_links
    (other vectors linked directly) and component_id (smallest vec_id that
    links reach, itself included), one row per input row.

    Vectors that are null, empty or zero, hold null or non-finite components
    or have no label link with nothing; nor do vectors of different lengths.
    Equal vectors are linked, also in rows that repeat a vec_id. Other columns
    are ignored.
    """
    spark = embeddings.sparkSession
    checkpoint_dir(spark)
    schema = "vec_id long, space string, copy binary, unit binary"
    chosen = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    units = chosen.mapInArrow(_units, schema).checkpoint()
    # equal vectors are one from here on
    single = (
        units.where("copy is not null and vec_id is not null").groupBy("copy")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"), F.first("space").alias("space"), F.first("unit").alias("unit"))
        .checkpoint()
    )
    share = max(BALL_VECTORS // 2, single.count() // MOST_BALLS)
    centres = _Centres(single.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).select("vec_id", "space", "unit").collect())
    reach = float(np.sqrt(2 - 2 * cosine)) + _SLACK

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's nearest ball."""
        for batch in batches:
            ball, away = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for rows, balls, distance, _ in centres.distances(batch):
                ball[rows], away[rows] = balls[distance.argmin(1)], distance.min(1)
            yield batch.append_column("ball", pa.array(ball)).append_column("away", pa.array(away))

    settled = single.select("vec_id", "n", "space", "unit").mapInArrow(settle, "vec_id long, n long, space string, unit binary, ball long, away double")
    by_ball = settled.groupBy("space", "ball").agg(F.max("away").alias("radius"), F.count("*").alias("size")).collect()  # at most MOST_BALLS and one per space
    centres.radius = {(r["space"], r["ball"]): r["radius"] for r in by_ball}

    def visited(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of one space, the balls there, each row's own ball, and which balls reach it."""
        for rows, balls, distance, between in centres.distances(batch):
            space = batch.column("space")[int(rows[0])].as_py()
            home = distance.argmin(1)
            own = distance.min(1)[:, None]
            reached = distance <= np.array([centres.radius.get((space, int(b)), -9.0) for b in balls]) + reach
            # a partner is nearer to its own centre, so it lies beyond the plane half-way between the centres
            reached &= distance**2 - own**2 <= 2 * reach * between + _SLACK
            reached[np.arange(len(rows)), home] = True
            yield space, rows, balls, home, reached

    def count_guests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], int] = {}
        for batch in batches:
            for space, _, balls, _, reached in visited(batch):
                for ball, n in zip(balls.tolist(), reached.sum(0).tolist(), strict=True):
                    counts[space, ball] = counts.get((space, ball), 0) + n
        yield pa.record_batch(
            [pa.array([s for s, _ in counts], pa.string()), pa.array([b for _, b in counts], pa.int64()), pa.array(counts.values(), pa.int64())],
            names=["space", "ball", "guests"],
        )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector in its own ball, and as a guest in all balls that reach it."""
        for batch in batches:
            for _, rows, balls, home, reached in visited(batch):
                row, ball = np.nonzero(reached)
                at = np.concatenate([rows, rows[row]])
                guest = np.repeat([False, True], [len(rows), len(row)])
                some = batch.select(["vec_id", "n", "space", "unit"]).take(pa.array(at))
                yield some.append_column("ball", pa.array(np.concatenate([balls[home], balls[ball]]))).append_column("guest", pa.array(guest))

    visits = single.select("vec_id", "n", "space", "unit").mapInArrow(visit, "vec_id long, n long, space string, unit binary, ball long, guest boolean")
    # a ball too large for one task is cut into blocks, its guests too; every block of its own vectors meets every block of guests
    guests = single.select("vec_id", "unit", "space").mapInArrow(count_guests, "space string, ball long, guests long")
    n_guests = {(r["space"], r["ball"]): r["guests"] for r in guests.groupBy("space", "ball").agg(F.sum("guests").alias("guests")).collect()}
    blocks = spark.createDataFrame(
        [(s, b, r["size"] // BALL_VECTORS + 1, n_guests[s, b] // BALL_VECTORS + 1) for r in by_ball for s, b in [(r["space"], r["ball"])]],
        "space string, ball long, blocks long, guest_blocks long",
    )
    mine, theirs = [F.when(F.col("guest"), F.col(x)).otherwise(F.col(y)) for x, y in (("guest_blocks", "blocks"), ("blocks", "guest_blocks"))]
    own = F.pmod(F.xxhash64("vec_id"), mine)
    met = (
        visits.join(F.broadcast(blocks), ["space", "ball"])
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), theirs - 1)))
        .withColumn("task", F.xxhash64("space", "ball", F.when(F.col("guest"), F.col("other")).otherwise(own), F.when(F.col("guest"), own).otherwise(F.col("other"))))
        .select("task", "vec_id", "n", "unit", "guest")
    )

    def search(rows: pa.Table) -> pa.Table:
        """Links of the vectors at home here, and a star for each connected part."""
        guest = rows.column("guest").to_numpy()
        homes, guests = rows.filter(pa.array(~guest)), rows.filter(pa.array(guest))
        ids, others = homes.column("vec_id").to_numpy(), guests.column("vec_id").to_numpy()
        times = guests.column("n").to_numpy()
        links = np.zeros(len(ids), np.int64)
        names, place = np.unique(np.concatenate([ids, others]), return_inverse=True)
        parent = np.arange(len(names))
        for i, j in threshold_pairs(_matrix(homes.column("unit")), _matrix(guests.column("unit")), cosine):
            i, j = i[ids[i] != others[j]], j[ids[i] != others[j]]
            links += np.bincount(i, times[j], len(ids)).astype(np.int64)
            a, b = place[i], place[len(ids) + j]
            while len(a):
                a, b = parent[a], parent[b]
                a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
                np.minimum.at(parent, a, b)
                while (parent != parent[parent]).any():
                    parent = parent[parent]
        far = np.flatnonzero(parent != np.arange(len(names)))
        columns = [np.concatenate([ids, names[far]]), np.concatenate([ids, names[parent[far]]]), np.concatenate([links, np.zeros(len(far), np.int64)])]
        return pa.table(columns, names=["a", "b", "links"])

    found = met.groupBy("task").applyInArrow(search, "a long, b long, links long").checkpoint()
    links = found.where("links > 0").groupBy("a").agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("a <> b").select("a", "b"))
    judged = (
        single.select("copy", "n", F.col("vec_id").alias("a")).join(links, "a", "left")
        .join(parts.withColumnRenamed("node", "a"), "a", "left")
        .select("copy", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "a").alias("component_id"))
    )
    return units.select("vec_id", "copy").join(judged, "copy", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
