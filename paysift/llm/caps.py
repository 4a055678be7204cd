"""Near-duplicate embeddings by locality-sensitive spherical-cap filters.

A filter is a direction; a vector belongs to it when it lies in the cap around that direction.
Similar vectors fall into common caps, so only vectors that share a filter are compared. The
directions form a random product code: each joins one code word for the first half of the
(randomly rotated) coordinates with one for the second half, which lets a vector list all of
its filters from two short score lists instead of testing every direction. The code grows with
the number of vectors, so that a cap keeps holding a few of them.

Smaller caps part more similar vectors. Several codes with rotations of their own are therefore
used, as many as it takes for a pair just similar enough to meet in one of them with the same
probability in tables of every size.

Every candidate pair is verified by its cosine in double precision. A pair is counted in its
first common filter only. Equal vectors are compared once; a cap that holds very many vectors
is split into blocks that meet pairwise in separate groups.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.graph import connected_components
from paysift.session import cut_lineage, release
from paysift.sources.tables import table

#: Filters of a vector in one code and vectors of a cap, on average.
FILTERS, CAP_VECTORS = 16, 8
#: Share of the pairs at the least cosine that have a common filter, and random pairs it is measured on.
RECALL, TRIALS = 0.998, 1000
#: Vectors compared at once; larger caps are split into blocks of this many.
BLOCK = 1024
#: Vectors that are placed at once, since each becomes a row for every filter.
PLACED = 256
#: Filters looked at together when earlier common ones are sought.
MARKS = 4096
#: Most rows of the table of split caps that are broadcast; a longer one is joined by a shuffle.
BROADCAST_CAPS = 1 << 20


def _cap_shares(dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Angles, and the share of the sphere in a cap of each."""
    angle = np.linspace(0, np.pi, 200_001)
    mass = np.cumsum(np.sin(angle) ** max(dims - 2, 0))
    return angle, mass / mass[-1]


@lru_cache(maxsize=256)
def _plan(dims: int, n: int, cosine: float) -> tuple[int, float, int]:
    """Code words of each half, least inner product of a cap, and codes needed, for ``n`` vectors.

    A cap reaches at least as far as similar vectors lie apart, since smaller ones would part most pairs.
    """
    angle, shares = _cap_shares(dims)
    share = min(0.25, max(CAP_VECTORS / n, float(np.interp(np.arccos(np.clip(cosine, -1, 1)), angle, shares))))
    words, least = int(np.ceil(np.sqrt(FILTERS / share))), float(np.cos(angle[np.searchsorted(shares, share)]))
    rng, code, missed = np.random.default_rng(dims), _code(dims, words, 0), 0
    for _ in range(TRIALS if dims > 1 else 0):
        one, other = np.linalg.qr(rng.standard_normal((dims, 2)))[0].T
        near = cosine * one + np.sqrt(max(0.0, 1 - cosine * cosine)) * other
        missed += not np.intersect1d(_filters(one, code, least), _filters(near, code, least), assume_unique=True).size
    return words, least, max(1, int(np.ceil(np.log(1 - RECALL) / np.log((missed + 1) / (TRIALS + 2)))))


@lru_cache(maxsize=32)
def _code(dims: int, words: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotation and both halves' code words of one of the codes."""
    rng = np.random.default_rng([dims, words, number])
    rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    halves = [rng.standard_normal((words, n)) for n in (-(-dims // 2), dims // 2)]
    return rotation, *(h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) / np.sqrt(2) for h in halves)


def _filters(vector: np.ndarray, code: tuple, least: float) -> np.ndarray:
    """Numbers of all filters of a code whose cap holds the unit vector, in order; at least the nearest one."""
    rotation, left, right = code
    turned = rotation @ vector
    a, b = left @ turned[: left.shape[1]], right @ turned[left.shape[1] :]
    least = min(least, a.max() + b.max())
    i, j = np.flatnonzero(a >= least - b.max()), np.flatnonzero(b >= least - a.max())
    x, y = np.nonzero(a[i][:, None] + b[j][None, :] >= least)
    return i[x] * len(right) + j[y]


def _all_filters(vector: np.ndarray, n: int, cosine: float) -> np.ndarray:
    """Numbers of the unit vector's filters in all codes, in order."""
    words, least, codes = _plan(len(vector), n, cosine)
    return np.concatenate([_filters(vector, _code(len(vector), words, k), least) + k * words * words for k in range(codes)])


def _linked(vectors: np.ndarray, earlier: list[np.ndarray], across: np.ndarray | None, cosine: float) -> np.ndarray:
    """Which pairs are similar enough and have no common filter before this one."""
    close = vectors @ vectors.T >= cosine
    np.fill_diagonal(close, False)
    if across is not None:
        close &= across[:, None] != across[None, :]
    if close.any():
        of = np.repeat(np.arange(len(earlier)), [len(own) for own in earlier])
        _, known, uses = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
        column = np.cumsum(uses > 1) - 1  # only filters that two vectors have can be common
        of, known = of[uses[known] > 1], column[known[uses[known] > 1]]
        for start in range(0, int((uses > 1).sum()), MARKS):
            here = (known >= start) & (known < start + MARKS)
            marks = np.zeros((len(vectors), MARKS), np.float32)
            marks[of[here], known[here] - start] = 1
            close &= marks @ marks.T == 0
    return close


def _roots(close: np.ndarray) -> np.ndarray:
    """Smallest row that each row reaches."""
    root = np.arange(len(close))
    while True:
        least = np.minimum(root, np.where(close, root[None, :], len(close)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def near_vectors(rows: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Vectors are compared when their labels are equal and not null, and linked from ``cosine``
    up. ``n_links`` counts the vectors linked directly, ``component_id`` is the smallest
    vec_id that links reach, and ``kept`` marks it. Null, empty and zero vectors and those
    with null, infinite or NaN components are linked with nothing; so are vectors of different
    length. Rows without vec_id are not compared: they have no links and no component and are not
    kept. Rows with the same vec_id count as several vectors. Other columns are not read; an empty table gives an empty one.
    """
    kind = "array<float>" if dict(rows.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = rows.select("vec_id", "label", F.col("embedding").cast(kind).alias("embedding"))
    sound = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
                       & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0))
    distinct = cut_lineage(sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")),
                           "vectors")
    most = distinct.groupBy("label", F.size("embedding").alias("dims")).count() \
                   .agg(F.max("count"), F.sum("count"), F.max_by("dims", "count")).first()
    n, total, dims = (x or 1 for x in most)
    shards = -(-total * FILTERS * _plan(dims, n, cosine)[2] // (4 * BLOCK))

    def place(batches):
        for batch in (whole.slice(start, PLACED) for whole in batches for start in range(0, whole.num_rows, PLACED)):
            found, earlier = [], []
            for own in batch.column("embedding"):
                vector = own.values.to_numpy().astype(np.float64)
                vector = vector / np.abs(vector).max()
                found.append(_all_filters(vector / np.linalg.norm(vector), n, cosine))
                earlier += [found[-1][:k] for k in range(len(found[-1]))]
            ends = np.cumsum([0, *map(len, earlier)]).astype(np.int32)
            chosen = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), [len(x) for x in found])))
            yield pa.RecordBatch.from_arrays(
                [*chosen.columns, pa.array(np.concatenate(found)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(earlier)))],
                [*chosen.schema.names, "filter", "earlier"])

    schema = f"label {dict(distinct.dtypes)['label']}, embedding {kind}, first long, copies long"
    key = ["label", "dims", "filter"]
    placed = distinct.select("label", "embedding", F.col("first").cast("long"), "copies") \
                     .mapInArrow(place, f"{schema}, filter long, earlier array<long>").withColumn("dims", F.size("embedding"))
    full = cut_lineage(placed.groupBy(key).count().where(F.col("count") > BLOCK)
                       .select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "caps")
    full_caps = F.broadcast(full) if full.count() <= BROADCAST_CAPS else full
    blocks = F.coalesce("blocks", F.lit(1))
    placed = placed.join(full_caps, key, "left").withColumn("own", F.pmod(F.xxhash64("first"), blocks).cast("int")) \
                   .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))) \
                   .select("label", "dims", "filter", "earlier", "first", "copies", "embedding", "own",
                           F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                           F.pmod("filter", F.lit(shards)).alias("shard"))

    def compare(group: pa.Table) -> pa.Table:
        """Links of each vector in the caps of one shard, and the smallest vector reached there."""
        group = group.combine_chunks()
        filters, first, copies, own = (group.column(c).to_numpy() for c in ("filter", "first", "copies", "own"))
        within = group.column("i")[0].as_py() == group.column("j")[0].as_py()
        vectors = np.stack(group.column("embedding").to_numpy()).astype(np.float64)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        earlier = group.column("earlier").to_numpy()
        out = []
        order = np.lexsort((first, filters))
        for rows in np.split(order, np.flatnonzero(np.diff(filters[order])) + 1):
            if len(rows) > 1:
                close = _linked(vectors[rows], [earlier[r] for r in rows], None if within else own[rows], cosine)
                some = close.any(axis=1)
                if some.any():
                    out.append((first[rows][some], first[rows][_roots(close)][some], (close @ copies[rows])[some]))
        src, dst, links = (np.concatenate(x) for x in zip(*out, strict=True)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"src": src, "dst": dst, "links": pa.array(links, pa.int64())})

    met = cut_lineage(placed.groupBy("label", "dims", "shard", "i", "j").applyInArrow(compare, "src long, dst long, links long"), "met")
    counts = met.groupBy(F.col("src").alias("first")).agg(F.sum("links").alias("links"))
    groups = cut_lineage(connected_components(met.select("src", "dst")), "groups").toDF("first", "component")
    known = distinct.join(counts, "first", "left").join(groups, "first", "left") \
                    .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "first").alias("component"))
    result = rows.join(known, ["label", "embedding"], "left") \
                 .select("vec_id", F.when(F.col("vec_id").isNull() | F.col("n_links").isNull(), 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
                         F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).cast("long").alias("component_id")) \
                 .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    release(full)
    return result


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.93 or more, as link counts and components."""
    return near_vectors(table(spark, base_dir, "embeddings"))
