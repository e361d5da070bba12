"""Near-duplicate vectors: spherical k-means cells, packed into blocks that are compared in pairs.

Cell centres are fitted on a bounded sample, and every vector is at home in the cell of its nearest centre.  Large cells
are cut into blocks, and a block is stored as one row.  Pairs of blocks are read from there when they are compared, so
that disk use grows with the vectors and not with the pairs.  Of two cells, only the vectors near enough to the border to
have a close one beyond it are compared.  So every close pair is found, exactly once.  Where vectors have no clusters, no
border is far: the number of comparisons then grows with the square of the vectors.

Vectors of different lengths are never close; each length has cells of its own.  Vectors that are null, zero, or hold null
or non-finite components have no direction: they link with nothing and are their own component.  Equal vectors are compared once and counted each.  A null
``vec_id`` keeps its row, and takes part in links, but is never a component's id unless all ids in it are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powercohort.llm.tables import stored
from powercohort.operators.components import connected_components
from powercohort.session import materialize

SAMPLE = 20_000
BLOCK = 5_000
TILE = 512  # vectors of a block that are compared at once with all of another
PART_BYTES = 16 << 20  # of blocks that a task holds from either side
ROUNDS = 12


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int, seed: int = 7) -> np.ndarray:
    """Centres of spherical k-means over unit vectors; a cell that runs empty takes a random vector."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(ROUNDS):
        home = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        order = np.argsort(home, kind="stable")
        present, starts = np.unique(home[order], return_index=True)
        sums = sample[rng.integers(len(sample), size=len(centres))].copy()
        sums[present] = np.add.reduceat(sample[order], starts)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def near_border(vectors: np.ndarray, home: np.ndarray, others: np.ndarray, min_cosine: float) -> np.ndarray:
    """For unit vectors of the cell with centre ``home``: which can be as close as ``min_cosine`` to a member of each other cell.

    The border between two cells is the plane halfway between their centres.  From a vector at distance d to it, no unit
    vector beyond has a cosine above the square root of 1 - d squared.
    """
    apart = np.sqrt(np.maximum(2 - 2 * others @ home, 0))
    reach = np.sqrt(1 - min_cosine**2) if 0 < min_cosine <= 1 else 1.0
    return (vectors @ home)[:, None] - vectors @ others.T <= reach * apart + 1e-7


def _usable() -> Column:
    """Whether a vector has a direction."""
    return F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)


def _keys() -> list[Column]:
    """128 bits that stand for a usable vector, so that results find their vectors without exchanging these again."""
    return [F.when(_usable(), F.xxhash64("embedding")).alias("key"), F.xxhash64(F.lit(1), "embedding").alias("key_2")]


def _centres(usable: DataFrame, widths: dict[int, int], sample: int) -> dict[int, np.ndarray]:
    """Cell centres for each length that more than one block of vectors has."""
    centres = {}
    for width, number in widths.items():
        if number > BLOCK:  # fewer are one cell
            # A little more than the sample is picked by hash, so that few vectors reach the task that trims it.
            picked = F.pmod(F.xxhash64("embedding"), F.lit(number)) < int(1.2 * sample)
            chosen = usable.where((F.col("width") == width) & picked).select("embedding").distinct()
            rows = chosen.orderBy(F.xxhash64("embedding")).limit(sample).toPandas()
            centres[width] = fit_cells(unit(np.stack(rows.embedding).astype(float)), -(-number // BLOCK))
    return centres


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.9, sample: int = SAMPLE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (others linked directly) and ``component_id`` (smallest id reachable)."""
    usable = vectors.where(_usable()).select("vec_id", "embedding", F.size("embedding").alias("width"))
    distinct = F.approx_count_distinct(F.xxhash64("embedding"))
    widths = {r.width: r.vectors for r in usable.groupBy("width").agg(distinct.alias("vectors")).collect()}
    if not widths:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    centres = vectors.sparkSession.sparkContext.broadcast(_centres(usable, widths, sample))
    blocks = _blocks(usable, widths, centres, min_cosine)
    classes = stored(blocks.select(F.inline("members")), "vector-classes")
    found = stored(_compare(blocks, centres, min_cosine), "vector-links")
    counts = found.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    roots = connected_components(found.select("node", "link")).withColumnRenamed("root", "top")
    joined = classes.join(counts, "node", "left").join(roots, "node", "left").withColumn("top", F.coalesce("top", "node"))
    ids = joined.groupBy("top").agg(F.min("first_id").alias("component_id"))
    links = F.col("n") - 1 + F.coalesce("n_near", F.lit(0))
    known = joined.withColumn("n_links", links).join(ids, "top").select("key", "key_2", "n_links", "component_id")
    return vectors.select("vec_id", *_keys()).join(known, ["key", "key_2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def _blocks(usable: DataFrame, widths: dict[int, int], centres: Broadcast, min_cosine: float) -> DataFrame:
    """Distinct vectors in blocks of one cell: their ``members``, packed ``vectors``, and the ``later`` cells they may link to."""
    types = dict(usable.dtypes)
    single = types["embedding"] == "array<float>"

    @F.pandas_udf("int")
    def home(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            cells = pd.Series(0, x.index, dtype="int32")
            for width, same in x.groupby(x.map(len)):
                if width in centres.value:
                    for at in range(0, len(same), 1000):
                        part = same.iloc[at : at + 1000]
                        near = unit(np.stack(part).astype(float)) @ centres.value[width].T
                        cells[part.index] = near.argmax(1).astype("int32")
            yield cells

    def packed(group: pa.Table) -> pa.Table:
        block, width, cell = (group[c][0].as_py() for c in ("block", "width", "cell"))
        flat = np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in group["embedding"].chunks])
        x = flat.reshape(-1, width).astype("float32" if single else "float64")
        others = centres.value[width][cell + 1 :] if width in centres.value else np.zeros((0, width))
        later = np.zeros(len(others), bool)
        for at in range(0, len(x) if len(others) else 0, 1000):
            part = unit(x[at : at + 1000].astype(float))
            later |= near_border(part, centres.value[width][cell], others, min_cosine).any(0)
        nodes = pa.array((block << 32) + np.arange(len(x)))
        kept = ["n", "first_id", "key", "key_2"]
        members = pa.StructArray.from_arrays([nodes, *(group[c].combine_chunks() for c in kept)], ["node", *kept])
        return pa.table({
            "block": pa.array([block], "int64"), "width": pa.array([width], "int32"), "cell": pa.array([cell], "int32"),
            "later": pa.array([cell + 1 + np.nonzero(later)[0]], pa.list_(pa.int32())),
            "members": pa.ListArray.from_arrays(pa.array([0, len(x)], "int32"), members),
            "vectors": pa.array([x.tobytes()], pa.binary()),
        })

    distinct = F.approx_count_distinct(F.xxhash64("embedding")).alias("vectors")
    sizes = {(r.width, r.cell): r.vectors for r in usable.groupBy("width", home("embedding").alias("cell")).agg(distinct).collect()}
    cells, first = [], 0
    for width in widths:
        for cell in range(len(centres.value.get(width, [0]))):  # the sample bounds their number
            parts = max(1, -(-sizes.get((width, cell), 0) // BLOCK))
            cells.append((width, cell, first, parts))
            first += parts
    cut = usable.sparkSession.createDataFrame(cells, "width int, cell int, first long, parts long")
    classes = usable.groupBy("width", "embedding").agg(F.count("*").alias("n"), F.min("vec_id").alias("first_id"))
    dealt = classes.withColumn("cell", home("embedding")).join(F.broadcast(cut), ["width", "cell"]).select(
        (F.col("first") + F.pmod(F.xxhash64("embedding"), F.col("parts"))).alias("block"),
        "width", "cell", "n", "first_id", *_keys(), "embedding",
    )
    schema = (
        "block long, width int, cell int, later array<int>, vectors binary, "
        f"members array<struct<node: long, n: long, first_id: {types['vec_id']}, key: long, key_2: long>>"
    )
    size = sum(width * number for width, number in widths.items()) * (4 if single else 8)
    return materialize(dealt.groupBy("block").applyInArrow(packed, schema).coalesce(max(8, -(-size // PART_BYTES))))


def _compare(blocks: DataFrame, centres: Broadcast, min_cosine: float) -> DataFrame:
    """Per vector and part of a pair of blocks: the number of close vectors (``n_near``) and one of the links that connect them."""
    a, b = (
        blocks.select(
            *(F.col(c).alias(f"{c}_{side}") for c in ("block", "width", "cell", "later", "vectors")),
            F.col("members.node").alias(f"nodes_{side}"), F.col("members.n").alias(f"counts_{side}"),
        )
        for side in "ab"
    )
    in_cell = (F.col("cell_a") == F.col("cell_b")) & (F.col("block_a") <= F.col("block_b"))
    meet = (F.col("width_a") == F.col("width_b")) & (in_cell | F.array_contains("later_a", F.col("cell_b")))
    # Replicated blocks are read again from where they are stored, while a shuffle would write a copy for each pair.
    pairs = a.join(b.hint("shuffle_replicate_nl"), meet).drop("later_a", "later_b", "width_b")

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                yield from _close(pair, centres.value.get(pair.width_a), min_cosine)

    return pairs.mapInPandas(close, "node long, n_near long, link long")


def _close(pair, centres: np.ndarray | None, min_cosine: float) -> Iterator[pd.DataFrame]:
    """The links between two blocks, or within one.

    Products in single precision tell which vectors can have a close one; only these are compared in double precision.
    """
    sides = []
    for vectors, nodes, counts, cell, other in (
        (pair.vectors_a, pair.nodes_a, pair.counts_a, pair.cell_a, pair.cell_b),
        (pair.vectors_b, pair.nodes_b, pair.counts_b, pair.cell_b, pair.cell_a),
    ):
        kind = f"f{len(vectors) // (len(nodes) * pair.width_a)}"
        x = unit(np.frombuffer(vectors, kind).reshape(len(nodes), -1).astype(float))
        if cell != other:
            meets = near_border(x, centres[cell], centres[[other]], min_cosine)[:, 0]
            x, nodes, counts = x[meets], nodes[meets], counts[meets]
        sides.append((x, nodes, counts))
    (a, nodes_a, counts_a), (b, nodes_b, counts_b) = sides
    if not len(a) or not len(b):
        return
    rough_a, rough_b = a.astype("float32"), b.astype("float32")
    least = min_cosine - (pair.width_a + 2) * 2 * np.finfo("float32").eps  # no close pair's rough product is below it
    for at in range(0, len(a), TILE):
        rough = rough_a[at : at + TILE] @ rough_b.T
        rows = np.nonzero(rough.max(1) >= least)[0]
        if len(rows):
            columns = np.nonzero(rough[rows].max(0) >= least)[0]
            rows += at
            near = a[rows] @ b[columns].T >= min_cosine
            if pair.block_a == pair.block_b:
                near &= rows[:, None] < columns  # each pair once, and no vector with itself
            yield _links(nodes_a[rows], counts_a[rows], nodes_b[columns], counts_b[columns], near)


def _links(nodes_a: np.ndarray, counts_a: np.ndarray, nodes_b: np.ndarray, counts_b: np.ndarray, near: np.ndarray) -> pd.DataFrame:
    """Counts for all that are ``near`` another, and a link from each to the smallest node that it can reach within ``near``."""
    hit_a, hit_b = near.any(1), near.any(0)
    near = near[hit_a][:, hit_b]
    nodes_a, counts_a, nodes_b, counts_b = nodes_a[hit_a], counts_a[hit_a], nodes_b[hit_b], counts_b[hit_b]
    label_a, label_b = nodes_a, nodes_b
    while len(nodes_a):  # pass the smallest label to and fro until it has reached all that are connected
        big = np.iinfo(np.int64).max
        over_b = np.minimum(label_b, np.where(near, label_a[:, None], big).min(0))
        over_a = np.minimum(label_a, np.where(near, over_b[None, :], big).min(1))
        if (over_a == label_a).all() and (over_b == label_b).all():
            break
        label_a, label_b = over_a, over_b
    return pd.DataFrame({
        "node": np.concatenate([nodes_a, nodes_b]), "n_near": np.concatenate([near @ counts_b, near.T @ counts_a]),
        "link": np.concatenate([label_a, label_b]),
    })
