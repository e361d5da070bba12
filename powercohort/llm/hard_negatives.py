"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Vectors are turned into integers, so scores are exact and ties are real.  With every row its angles to a few reference
directions are stored.  By the triangle inequality, two rows' angles to the same direction bound the angle between the rows,
and with their lengths the bounds hold for the score.  Only rows whose bounds overlap what is asked for are scored.

Anchors meet all rows in blocks of bounded size, and each block passes on its few best rows only.

Rows take no part if their id, label or vector is null, if the vector is empty or holds a null or non-finite component, or if its
scores would not fit in 64 bits.  Of rows that repeat an id, the first by label and vector takes part.  Vectors of
different lengths are never compared.  Other columns don't matter, and no anchors give no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powercohort.llm.tables import stored

#: A component x becomes the integer floor(256 * x).
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores between these percentages of its positive's score.
WINDOW = (80, 100)
DIRECTIONS = 12
#: Rows from which the reference directions are chosen, at most.
SAMPLE = 2_000
ANCHORS_PER_BLOCK = 10_000
#: Rows in a block: few while the table is small, so that all cores take part, and more as it grows.
ROWS_PER_BLOCK = (8_000, 100_000)
#: Error of an angle computed from a rounded cosine, with a wide margin.
ANGLE_ERROR = 1e-7
LONGEST = 2.0**31


def reference_directions(sample: np.ndarray, number: int = DIRECTIONS) -> np.ndarray:
    """Unit vectors chosen from a sample so that each is far from those before it."""
    lengths = np.linalg.norm(sample, axis=1, keepdims=True)
    sample = (sample / np.where(lengths > 0, lengths, 1))[lengths[:, 0] > 0]
    chosen: list[np.ndarray] = []
    nearest = np.full(len(sample), -np.inf)
    while len(sample) and len(chosen) < number:
        chosen.append(sample[nearest.argmin()])
        nearest = np.maximum(nearest, sample @ chosen[-1])
    return np.array(chosen)


def index(vectors: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Rows that take part: ``vec_id``, ``label``, ``width``, integer ``whole``, its ``length``, and ``angles``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows.withColumn("width", F.size("embedding")), "negatives-rows")
    directions = {}
    widths = rows.groupBy("width").agg(F.count("*").alias("n")).orderBy(F.desc("n")).limit(1).collect()
    for width, n in widths:  # other widths have directions of chance, whose bounds hold as well
        part = F.pmod(F.xxhash64("vec_id"), F.lit(n)) < 2 * sample
        picked = rows.where((F.col("width") == width) & part).select("embedding").limit(sample).toPandas()
        if len(picked):
            directions[width] = reference_directions(np.stack(picked.embedding).astype(float))

    @F.pandas_udf("struct<whole:array<long>,length:double,angles:array<double>>")
    def measured(x: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"whole": None, "length": np.inf, "angles": None}, x.index, dtype=object)
        for width, same in x.groupby(x.map(len)):
            whole = np.floor(SCALE * np.stack(same).astype(float))
            length = np.linalg.norm(whole, axis=1)
            fits = length < LONGEST
            whole, length, at = whole[fits], length[fits], same.index[fits]
            towards = directions.get(width)
            if towards is None or not len(towards):
                towards = np.random.default_rng(width).normal(size=(DIRECTIONS, width))
                towards /= np.linalg.norm(towards, axis=1, keepdims=True)
            cosines = (whole / np.where(length > 0, length, 1)[:, None]) @ towards.T
            out.loc[at, "whole"] = pd.Series(list(whole.astype("int64")), at, dtype=object)
            out.loc[at, "length"] = length
            out.loc[at, "angles"] = pd.Series(list(np.arccos(np.clip(cosines, -1, 1))), at, dtype=object)
        return out.astype({"length": float})

    found = rows.select("vec_id", "label", "width", measured("embedding").alias("made")).select("vec_id", "label", "width", "made.*")
    return stored(found.where(F.col("whole").isNotNull()), "negatives-angles")


class Rows:
    """A block of rows as matrices; scores and their bounds for one anchor at a time."""

    def __init__(self, rows: pd.DataFrame, longest_anchor: float) -> None:
        self.ids, self.labels = rows.vec_id.to_numpy(), rows.label.to_numpy()
        self.lengths = rows.length.to_numpy()
        self.angles = np.stack(rows.angles).T
        # Doubles hold whole numbers exactly up to 2 ** 53, and no partial sum exceeds the product of the lengths.
        exact = longest_anchor * self.lengths.max() < 2.0**53
        self.whole = np.stack(rows.whole).astype(float if exact else "int64")

    def bounds(self, anchor: tuple) -> tuple[np.ndarray, np.ndarray]:
        """No row's score lies outside of these."""
        apart, least, most = anchor.angles[:, None], 0.0, np.pi
        for mine, theirs in zip(apart, self.angles, strict=True):
            least = np.maximum(least, np.abs(mine - theirs))
            both = mine + theirs
            most = np.minimum(most, np.minimum(both, 2 * np.pi - both))
        reach = self.lengths * anchor.length
        margin = 1 + 1e-9 * reach
        low = reach * np.cos(np.minimum(most + ANGLE_ERROR, np.pi)) - margin
        return low, reach * np.cos(np.maximum(least - ANGLE_ERROR, 0)) + margin

    def scores(self, anchor: tuple, at: np.ndarray) -> np.ndarray:
        return (self.whole[at] @ anchor.whole.astype(self.whole.dtype)).astype("int64")

    def first(self, scores: np.ndarray, at: np.ndarray, number: int) -> np.ndarray:
        """Places of the highest scores; of equal ones, those of smaller ids."""
        if len(scores) > number:
            enough = np.nonzero(scores >= np.partition(scores, -number)[-number])[0]
            return enough[np.lexsort((self.ids[at[enough]], -scores[enough]))][:number]
        return np.lexsort((self.ids[at], -scores))


def _in_blocks(anchors: DataFrame, rows: DataFrame, by: list[str], found: Callable, schema: str) -> DataFrame:
    """Apply ``found`` to every block of anchors with every block of rows of the same ``by``."""
    key = F.xxhash64("vec_id")
    n, few, many = F.col("rows"), *map(F.lit, ROWS_PER_BLOCK)
    sizes = rows.groupBy(*by).agg(F.count("*").alias("rows")).join(
        anchors.groupBy(*by).agg(F.ceil(F.count("*") / ANCHORS_PER_BLOCK).cast("int").alias("anchor_blocks")), by
    ).withColumn("row_blocks", F.ceil(n / F.least(F.greatest(n / 100, few), many)).cast("int"))
    sizes = stored(sizes.drop("rows"), "negatives-blocks")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    own = lambda blocks: F.pmod(key, F.col(blocks)).cast("int")  # both sides need the same type to meet
    left = anchors.join(sizes, by).withColumns({"anchor_block": own("anchor_blocks"), "row_block": every("row_blocks")})
    right = rows.join(sizes, by).withColumns({"anchor_block": every("anchor_blocks"), "row_block": own("row_blocks")})
    left = left.select([F.col(c).alias(c) for c in left.columns])  # both come from one table; only aliases tell them apart
    blocks = [*by, "anchor_block", "row_block"]
    return left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInPandas(found, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score within the window below it.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks anchors by ``vec_id``.  A score is the inner
    product of two integer vectors; higher ones come first, and of equal ones the smaller id.  Positives are other rows of
    the anchor's label.  A negative of another label has at least ``window[0]`` and at most ``window[1]`` percent of
    the positive's score.  Fewer are returned where there are fewer.
    """
    rows = index(vectors)
    anchors = rows.where(is_anchor)
    lowest, highest = window

    def best_positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            block = Rows(rows, anchors.length.max())
            for a in anchors.itertuples():
                high = block.bounds(a)[1]
                high[block.ids == a.vec_id] = -np.inf
                at = np.nonzero(high > -np.inf)[0]
                if len(at) > positives:  # rows that can't beat the first few needn't be scored
                    probe = at[np.argpartition(high[at], -positives)[-positives:]]
                    at = at[high[at] >= block.scores(a, probe).min()]
                scores = block.scores(a, at)
                top = block.first(scores, at, positives)
                out += zip([a.vec_id] * len(top), block.ids[at[top]], scores[top], strict=True)
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    of_anchor = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = _in_blocks(anchors, rows, ["width", "label"], best_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = chosen.withColumn("place", F.row_number().over(of_anchor)).where(F.col("place") <= positives)
    asked = chosen.groupBy("anchor_id").agg(F.collect_list(F.col("positive_id")).alias("positive_ids"),
                                            F.collect_list(F.col("positive_score")).alias("positive_scores"))
    asked = stored(anchors.join(asked, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "negatives-anchors")

    def best_negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            block = Rows(rows, anchors.length.max())
            for a in anchors.itertuples():
                low, high = block.bounds(a)
                overlaps = np.zeros(len(low), bool)
                for score in set(a.positive_scores):
                    overlaps |= (100 * high >= lowest * score) & (100 * low <= highest * score)
                at = np.nonzero(overlaps & (block.labels != a.label))[0]
                scores = block.scores(a, at)
                for positive, score in zip(a.positive_ids, a.positive_scores, strict=True):
                    fits = np.nonzero((100 * scores >= lowest * score) & (100 * scores <= highest * score))[0]
                    top = fits[block.first(scores[fits], at[fits], negatives)]
                    out += [(a.vec_id, positive, score, i, s) for i, s in zip(block.ids[at[top]], scores[top], strict=True)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    of_positive = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = _in_blocks(asked, rows, ["width"], best_negatives,
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return found.withColumn("rank", F.row_number().over(of_positive)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
