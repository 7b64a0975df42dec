"""Hard negatives: for an anchor and each of its nearest rows of the same label, the
rows of other labels that score almost as high.

Rows are filed in a multiway tree.  Each node has a few split points, far apart,
and a row goes to the child of the one it is nearest to.  For every split point and
every child the node stores between which distances from the point the child's rows
lie.  An anchor looks for scores in a window, which is a ring of distances around
it, so a child whose range the ring can't meet, seen from any split point, is left
out with all below it.  The leaves that remain are compared exactly.

The shape of the tree comes from a bounded sample, its ranges from all rows.  Scores
that the sample's own rows reach narrow the windows from the start.  Results are
exact for every tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrodam.llm import sampling
from hydrodam.llm.blocks import AT_ONCE, best, matrix, meet
from hydrodam.workspace import checkpoint_root

FAN = 8          # split points of a node
LEAF = 4096      # rows that need no further split, about
SAMPLE = 10_000  # rows that the tree is shaped by
SHOWN = 1000     # of these, how many narrow the windows


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


class Tree:
    """Nodes are numbered; a child is another node's number, or one less than minus a leaf's."""

    def __init__(self, sample: np.ndarray, share: float):
        """``share`` is how many rows each one of the sample stands for."""
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.leaves = 0
        self.root = self.grow(sample, share)

    def grow(self, sample: np.ndarray, share: float) -> int:
        points = self.spread_out(sample) if len(sample) * share > LEAF and len(sample) > 4 * FAN else sample[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node, owner = len(self.points), distances(sample, points).argmin(1)
        self.points.append(np.vstack([points, np.zeros(sample.shape[1])]))  # from the origin, distances are lengths
        self.low.append(np.full((len(points) + 1, len(points)), np.inf))
        self.high.append(np.full((len(points) + 1, len(points)), -np.inf))
        self.children.append([])
        self.children[node] = [self.grow(sample[owner == i], share) for i in range(len(points))]
        return node

    @staticmethod
    def spread_out(sample: np.ndarray) -> np.ndarray:
        """Different split points, each the farthest from those before it."""
        some, chosen = sample[:: max(1, len(sample) // (8 * FAN))], [0]
        gap = distances(some, some[:1])[:, 0]
        while len(chosen) < FAN and gap.max() > 1e-9 * (1 + np.abs(some).max()):
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(some, some[chosen[-1:]])[:, 0])
            gap[chosen] = 0
        return some[chosen]

    def file(self, rows: np.ndarray, learn: bool = False) -> np.ndarray:
        """The leaf of each row; with ``learn`` the ranges on the way take the rows in."""
        leaf, todo = np.zeros(len(rows), np.int64), [(self.root, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if node < 0:
                leaf[own] = -node
                continue
            gaps = distances(rows[own], self.points[node])
            nearest = gaps[:, :-1].argmin(1)
            for i, child in enumerate(self.children[node]):
                there = nearest == i
                if there.any():
                    if learn:
                        self.low[node][:, i] = np.minimum(self.low[node][:, i], gaps[there].min(0))
                        self.high[node][:, i] = np.maximum(self.high[node][:, i], gaps[there].max(0))
                    todo.append((child, own[there]))
        return leaf

    def visit(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[list[int]]:
        """The leaves that may hold rows whose score with the anchor is in its window."""
        found, todo = [[] for _ in anchors], [(self.root, np.arange(len(anchors)))]
        while todo:
            node, own = todo.pop()
            if node < 0:
                for i in own:
                    found[i].append(-node)
                continue
            low, high = self.low[node], self.high[node]
            gaps = distances(anchors[own], self.points[node])
            size = gaps[:, -1:] ** 2
            far2 = size + high[-1] ** 2 - 2 * least[own, None]
            near2 = size + low[-1] ** 2 - 2 * most[own, None]
            slack = 1e-6 * (1 + gaps.max(1, keepdims=True) + np.where(np.isfinite(high[-1]), high[-1], 0))
            far, near = np.sqrt(np.maximum(far2, 0)) + slack, np.sqrt(np.maximum(near2, 0)) - slack
            gaps = gaps[:, :, None]
            meets = (low <= gaps + far[:, None]) & (high >= np.maximum(gaps - far[:, None], near[:, None] - gaps))
            open_ = meets.all(1) & (far2 >= -slack * (1 + np.abs(far))) & (high[-1] >= 0)
            todo += [(child, own[open_[:, i]]) for i, child in enumerate(self.children[node]) if open_[:, i].any()]
        return found


def learn_ranges(tree: Tree, rows: DataFrame, width: int) -> None:
    """Takes the distances of all rows into the tree, whose size doesn't depend on theirs."""
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tree.file(matrix(batch.vector, width), learn=True)
        for node, (low, high) in enumerate(zip(tree.low, tree.high)):
            point, child = np.nonzero(np.isfinite(low))
            yield pd.DataFrame({"node": node, "point": point, "child": child, "low": low[point, child], "high": high[point, child]})

    found = rows.select("vector").mapInPandas(ranges, "node long, point long, child long, low double, high double")
    for r in found.groupBy("node", "point", "child").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        tree.low[r.node][r.point, r.child], tree.high[r.node][r.point, r.child] = r.low, r.high


def first_positives(width: int, count: int):
    """For ``meet``: each anchor's best rows of its label in a block."""
    def compare(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor": [], "id": [], "score": []}, dtype="int64")]
        if len(rows) and len(anchors):
            data, ids, labels = matrix(rows.vector, width), rows.id.to_numpy(), rows.label.to_numpy()
            for at in range(0, len(anchors), AT_ONCE):
                some = anchors[at:at + AT_ONCE]
                asked = some.id.to_numpy()
                scores = matrix(some.vector, width) @ data.T
                scores[(some.label.to_numpy()[:, None] != labels) | (asked[:, None] == ids)] = -np.inf
                found.append(top(scores, asked, ids, count))
        return pd.concat(found)

    return compare


def top(scores: np.ndarray, asked: np.ndarray, ids: np.ndarray, count: int) -> pd.DataFrame:
    """Each row's first ``count`` finite scores, higher ones first, then by id."""
    last = np.partition(scores, -count, axis=1)[:, -count] if count < scores.shape[1] else np.full(len(scores), -np.inf)
    anchor, row = np.nonzero((scores >= last[:, None]) & np.isfinite(scores))
    kept = best(anchor, scores[anchor, row], ids[row], count)
    anchor, row = anchor[kept], row[kept]
    return pd.DataFrame({"anchor": asked[anchor], "id": ids[row], "score": scores[anchor, row].astype(np.int64)})


def in_window(scores: np.ndarray, positive: np.ndarray, low: int) -> np.ndarray:
    return (100 * scores >= low * positive) & (scores <= positive)


def first_negatives(width: int, count: int, low: int):
    """For ``meet``: for each anchor and positive, the best rows of other labels in the window."""
    def compare(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor": [], "id": [], "score": [], "positive": []}, dtype="int64")]
        if len(rows) and len(anchors):
            data, ids, labels = matrix(rows.vector, width), rows.id.to_numpy(), rows.label.to_numpy()
            for at in range(0, len(anchors), AT_ONCE):
                some = anchors[at:at + AT_ONCE]
                scores = matrix(some.vector, width) @ data.T
                scores[some.label.to_numpy()[:, None] == labels] = np.nan
                for i in range(some.scores.map(len).max()):
                    positive = np.array([x[i] if i < len(x) else np.nan for x in some.scores], float)
                    fit = np.where(in_window(scores, positive[:, None], low), scores, -np.inf)
                    found.append(top(fit, some.id.to_numpy(), ids, count).assign(positive=i))
        return pd.concat(found)

    return compare


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, low: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    Scores are inner products of components rounded down to whole multiples of 1 /
    ``scale``.  The rows for which ``anchors`` holds are anchors; the ``positives`` other
    rows of the same label with the highest scores are their positives.  For each of
    these, the ``negatives`` best rows of other labels are returned that score at least
    ``low`` percent of it and not more than it.  Ties go to the smaller key.

    Rows with a null label or vector, or a null or non-finite component, take no
    part; shorter vectors count as filled up with zeros.  Scores must stay below
    2^53.  ``key`` must be a unique number."""
    checkpoint_root(rows.sparkSession)
    finite = lambda v: F.forall(v, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    value = F.col(f"`{vector}`").cast("array<double>")
    given = (rows.where(F.col(f"`{label}`").isNotNull() & F.col(f"`{key}`").isNotNull())
             .select(F.col(f"`{key}`").alias("id"), F.xxhash64(f"`{label}`").alias("label"), value.alias("vector"),
                     F.coalesce(anchors, F.lit(False)).alias("asked"))
             .where(F.coalesce(finite("vector"), F.lit(False)))
             .select("id", "label", "asked", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector")).checkpoint())
    total, width = given.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).head()
    sample = sampling.sample(given.select("id", "label", "vector"), SAMPLE, total, "id").toPandas()
    data = matrix(sample.vector, width)
    tree = Tree(data, total / max(len(data), 1))
    learn_ranges(tree, given, width)
    shown, shown_ids, shown_labels = data[:SHOWN], sample.id.to_numpy()[:SHOWN], sample.label.to_numpy()[:SHOWN]

    @F.pandas_udf("long")
    def leaf(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.file(matrix(vectors, width)))

    def last_of(scores: np.ndarray, count: int) -> np.ndarray:
        return np.partition(scores, -count, axis=1)[:, -count] if count <= scores.shape[1] else np.full(len(scores), -np.inf)

    @F.pandas_udf("array<long>")
    def near_leaves(ids: pd.Series, labels: pd.Series, vectors: pd.Series) -> pd.Series:
        """Where rows may score as high as those of the sample."""
        asked = matrix(vectors, width)
        scores = asked @ shown.T
        scores[(labels.to_numpy()[:, None] != shown_labels) | (ids.to_numpy()[:, None] == shown_ids)] = -np.inf
        return pd.Series(tree.visit(asked, last_of(scores, positives), np.full(len(asked), np.inf)), dtype=object)

    @F.pandas_udf("array<long>")
    def window_leaves(labels: pd.Series, vectors: pd.Series, wanted: pd.Series) -> pd.Series:
        """Where rows may lie in the window of any positive."""
        asked = matrix(vectors, width)
        scores = asked @ shown.T
        scores[labels.to_numpy()[:, None] == shown_labels] = np.nan
        least, most = np.full(len(asked), np.inf), np.array([max(x) for x in wanted], float)
        for i in range(wanted.map(len).max() if len(wanted) else 0):
            positive = np.array([x[i] if i < len(x) else np.nan for x in wanted], float)
            known = last_of(np.where(in_window(scores, positive[:, None], low), scores, -np.inf), negatives)
            least = np.fmin(least, np.maximum(low * positive / 100, known))
        return pd.Series(tree.visit(asked, least, most), dtype=object)

    filed = given.select("id", "label", "vector", leaf.asNondeterministic()("vector").alias("cell")).checkpoint()
    asked = given.where("asked").select("id", "label", "vector")
    searching = asked.withColumn("cell", F.explode(near_leaves.asNondeterministic()("id", "label", "vector")))
    found = meet(filed, searching, first_positives(width, positives), "anchor long, id long, score long")
    nth = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    own = (found.withColumn("nth", nth("anchor")).where(F.col("nth") <= positives).groupBy("anchor")
           .agg(F.array_sort(F.collect_list(F.struct("nth", "id", "score"))).alias("positives")).checkpoint())

    searching = (asked.join(own, F.col("id") == F.col("anchor"))
                 .select("id", "label", "vector", F.col("positives.score").alias("scores"))
                 .withColumn("cell", F.explode(window_leaves.asNondeterministic()("label", "vector", "scores"))))
    found = meet(filed, searching, first_negatives(width, negatives, low), "anchor long, id long, score long, positive long")
    return (found.withColumn("nth", nth("anchor", "positive")).where(F.col("nth") <= negatives).join(own, "anchor")
            .withColumn("of", F.get("positives", F.col("positive").cast("int")))
            .select(F.col("anchor").alias("anchor_id"), F.col("of.id").alias("positive_id"), F.col("nth").cast("int").alias("rank"),
                    F.col("id").alias("negative_id"), F.col("of.score").alias("positive_score"), F.col("score").alias("negative_score")))
