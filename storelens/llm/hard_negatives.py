"""Hard negatives for training an embedding model: rows of another label that score
high, but not too high, beside an anchor's nearest rows of its own label.

The score is the inner product of whole-number vectors, so it is exact.  Anchors are
searched for in blocks of bounded size against all rows.

* A block's anchors are clustered by direction.  In every batch of rows, a cluster
  sorts the rows once by the highest score that their angle to the cluster's centre
  and its width allow.  All members walk that one list, and a member is done when
  the bound falls below the scores it has: no later row can enter its results.
* A first pass over a share of the rows finds each anchor's results so far.  With
  their last score to beat, the second pass, over the other rows, returns little
  that is not in the end result.  The share is the square root of the number of
  partitions, which makes the two passes return about as much.

The first search is for the best rows of the same label.  Their scores give each
anchor the windows of the second search, for rows of other labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import stored

#: Anchors that are searched for at once; their vectors and windows are broadcast.
BLOCK = 8192
#: Mean number of anchors in a cluster.
CLUSTER = 64
#: Rows of the shared list that members score at a time.
STEP = 2048
#: Inner products stay exact as floating-point numbers below this.
EXACT = 2.0**53

FOUND = "anchor_id long, slot int, vec_id long, score long"


class Anchors(NamedTuple):
    """Anchors and the scores that each of their slots accepts: at most ``high``, at
    least ``low``.  Rows of the same label are wanted, or those of others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    high: np.ndarray
    low: np.ndarray
    same_label: bool
    clusters: list[np.ndarray]


def cluster(vectors: np.ndarray, rounds: int = 5) -> list[np.ndarray]:
    """Groups of vectors by direction: each joins the nearest of some centres, which then
    move to the mean direction of their group."""
    directions = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = directions[:: max(1, CLUSTER)]
    for _ in range(rounds):
        nearest = np.argmax(directions @ centres.T, axis=1)
        centres = np.stack([directions[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
    nearest = np.argmax(directions @ centres.T, axis=1)
    return [np.flatnonzero(nearest == c) for c in np.unique(nearest)]


def bounds(rows: np.ndarray, members: np.ndarray) -> np.ndarray:
    """For each row, a number that times a member's length is its highest possible score."""
    lengths, own = np.linalg.norm(rows, axis=1), np.linalg.norm(members, axis=1)
    directions = members / np.maximum(own, 1e-300)[:, None]
    centre = directions.sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    width = np.arccos(np.clip(directions @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(rows @ centre / np.maximum(lengths, 1e-300), -1, 1))
    # A little more than the exact bound makes up for rounding.
    return lengths * np.minimum(np.cos(np.maximum(angle - width, 0)) + 1e-9, 1) * (1 + 1e-9)


def _best(anchor: np.ndarray, slot: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first ``k`` of each anchor and slot, and each one's rank."""
    order = np.lexsort((ids, -scores, slot, anchor))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (np.diff(anchor[order]) != 0) | (np.diff(slot[order]) != 0)
    begins = np.flatnonzero(fresh)
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order)))
    return order[rank < k], rank[rank < k]


def walk(anchors: Anchors, members: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Anchor, slot, id and score of the first ``k`` rows for each slot of the members."""
    vectors, high = anchors.vectors[members], anchors.high[members]
    low = anchors.low[members].copy()  # rises with what is found
    lengths = np.linalg.norm(vectors, axis=1)
    bound = bounds(rows, vectors)
    order = np.argsort(-bound, kind="stable")
    held = tuple(np.empty(0, np.int64) for _ in range(4))
    for begin in range(0, len(order), STEP):
        least = np.where(low <= high, low, np.inf).min(axis=1)
        walking = np.flatnonzero(lengths * bound[order[begin]] >= least)
        if not len(walking):
            break
        some = order[begin : begin + STEP]
        scores = vectors[walking] @ rows[some].T
        member, row = np.nonzero(scores >= least[walking, None])
        score, member, row = scores[member, row], walking[member], some[row]
        own = anchors.labels[members[member]] == labels[row]
        wanted = np.flatnonzero((own if anchors.same_label else ~own) & (ids[row] != anchors.ids[members[member]]))
        member, row, score = member[wanted], row[wanted], score[wanted]
        hit, slot = np.nonzero((score[:, None] <= high[member]) & (score[:, None] >= low[member]))
        if not len(hit):
            continue
        fresh = (member[hit], slot, ids[row[hit]], score[hit].astype(np.int64))
        held = tuple(np.concatenate(pair) for pair in zip(held, fresh))
        best, rank = _best(*held, k)
        held = tuple(part[best] for part in held)
        last = rank == k - 1
        low[held[0][last], held[1][last]] = held[3][last]
    return (members[held[0]], *held[1:])


def _search(rows: DataFrame, anchors: Anchors, k: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            vectors = _matrix(batch.column("vector"), anchors.vectors.shape[1])
            found = [walk(anchors, members, ids, labels, vectors, k) for members in anchors.clusters]
            anchor, slot, own, score = (np.concatenate(parts) for parts in zip(*found))
            columns = [anchors.ids[anchor], slot.astype(np.int32), own, score]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["anchor_id", "slot", "vec_id", "score"])

    return rows.mapInArrow(search, FOUND)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    if len(out) and np.square(out).sum(axis=1).max() >= EXACT:
        raise ValueError("vectors are too long for exact scores")
    return out


def _first(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_twice(rows: DataFrame, anchors: Anchors, k: int, share: int) -> DataFrame:
    """The first ``k`` rows for every anchor and slot."""
    early = F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0
    found = stored(_first(_search(rows.where(early), anchors, k), k), "early-neighbours")
    last = found.where(F.col("rank") == k).select("anchor_id", "slot", "score").toArrow()
    low = anchors.low.copy()
    at = np.searchsorted(anchors.ids, last.column("anchor_id").to_numpy())
    low[at, last.column("slot").to_numpy()] = last.column("score").to_numpy()
    others = _search(rows.where(~early), anchors._replace(low=low), k)
    return _first(found.drop("rank").unionByName(others), k)


def hard_negatives(
    rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, block: int = BLOCK
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    A component x counts as floor(256 x).  Anchors are the rows whose id ``every``
    divides.  Each has as positives its ``positives`` best rows of the same label, and
    for each of those the ``negatives`` best rows of other labels that score from
    ``low`` to ``high`` percent of it; ties go by smaller id.  Rows with a null label,
    vector or component, or one that is not finite, take no part.  A shorter vector
    ends in zeros.  Ids are unique; repeated rows count as rows of their own, but not
    as anchors.  Empty tables, and anchors without positives, give no rows.
    """
    whole = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = rows.where(f"vec_id is not null and label is not null and embedding is not null and {whole}").selectExpr(
        "cast(vec_id as long) vec_id", "cast(label as long) label", "transform(embedding, x -> floor(256 * double(x))) vector"
    )
    anchors = rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = -(-anchors.count() // block)
    share = max(2, round(rows.rdd.getNumPartitions() ** 0.5))
    result = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for number in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids, labels = own.column("vec_id").to_numpy(), own.column("label").to_numpy()
        vectors = _matrix(own.column("vector").combine_chunks(), width)
        one = np.ones((len(ids), 1))
        wanted = Anchors(ids, labels, vectors, np.inf * one, -np.inf * one, True, cluster(vectors))
        near = stored(_search_twice(rows, wanted, positives, share), "positives")
        rank, anchor, score = (near.select("rank", "anchor_id", "score").toArrow().column(i).to_numpy() for i in range(3))
        # Windows in whole numbers; a slot without a positive accepts nothing.
        most, least = np.full((len(ids), positives), -np.inf), np.full((len(ids), positives), np.inf)
        at = (np.searchsorted(ids, anchor), rank - 1)
        most[at], least[at] = high * score // 100, -(-low * score // 100)
        found = _search_twice(rows, wanted._replace(high=most, low=least, same_label=False), negatives, share)
        found = found.selectExpr("anchor_id", "slot + 1 as place", "vec_id as negative_id", "score as negative_score", "rank")
        near = near.selectExpr("anchor_id", "rank as place", "vec_id as positive_id", "score as positive_score")
        pairs = found.join(near, ["anchor_id", "place"]).select(result.columns)
        result = result.unionByName(stored(pairs, "hard-negatives"))
    return result
