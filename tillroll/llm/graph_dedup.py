"""Near-duplicate vectors through hierarchical navigable small-world graphs.

The vectors of one label are dealt into shards of bounded size, each with a graph of
its own, and every vector searches every shard of its label. A search keeps a beam of
the nearest vectors met. When a beam holds nothing but duplicates there may be more,
so it is widened. Each shard is audited: for some vectors the links found are compared
with those of a full scan, and all beams are widened until none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import group_pieces, shuffle_partitions, usable_vectors
from tillroll.llm.components import connected_components
from tillroll.session import stored_copy
from tillroll.sources.tables import read_table

MIN_COSINE = 0.93
SHARD_ROWS = 16_384
DEGREE = 24
BEAM = 48
AUDITS = 64
_BATCH = 512


class SmallWorldGraph:
    """A layered neighbour graph over unit vectors, searched in batches.

    Layer 0 holds all vectors, each higher layer a sixteenth of the one below. As the
    vectors are in random order, a layer is a prefix of them.
    """

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM):
        self.vectors = vectors.astype(np.float32)
        self.layers: list[np.ndarray] = []  # neighbours per vector, padded with -1; top first
        sizes = [len(vectors)]
        while sizes[-1] > _BATCH:
            sizes.append(sizes[-1] // 16)
        for size in reversed(sizes):
            self.layers.append(self._connect(size, degree, beam))

    def _connect(self, size: int, degree: int, beam: int) -> np.ndarray:
        near = np.full((size, 2 * degree), -1, np.int32)
        done = 0
        while done < size:
            batch = np.arange(done, min(size, done + max(degree, min(_BATCH, done))))
            query = self.vectors[batch]
            inner = query @ query.T
            np.fill_diagonal(inner, -2)
            k = min(beam, len(batch) - 1)
            peers = np.argpartition(-inner, k - 1, axis=1)[:, :k] if k > 0 else inner[:, :0].astype(int)
            found, score = batch[peers], np.take_along_axis(inner, peers, 1)
            if done:
                old, old_score = self._walk(near, done, query, self._entries(query, done), beam)
                found, score = np.hstack([found, old]), np.hstack([score, old_score])
            chosen = self._spread(found, score, degree)
            near[batch, :degree] = chosen
            self._link_back(near, batch, chosen)
            done = batch[-1] + 1
        return near

    def _spread(self, found: np.ndarray, score: np.ndarray, degree: int) -> np.ndarray:
        """Half of the neighbours are the nearest, the others lie in different directions:
        each is nearer to the vector than to any neighbour chosen before it."""
        order = np.argsort(-score, axis=1)[:, : 2 * degree + degree // 2]
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        found = np.where(score > -2, found, -1)
        points = self.vectors[found]
        between = points @ points.transpose(0, 2, 1)
        apart = found >= 0
        for i in range(1, found.shape[1]):
            apart[:, i] &= ~(apart[:, :i] & (between[:, i, :i] > score[:, i, None])).any(axis=1)
        rank = np.where(found < 0, 4, np.where(np.arange(found.shape[1]) < degree // 2, 0, 2 - apart))
        best = np.argsort(rank, axis=1, kind="stable")[:, :degree]
        out = np.full((len(found), degree), -1, np.int32)
        out[:, : best.shape[1]] = np.take_along_axis(found, best, 1)
        return out

    def _link_back(self, near: np.ndarray, batch: np.ndarray, chosen: np.ndarray) -> None:
        """Add the reverse links; a full row gives up its latest ones."""
        row, column = np.nonzero(chosen >= 0)
        to, source = chosen[row, column], batch[row]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        first = np.concatenate([[0], np.flatnonzero(np.diff(to)) + 1]) if len(to) else np.zeros(0, int)
        nth = np.arange(len(to)) - np.repeat(first, np.diff([*first, len(to)]))
        half = near.shape[1] // 2
        used = (near[to, half:] >= 0).sum(axis=1)
        near[to, half + (used + nth) % half] = source

    def _entries(self, query: np.ndarray, size: int) -> np.ndarray:
        """Start points for a search in the layer below those already built."""
        top = min(size, 64, *map(len, self.layers[:1]))
        start = np.argsort(-(query @ self.vectors[:top].T), axis=1)[:, :4]
        for layer in self.layers:
            if len(layer) <= size:
                start = self._walk(layer, len(layer), query, start, 8)[0][:, :4]
        return start

    def _walk(
        self, near: np.ndarray, size: int, query: np.ndarray, start: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of all queries at once; scores of -2 mark empty places."""
        n, lines = len(query), np.arange(len(query))[:, None]
        seen = np.zeros((n, size + 1), bool)
        seen[:, size] = True  # where padding points
        start = np.where(start < 0, size, start)
        ids = np.full((n, beam), size, np.int64)
        score = np.full((n, beam), -2, np.float32)
        width = min(beam, start.shape[1])
        ids[:, :width] = start[:, :width]
        known = self.vectors[np.minimum(ids[:, :width], size - 1)]
        score[:, :width] = np.where(
            ids[:, :width] < size, np.einsum("qcd,qd->qc", known, query), -2
        )
        seen[lines, ids] = True
        open_ = score > -2
        active = np.arange(n)
        while len(active):
            at = np.where(open_[active], score[active], -3).argmax(axis=1)
            going = open_[active, at]
            active, at = active[going], at[going]
            if not len(active):
                break
            open_[active, at] = False
            step = near[ids[active, at]].astype(np.int64)
            step[step < 0] = size
            # A vector can be a neighbour both ways; sorting leaves one of the two.
            step.sort(axis=1)
            step[:, 1:][step[:, 1:] == step[:, :-1]] = size
            rows = active[:, None]
            fresh = ~seen[rows, step]
            seen[rows, step] = True
            points = self.vectors[np.where(fresh, step, 0)]
            value = np.matmul(points, query[active][:, :, None])[:, :, 0]
            value[~fresh] = -2
            all_ids = np.hstack([ids[active], step])
            all_score = np.hstack([score[active], value])
            all_open = np.hstack([open_[active], fresh])
            best = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
            ids[active] = np.take_along_axis(all_ids, best, 1)
            score[active] = np.take_along_axis(all_score, best, 1)
            open_[active] = np.take_along_axis(all_open, best, 1)
        return ids, score

    def search(self, query: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``beam`` nearest vectors found per query."""
        query = query.astype(np.float32)
        start = self._entries(query, len(self.vectors))
        return self._walk(self.layers[-1], len(self.vectors), query, start, beam)


class Shard:
    """One shard's vectors, their graph, and the beam that passed the audit."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, min_cosine: float):
        order = np.random.default_rng(42).permutation(len(ids))
        self.ids, self.unit = ids[order], vectors[order]
        self.min_cosine = min_cosine
        self.graph = SmallWorldGraph(self.unit)
        self.beam = BEAM
        audited = self.unit[:AUDITS]
        wanted = (audited @ self.unit.T >= min_cosine).sum()
        while self.beam < len(ids) and len(self.links(audited)[0]) < wanted:
            self.beam *= 2

    def links(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, member) positions of all pairs at or above the least cosine.

        A beam that holds only duplicates is widened; past a sixteenth of the shard a
        full scan costs less than a wider one.
        """
        out_q, out_m = [], []
        for at in range(0, len(query), _BATCH):
            left, beam = np.arange(at, min(at + _BATCH, len(query))), self.beam
            while len(left):
                if beam > max(2 * BEAM, len(self.ids) // 16):
                    q, member = np.nonzero(query[left] @ self.unit.T >= self.min_cosine)
                    out_q.append(left[q])
                    out_m.append(member)
                    break
                found, score = self.graph.search(query[left], beam)
                full = (score >= self.min_cosine - 1e-4).all(axis=1)
                q, column = np.nonzero((score >= self.min_cosine - 1e-4) & ~full[:, None])
                member = found[q, column]
                exact = np.einsum("ij,ij->i", query[left[q]], self.unit[member])
                sure = exact >= self.min_cosine
                out_q.append(left[q[sure]])
                out_m.append(member[sure])
                left, beam = left[full], 2 * beam
        return np.concatenate(out_q), np.concatenate(out_m)


    def checked_links(self, query: np.ndarray, own: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """``links``, with the beam widened until none is missing from up to ``AUDITS``
        queries that have one. If the queries are the shard's ``own`` vectors, those linked
        only to themselves are not audited."""
        while True:
            found, member = self.links(query)
            linked = np.unique(found[found != member] if own else found)
            audited = np.random.default_rng(42).permutation(linked)[:AUDITS]
            wanted = (query[audited] @ self.unit.T >= self.min_cosine).sum()
            if self.beam >= len(self.ids) or np.isin(found, audited).sum() >= wanted:
                return found, member
            self.beam *= 2


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _count_links(min_cosine: float):
    """Per vector and shard the number of links, and one link to each group of members
    that is connected within the shard."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, members, shard, root = None, [], None, None
        for key, rows in group_pieces(frames, ["label", "size", "shard", "guest"]):
            if key[:3] != held:
                if members:
                    yield finish(members, min_cosine)[2]
                held, members, shard, root = key[:3], [], None, None
            if not key[3]:
                members.append(rows)
                continue
            if shard is None:
                if not members:
                    continue
                shard, root, own = finish(members, min_cosine)
                members = []
                yield own
            yield describe(rows["id"].to_numpy(np.int64), shard, root, *shard.checked_links(_unit(rows["vector"])))
        if members:
            yield finish(members, min_cosine)[2]

    return count


def finish(members: list[pd.DataFrame], min_cosine: float) -> tuple[Shard, np.ndarray, pd.DataFrame]:
    """Build a shard and link its own members; ``root`` names each member's group."""
    rows = pd.concat(members)
    shard = Shard(rows["id"].to_numpy(np.int64), _unit(rows["vector"]), min_cosine)
    query, member = shard.checked_links(shard.unit, own=True)
    other = query != member
    query, member = query[other], member[other]
    root = shard.ids.copy()
    while len(query):
        before = root.copy()
        np.minimum.at(root, query, root[member])
        np.minimum.at(root, member, root[query])
        if (before == root).all():
            break
    return shard, root, describe(shard.ids, shard, root, query, member)


def describe(
    ids: np.ndarray, shard: Shard, root: np.ndarray, query: np.ndarray, member: np.ndarray
) -> pd.DataFrame:
    links = np.bincount(query, minlength=len(ids))
    pairs = np.unique(np.stack([query, root[member]]), axis=1) if len(query) else np.zeros((2, 0), int)
    return pd.DataFrame(
        {
            "id": np.concatenate([ids, ids[pairs[0]]]),
            "n_links": np.concatenate([links, np.zeros(pairs.shape[1], int)]),
            "root": np.concatenate([ids, pairs[1]]),
        }
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    min_cosine: float = MIN_COSINE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """``id_column``, ``n_links`` and ``component_id`` (the smallest id reachable by links).

    Vectors link when their labels are equal and their cosine is at least
    ``min_cosine``. Those with a null label, and vectors that are null, zero or hold null
    or non-finite components, link with nothing but are returned. Rows that repeat an id
    count as vectors of their own in ``n_links`` and give one result; null ids are left
    out. Groups of copies are never expanded into pairs of rows.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        F.col(label_column).cast("string").alias("label"),
    ).where("id is not null")
    usable = usable_vectors(rows.where("label is not null"), "vector")
    usable = usable.withColumn("size", F.size("vector"))
    sizes = usable.groupBy("label", "size").agg(
        F.ceil(F.count("*") / shard_rows).cast("int").alias("shards")
    )
    dealt = usable.join(stored_copy(sizes, "label-sizes"), ["label", "size"])
    dealt = dealt.withColumn("own", F.expr("cast(pmod(xxhash64(id), shards) as int)"))
    dealt = dealt.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    found = (
        dealt.withColumn("guest", F.col("shard") != F.col("own"))
        .select("label", "size", "shard", "guest", "id", "vector")
        .repartition(shuffle_partitions(vectors), "label", "size", "shard")
        .sortWithinPartitions("label", "size", "shard", "guest", "id")
        .mapInPandas(_count_links(min_cosine), "id long, n_links long, root long")
    )
    found = stored_copy(found, "vector-links")
    groups = connected_components(found.select("id", "root")).toDF("id", "component_id")
    counts = rows.select("id", F.lit(0).cast("long").alias("n_links")).union(
        found.select("id", "n_links")
    )
    return (
        counts.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id_column),
            "n_links",
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and survivor of every embedding."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
