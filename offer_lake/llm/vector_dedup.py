"""Near-duplicate vectors through a flat neighbour graph.

Vectors are dealt to clusters, each to more than one, so clusters overlap.
Every cluster shard builds a robust-pruned graph (near neighbours that point
in different directions, and some far ones); the neighbour lists a vector got
in its shards are united.  Each vector is then searched for greedily from the
shard's medoids, and from its first close match the search spreads over
everything within range.  An audit against brute force measures the recall,
and the overlap grows until it suffices.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.llm.texts import drawn_by_hash
from offer_lake.operators.components import connected_components

#: Cosine from which vectors are linked.
THRESHOLD = 0.9
#: Vectors the cluster centres are fitted on at most.
FIT_VECTORS = 16_384
#: Vectors per cluster, about, and the most clusters.
CLUSTER_SIZE, MOST_CLUSTERS = 2_000, 1_024
#: Vectors in one graph; larger clusters are cut into blocks.
BLOCK_SIZE = 12_000
#: Neighbours kept per vector and shard, and candidates they are chosen from.
DEGREE, CANDIDATES = 16, 48
#: How much closer a kept neighbour must be to a candidate to replace it.
ALPHA = 1.2
#: Best vectors a greedy search keeps in view.
BEAM = 12
#: Vectors with links an audit asks for, the most vectors it compares at once, and the recall that suffices.
AUDITED, AUDIT_BLOCK, ENOUGH_RECALL = 256, 4_096, 0.99


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``, the vector scaled to length one as packed doubles.

    ``unit`` is null for vectors that can't be compared: null, zero, or with
    a null or non-finite component.
    """

    @F.pandas_udf("binary")
    def scale(rows: pd.Series) -> pd.Series:
        out = []
        for row in rows:
            unit = None
            if row is not None and len(row):
                values = np.array(row, dtype=float) + 0.0
                largest = np.abs(values).max()
                if np.isfinite(largest) and largest > 0:
                    values /= largest
                    unit = (values / np.linalg.norm(values)).tobytes()
            out.append(unit)
        return pd.Series(out, dtype=object)

    return vectors.select("vec_id", scale("embedding").alias("unit")).checkpoint()


def stacked(units: pd.Series) -> np.ndarray:
    """Packed vectors as the rows of a matrix."""
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def by_length(units: pd.Series) -> dict[int, np.ndarray]:
    """Places of the packed vectors of each length in bytes."""
    lengths = np.fromiter(map(len, units), np.int64, len(units))
    return {int(length): np.flatnonzero(lengths == length) for length in np.unique(lengths)}


def fit_centres(items: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Cluster centres for each length of vectors, fitted on a bounded sample drawn by hash.

    Lengths too rare for the sample have no centres and make one cluster each.
    """
    drawn = items.where(drawn_by_hash(FIT_VECTORS / max(count, 1), "item")).select("item", "unit").collect()
    units = pd.Series([r.unit for r in sorted(drawn, key=lambda r: r["item"])], dtype=object)
    return {
        length: spherical_means(stacked(units.iloc[own]), min(count * len(own) // len(units) // CLUSTER_SIZE, MOST_CLUSTERS))
        for length, own in by_length(units).items()
    }


def spherical_means(sample: np.ndarray, clusters: int) -> np.ndarray:
    """Centres of about ``clusters`` clusters by spherical k-means."""
    clusters = max(1, min(clusters, len(sample)))
    centres = sample[np.random.default_rng(0).choice(len(sample), clusters, replace=False)]
    for _ in range(10):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def pruned_neighbours(units: np.ndarray) -> np.ndarray:
    """Row numbers of each vector's neighbours, -1 where it has fewer than ``DEGREE``.

    Candidates are the nearest vectors and some drawn at random.  The nearest
    is kept, candidates that lie much closer to it than to the vector go, and
    so on (robust pruning).
    """
    count = len(units)
    out = np.full((count, DEGREE), -1)
    if count < 2:
        return out
    draw = np.random.default_rng(1)
    near = min(CANDIDATES * 2 // 3, count - 1)
    small = units.astype(np.float32)
    for start in range(0, count, 500):
        own = np.arange(start, min(start + 500, count))
        cosine = small[own] @ small.T
        cosine[np.arange(len(own)), own] = -2
        nearest = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        chosen = np.hstack([nearest, draw.integers(0, count, (len(own), CANDIDATES - near))])
        # Squared distances between unit vectors: 2 - 2 * cosine.
        away = 2 - 2 * np.take_along_axis(cosine, chosen, axis=1)
        away[chosen == own[:, None]] = np.inf
        among = 2 - 2 * np.einsum("ijk,ilk->ijl", small[chosen], small[chosen])
        row = np.arange(len(own))
        for slot in range(DEGREE):
            best = away.argmin(axis=1)
            open_ = np.isfinite(away[row, best])
            out[own[open_], slot] = chosen[row, best][open_]
            away[ALPHA**2 * among[row, best] <= away] = np.inf
            away[row, best] = np.inf
    return out


def united_rows(lists: list[np.ndarray], place: dict[int, int]) -> np.ndarray:
    """Neighbour lists as a matrix of row numbers, with links in both directions."""
    pairs = [(i, place[n]) for i, row in enumerate(lists) for n in row if n in place]
    pairs = np.array(pairs, np.int64).reshape(-1, 2)
    pairs = np.unique(np.vstack([pairs, pairs[:, ::-1]]), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    degree = np.bincount(pairs[:, 0], minlength=len(lists))
    out = np.full((len(lists), max(int(degree.max(initial=0)), 1)), -1)
    slot = np.arange(len(pairs)) - np.repeat(np.cumsum(degree) - degree, degree)
    out[pairs[:, 0], slot] = pairs[:, 1]
    return out


def medoids(units: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Entry points: the vector nearest to the mean of each connected part of the graph."""
    part = np.arange(len(units))
    inner = np.where(neighbours < 0, np.arange(len(units))[:, None], neighbours)
    while True:
        lower = np.minimum(part, part[inner].min(axis=1))
        lower = lower[lower]
        if (lower == part).all():
            break
        part = lower
    heads, own = np.unique(part, return_inverse=True)
    means = np.zeros((len(heads), units.shape[1]))
    np.add.at(means, own, units)
    fit = np.einsum("ij,ij->i", units, means[own])
    order = np.lexsort((-fit, own))
    return order[np.searchsorted(own[order], np.arange(len(heads)))]


def search_range(units: np.ndarray, neighbours: np.ndarray, wanted: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``wanted``, row of ``units``) for the pairs found at ``threshold`` or above."""
    entries = medoids(units, neighbours)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, len(wanted), 1_000):
        own = wanted[start:start + 1_000]
        row = np.arange(len(own))[:, None]
        seen = np.zeros((len(own), len(units) + 1), bool)
        seen[:, -1] = True  # the place of missing neighbours, number -1
        cosine = own @ units[entries].T
        top = np.argsort(-cosine, axis=1)[:, :BEAM]
        beam, near = entries[top], np.take_along_axis(cosine, top, axis=1)
        seen[row, beam] = True
        expanded = np.zeros(beam.shape, bool)
        while not expanded.all():
            best = np.where(expanded, -3, near).argmax(axis=1)
            expanded[row[:, 0], best] = True
            more = neighbours[beam[row[:, 0], best]]
            fresh = ~seen[row, more]
            seen[row, more] = True
            cosine = np.where(fresh, np.einsum("ij,ikj->ik", own, units[more]), -3)
            beam, near = np.hstack([beam, more]), np.hstack([near, cosine])
            expanded = np.hstack([expanded, ~fresh])
            top = np.argsort(-near, axis=1, kind="stable")[:, :BEAM]
            beam, near, expanded = (np.take_along_axis(x, top, axis=1) for x in (beam, near, expanded))
        # From the matches in view, spread to neighbours while they stay within range.
        hit, slot = np.nonzero(near >= threshold)
        node = beam[hit, slot]
        seen[:, :-1] = False
        seen[hit, node] = True
        while len(hit):
            found.append((hit + start, node))
            next_hit, next_node = [], []
            for cut in range(0, len(hit), 20_000):
                part = slice(cut, cut + 20_000)
                more = neighbours[node[part]]
                who = np.repeat(hit[part], more.shape[1])
                more = more.ravel()
                fresh = ~seen[who, more]
                pairs = np.unique(who[fresh] * len(units) + more[fresh])
                who, more = pairs // len(units), pairs % len(units)
                seen[who, more] = True
                close = np.einsum("ij,ij->i", own[who], units[more]) >= threshold
                next_hit.append(who[close])
                next_node.append(more[close])
            hit, node = np.concatenate(next_hit), np.concatenate(next_node)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def shard_graph(shard: pd.DataFrame) -> pd.DataFrame:
    """Neighbours of every vector of one shard."""
    items = shard["item"].to_numpy()
    rows = pruned_neighbours(stacked(shard["unit"]))
    return pd.DataFrame({"item": items, "neighbours": [items[row[row >= 0]] for row in rows]})


def find_links(items: DataFrame, centres: dict[int, np.ndarray], overlap: int, threshold: float) -> DataFrame:
    """(item, other, links): what each vector links with in each shard.

    ``links`` counts the vectors linked, copies included, each in its own
    cluster only; ``other`` joins the item to its group, so following all
    rows connects everything that links connect.
    """
    shared = items.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("array<int>")
    def nearest(units: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(units), dtype=object)
        for length, own in by_length(units).items():
            if length in shared.value:
                order = np.argsort(-(stacked(units.iloc[own]) @ shared.value[length].T), axis=1, kind="stable")[:, :overlap]
                out.iloc[own] = pd.Series(list(order.astype(np.int32)), own)
        return out

    # The length is part of the cluster's number, so vectors of different lengths never meet.
    dealt = items.withColumn("clusters", nearest("unit")).select(
        "item", "unit", "copies", F.posexplode("clusters").alias("choice", "number")
    ).withColumn("cluster", F.length("unit").cast("long") * MOST_CLUSTERS + F.col("number")).drop("number").checkpoint()
    sizes = dealt.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("blocks"))
    members = dealt.join(F.broadcast(sizes), "cluster").withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    lists = (
        members.groupBy("cluster", "block").applyInPandas(
            lambda shard: shard_graph(shard), "item long, neighbours array<long>")
        .groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    )
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    nodes = members.join(lists, "item").select(
        "cluster", F.col("block").alias("nodes"), every.alias("wanted"), "item", "unit", "neighbours", "choice", "copies"
    )
    wanted = members.select(
        F.col("cluster").alias("cluster"), every.alias("nodes"), F.col("block").alias("wanted"),
        F.col("item").alias("item"), F.col("unit").alias("unit"),
    )

    def search(nodes: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        columns = ["item", "other", "links"]
        if nodes.empty or wanted.empty:
            return pd.DataFrame(columns=columns).astype("int64")
        own, asked = nodes["item"].to_numpy(), wanted["item"].to_numpy()
        place = {item: i for i, item in enumerate(own.tolist())}
        a, b = search_range(stacked(nodes["unit"]), united_rows(list(nodes["neighbours"]), place), stacked(wanted["unit"]), threshold)
        other = asked[a] != own[b]
        a, b = a[other], b[other]
        counted = np.where(nodes["choice"].to_numpy() == 0, nodes["copies"].to_numpy(), 0)
        links = np.bincount(a, counted[b], len(asked)).astype(np.int64)
        # Number the items of both sides, then lower labels along the links until nothing moves.
        known, number = np.unique(np.concatenate([asked, own]), return_inverse=True)
        left, right = number[a], number[len(asked) + b]
        group = np.arange(len(known))
        while True:
            lower = group.copy()
            np.minimum.at(lower, left, group[right])
            np.minimum.at(lower, right, lower[left])
            lower = lower[lower]
            if (lower == group).all():
                break
            group = lower
        found = pd.DataFrame({"item": asked, "other": known[group[number[:len(asked)]]], "links": links})
        moved = np.flatnonzero(group != np.arange(len(known)))
        joined = pd.DataFrame({"item": known[moved], "other": known[group[moved]], "links": 0})
        return pd.concat([found[found["links"] > 0], joined])[columns]

    key = ["cluster", "nodes", "wanted"]
    return nodes.groupBy(*key).cogroup(wanted.groupBy(*key)).applyInPandas(search, "item long, other long, links long")


def audit_recall(items: DataFrame, found: DataFrame, threshold: float = THRESHOLD) -> float:
    """Mean share of its true links that ``found`` counts for a vector that has links.

    Blocks of vectors are compared with every vector until ``AUDITED`` of them
    have links, or all were compared; 1 where no vector has any.
    """
    ranked = items.withColumn("rank", F.xxhash64("item", F.lit("audit")))
    counted = found.groupBy("item").agg(F.sum("links").alias("links"))
    linked, recall, size = 0, 0.0, AUDITED
    rest = ranked
    while linked < AUDITED:
        sample = rest.orderBy("rank").limit(size).select("item", "unit", "rank").collect()
        if not sample:
            break
        shared = items.sparkSession.sparkContext.broadcast(([r["item"] for r in sample], [r["unit"] for r in sample]))

        def compare(batches, shared=shared):
            asked, units = np.array(shared.value[0]), pd.Series(shared.value[1], dtype=object)
            lengths = by_length(units)
            total = np.zeros(len(asked))
            for batch in batches:
                for length, own in by_length(batch["unit"]).items():
                    others, same = batch.iloc[own], lengths.get(length, np.zeros(0, int))
                    matrix = stacked(others["unit"]).T
                    for start in range(0, len(same), AUDITED):
                        part = same[start:start + AUDITED]
                        close = stacked(units.iloc[part]) @ matrix >= threshold
                        close &= asked[part, None] != others["item"].to_numpy()
                        total[part] += close @ others["copies"].to_numpy()
            yield pd.DataFrame({"item": asked, "links": total.astype(np.int64)})

        true = items.mapInPandas(compare, "item long, links long").groupBy("item").agg(F.sum("links").alias("all")).where(F.col("all") > 0)
        share = F.least("all", F.coalesce("links", F.lit(0))) / F.col("all")
        row = true.join(counted, "item", "left").agg(F.count("*"), F.sum(share)).first()
        linked, recall = linked + row[0], recall + (row[1] or 0.0)
        rest, size = ranked.where(F.col("rank") > sample[-1]["rank"]), min(2 * size, AUDIT_BLOCK)
    return recall / linked if linked else 1.0


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Vectors of one length link at a cosine of ``threshold`` or more, computed in doubles.
    ``component_id`` is the smallest vec_id that links can reach, and ``kept``
    marks the vector that bears it.  Vectors that can't be compared (see
    :func:`unit_vectors`) link with nothing.  Equal vectors are searched for
    once and counted as often as they occur.
    """
    session.ensure_checkpoint_dir(vectors.sparkSession)
    marked = unit_vectors(vectors).withColumn("item", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")))
    items = marked.where("item is not null").groupBy("item").agg(
        F.any_value("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("first")
    ).checkpoint()
    count = items.count()
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")]
    if not count:
        return marked.select("vec_id", *alone)
    centres, overlap = fit_centres(items, count), 2
    while True:
        found = find_links(items, centres, overlap, threshold).checkpoint()
        if overlap >= max(map(len, centres.values()), default=1) or audit_recall(items, found, threshold) >= ENOUGH_RECALL:
            break
        overlap *= 2
    groups = connected_components(found, "item", "other").withColumnRenamed("node", "item")
    joined = items.select("item", "first").join(groups, "item")
    smallest = joined.groupBy("component").agg(F.min("first").alias("smallest"))
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    named = (
        items.select("item", "copies", "first")
        .join(joined.join(smallest, "component").select("item", "smallest"), "item", "left").join(links, "item", "left")
        .select(
            "item", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("smallest", "first").alias("component_id"),
        ).checkpoint()
    )
    linked = marked.where("item is not null").select("vec_id", "item").join(named, "item").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
    return linked.union(marked.where("item is null").select("vec_id", *alone))
