"""SimHash near-duplicates: fingerprints linked through vantage-point trees.

A text's fingerprint takes, for each of 64 bits, the majority over the hashes of
its word shingles.  Two texts are near-duplicates when their fingerprints differ
in at most `max_bits` bits.

To find all such pairs without comparing all fingerprints, the 64 bits are cut
into bands.  If two fingerprints differ in at most `max_bits` bits, some band
differs in at most `max_bits // bands` of its own, so one tree per band with
that small radius finds every pair.  Each tree node holds a vantage point and a
radius: fingerprints within the radius go one way, the others the other way, and
by the triangle inequality only those close to the boundary must visit both.
The top of each tree, fitted on a bounded sample, deals fingerprints to shards;
every shard goes on splitting by the same rule inside its task, and compares the
whole 64 bits within the last leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, join_roots
from shelfwise.session import cut_lineage

#: Fingerprints of which the top of the trees is fitted.
TREE_SAMPLE = 2**16
#: Fingerprints that a shard holds on average, and those of a leaf inside it.
SHARD_ROWS = 16_384
LEAF_ROWS = 256
ALL_BITS = 2**64 - 1


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """64-bit SimHash of the text's word shingles; 0 for a text without words.

    Words are separated by ASCII white space and lower-cased for A-Z only.  A text
    with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(words_per_shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[k - 1 :].tolist())], np.uint64)
    # Every 16th bit in a lane of its own: a block's sums can't overflow into the next lane.
    lanes, counts = np.uint64(0x0001000100010001), np.zeros(64, np.int64)
    for block in np.split(hashes, range(65535, len(hashes), 65535)):
        for bit in range(16):
            total = int(((block >> np.uint64(bit)) & lanes).sum())
            for lane in range(4):
                counts[bit + 16 * lane] += (total >> (16 * lane)) & 0xFFFF
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(text: Column, words_per_shingle: int = 4) -> Column:
    """Column of SimHash fingerprints, as signed 64-bit integers."""

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64)
            yield pd.Series(prints.view(np.int64))

    return F.pandas_udf(of, "long")(text)


def band_masks(bands: int) -> list[int]:
    """Masks that cut 64 bits into `bands` runs of nearly equal length."""
    cuts = [64 * b // bands for b in range(bands + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]


def _distance(prints: np.ndarray, point: int, mask: int) -> np.ndarray:
    return np.bitwise_count((prints ^ np.uint64(point)) & np.uint64(mask)).astype(np.int16)


def fit_tree(sample: np.ndarray, mask: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a tree's top `depth` levels, in heap order."""
    points, radii, parts = [], [], [sample]
    for _ in range(depth):
        below = []
        for part in parts:
            point = int(part[len(part) // 2]) if len(part) else 0
            far = _distance(part, point, mask)
            radius = int(np.median(far[far > 0])) if (far > 0).any() else 0
            points.append(point)
            radii.append(radius)
            below += [part[far <= radius], part[far > radius]]
        parts = below
    return np.array(points, np.uint64), np.array(radii, np.int16)


def shards(prints: np.ndarray, tree: tuple[np.ndarray, np.ndarray], mask: int, reach: int) -> tuple[np.ndarray, ...]:
    """Rows (position, leaf, home): where each fingerprint lives, and where it must look for partners.

    Of two partners on either side of a boundary the inner one visits the outer
    one's side, so each pair meets in some leaf with at least one at home.
    """
    row, node, home = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.ones(len(prints), bool)
    for _ in range((len(tree[0]) + 1).bit_length() - 1):
        points, radii = tree[0][node], tree[1][node]
        far = np.bitwise_count((prints[row] ^ points) & np.uint64(mask)).astype(np.int16)
        inner, outer = far <= radii, far > radii
        visits_outer = (inner & (far + reach > radii)) | (outer & ~home)
        visits_inner = ~home & (far - reach <= radii)
        stay = home | (~home & inner)
        parts = [
            (row[stay], (2 * node + np.where(inner, 1, 2))[stay], home[stay]),
            (row[visits_outer], (2 * node + 2)[visits_outer], np.zeros(visits_outer.sum(), bool)),
            (row[visits_inner & outer], (2 * node + 1)[visits_inner & outer], np.zeros((visits_inner & outer).sum(), bool)),
        ]
        row, node, home = (np.concatenate(x) for x in zip(*parts))
    return row, node, home


def link_shard(own: np.ndarray, visiting: np.ndarray, mask: int, reach: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the shard's fingerprints into the groups that all its pairs within `max_bits` would form.

    At most one link per fingerprint: a group of near copies never becomes all its pairs.
    """
    prints = np.concatenate([own, visiting])
    roots = np.arange(len(prints))
    todo = [(np.arange(len(own)), np.arange(len(own), len(prints)))]
    while todo:
        home, guests = todo.pop()
        if len(home) > LEAF_ROWS:
            point = int(prints[home[len(home) // 2]])
            far, guest_far = _distance(prints[home], point, mask), _distance(prints[guests], point, mask)
            if far.any():
                radius = min(int(np.median(far)), int(far.max()) - 1)
                inner, edge = home[far <= radius], home[(far <= radius) & (far + reach > radius)]
                todo.append((inner, guests[guest_far - reach <= radius]))
                todo.append((home[far > radius], np.concatenate([edge, guests[guest_far + reach > radius]])))
                continue
        everyone = np.concatenate([home, guests])
        step = max(1, 2**21 // max(1, len(everyone)))
        for start in range(0, len(home), step):
            some = home[start : start + step]
            i, j = np.nonzero(np.bitwise_count(prints[some][:, None] ^ prints[everyone][None]) <= max_bits)
            roots = join_roots(roots, some[i], everyone[j])
    below = np.flatnonzero(roots != np.arange(len(prints)))
    return prints[below], prints[roots[below]]


def near_duplicate_links(prints: DataFrame, max_bits: int = 4, bands: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints that give the same groups as all pairs within `max_bits`.

    `prints` has one long column of distinct fingerprints.
    """
    spark, name = prints.sparkSession, prints.columns[0]
    rows = prints.count()
    # Nodes that no sampled fingerprint reaches would split nothing, so the sample bounds the depth too.
    depth = min(max(0, int(np.ceil(np.log2(max(1, rows) / SHARD_ROWS)))), int(np.log2(TREE_SAMPLE)))
    # About twice the sample passes the filter, so that little is sorted however many fingerprints there are.
    drawn = F.pmod(F.xxhash64(name, F.lit("tree")), F.lit(2**40)) <= int(2**40 * min(1, 2 * TREE_SAMPLE / max(1, rows)))
    sample = prints.where(drawn).orderBy(F.xxhash64(name), name).limit(TREE_SAMPLE).toPandas()[name].to_numpy(np.int64).view(np.uint64)
    reach = max_bits // bands
    masks = band_masks(bands)
    trees = [fit_tree(sample, mask, depth) for mask in masks]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch[name].to_numpy(np.int64)
            for band, (mask, tree) in enumerate(zip(masks, trees)):
                row, leaf, home = shards(own.view(np.uint64), tree, mask, reach)
                yield pd.DataFrame({"band": band, "leaf": leaf, "home": home, "print": own[row]})

    def link(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        both = shard["print"].to_numpy(np.int64).view(np.uint64)
        home = shard["home"].to_numpy(bool)
        a, b = link_shard(both[home], both[~home], masks[key[0]], reach, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.mapInPandas(deal, "band int, leaf long, home boolean, print long")
    return dealt.groupBy("band", "leaf").applyInPandas(link, "a long, b long")


def simhash_groups(
    documents: DataFrame, doc_id: str, text: str, words_per_shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: doc_id, fingerprint (long), component_id.

    `component_id` is the smallest id reachable over fingerprints that differ in at
    most `max_bits` bits, the document's own included.  A null text counts as empty;
    texts without words share fingerprint 0 and are linked like any others.  Rows
    without an id are grouped too, and have a null component only if their whole
    group has no id.  An empty table gives an empty result.  Copies share one
    fingerprint and take part in the search once.
    """
    marked = cut_lineage(
        documents.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), words_per_shingle).alias("fingerprint"))
    )
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = connected_components(near_duplicate_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
