"""Group documents whose word shingles are nearly the same: an exact Jaccard join in metric space.

A document is the set of its three-word shingles, and two documents link when
their Jaccard distance is at most 0.1.  The join has two levels.

* Documents without common text are all at distance 1 from each other and from
  any pivot, so pivots can't tell them apart.  The corpus is therefore first cut
  by its rarest shingles: put the shingles of all documents in one order, rare
  ones first, and two linked documents agree in one of their first few.
  Documents that agree in such a shingle form a region, and regions that share
  documents form a cluster.  A cluster holds every link of its documents.
  Most documents link with none, and a part of their shingles shows it: those
  that have too few of it in common with any others are left out beforehand.
* A cluster is joined around pivots.  Each document belongs to the nearest
  pivot and is also given to every other whose distance is greater by at most
  twice the threshold; by the triangle inequality the two ends of a link then
  meet in one region.  Regions are split further in the same way while that
  makes them smaller, and then joined document by document.  A pair can meet in
  several regions; it counts in the one around the nearest pivot of its first
  document, which always holds both.

Clusters too large for a task are cut into blocks, and each pair of blocks is
joined by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.hash_filter import hash_filter, may_hold
from eventlens.llm.tables import keyed, original_id, read_corpus, without_rows, written
from eventlens.llm.text_words import NOT_BLANK, find_words, hash_spans, mixed, slices, sorted_groups, window_hashes

#: Documents of a cluster that one task joins with each other.
BLOCK_DOCUMENTS = 4000
PIVOTS = 8
#: Shingles that make up one bucket when they are counted.
BUCKET_SHINGLES = 1_400_000
#: Shingles that a counting task gathers before it looks for frequent ones.
HELD_SHINGLES = 4_000_000
FREQUENT = 100_000
#: Beyond this many buckets, a task counts several of them in turn.
COUNTING_TASKS = 20_000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in a row, sorted within each, and where each text begins.

    A text of fewer words than ``size`` has one shingle, all of its words.
    """
    words = find_words(texts, NOT_BLANK, lower=True)
    hashes = hash_spans(words.data, words.start, words.end)
    starts, shingles = window_hashes(hashes, words.first, size)
    rows = [np.searchsorted(words.first, starts, side="right") - 1]
    parts = [shingles]
    for length in range(1, size):
        short = np.flatnonzero(words.counts() == length)
        if len(short):
            at, whole = window_hashes(hashes, words.first, length)
            rows.append(short)
            parts.append(whole[np.searchsorted(at, words.first[short])])
    row, shingle = np.concatenate(rows), np.concatenate(parts)
    order = np.argsort(row, kind="stable")
    row, shingle = row[order], shingle[order]
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    for a, b in zip(first[:-1], first[1:]):
        shingle[a:b].sort()
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def set_hashes(shingle: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set; equal sets have equal hashes."""
    total = np.zeros(len(shingle) + 1, np.uint64)
    np.cumsum(mixed(shingle), out=total[1:], dtype=np.uint64)
    return mixed(total[first[1:]] - total[first[:-1]])


def spare_shingles(shingle: np.ndarray, first: np.ndarray, percent: int, part: np.ndarray) -> np.ndarray:
    """For each set, how many shingles of a part it can leave out and still share another with each set it links with.

    A set shares all but ``size - ceil(size * percent / 100)`` of its
    shingles with a set that it links with, wherever the others lie.  Below
    0, a link may share nothing of the part.
    """
    sizes = np.diff(first)
    inside = np.concatenate(([0], np.cumsum(part)))
    return inside[first[1:]] - inside[first[:-1]] - (sizes - -(-sizes * percent // 100)) - 1


def probed(shingle: np.ndarray, percent: int) -> np.ndarray:
    """The part of all shingles, by hash, that shows which sets may link: 2.5 times what two linked sets may differ by."""
    return (shingle >> np.uint64(32)).astype(np.int64) * 40 < (100 - percent) << 32


def sets_by_bucket(texts: pa.Array, size: int, percent: int, buckets: int, probe: bool = False) -> pa.RecordBatch:
    """Shingles of the texts, dealt to buckets by hash: a row for each bucket, its columns packed arrays.

    With ``probe``, only those of the probed part.  ``skip`` is the number of
    spare shingles among those dealt.
    """
    shingle, first = shingle_sets(texts, size)
    sizes = np.diff(first)
    node = set_hashes(shingle, first).view(np.int64)
    part = probed(shingle, percent) if probe else np.ones(len(shingle), bool)
    skip = spare_shingles(shingle, first, percent, part)
    once = np.zeros(len(node), bool)
    once[np.unique(node, return_index=True)[1]] = True
    chosen = np.repeat(once, sizes) & part
    bucket = ((shingle[chosen] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    columns = shingle[chosen].astype(np.uint32), np.repeat(node, sizes)[chosen], np.repeat(skip, sizes)[chosen].astype(np.int32)
    named, begin = np.unique(bucket[order], return_index=True)
    cuts = [slice(a, b) for a, b in zip(begin, [*begin[1:], len(order)])]
    arrays = [pa.array([column[order[cut]].tobytes() for cut in cuts], pa.binary()) for column in columns]
    return pa.RecordBatch.from_arrays([pa.array(named), *arrays], ["bucket", "shingle", "node", "skip"])


def shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several sets hold, with each holder and the number of holders, from rows sorted by bucket.

    From ``FREQUENT`` holders on, shingles count as equally common.  Their
    holders are passed on at once, so that a bucket needs no more memory for
    a shingle that every document has.
    """
    rows = (row for batch in batches for row in zip(*(batch.column(name) for name in ("bucket", "shingle", "node", "skip"))))
    for bucket, packed in groupby(rows, key=lambda row: row[0].as_py()):
        held = [np.zeros(0, kind) for kind in (np.uint32, np.int64, np.int32)]
        frequent = np.zeros(0, np.uint32)
        more, waiting = [held], 0
        for row in chain(packed, [None]):
            if row is not None:
                more.append([np.frombuffer(x.as_buffer(), column.dtype) for x, column in zip(row[1:], held)])
                waiting += len(more[-1][0])
                if waiting < max(HELD_SHINGLES, len(held[0])):
                    continue
            columns = [np.concatenate(x) for x in zip(*more)]
            order = np.lexsort((columns[1], columns[0]))
            shingle, node, skip = (column[order] for column in columns)
            new = np.ones(len(order), bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])
            shingle, node, skip = shingle[new], node[new], skip[new]
            _, at, holders = np.unique(shingle, return_inverse=True, return_counts=True)
            holders = np.where(np.isin(shingle, frequent), FREQUENT, np.minimum(holders[at], FREQUENT))
            ready = holders > 1 if row is None else holders == FREQUENT
            frequent = np.union1d(frequent, shingle[holders == FREQUENT])
            name = (np.int64(bucket) << np.int64(32)) + shingle[ready].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (name, holders[ready], node[ready], skip[ready])], ["shingle", "holders", "node", "skip"])
            held = [shingle[~ready], node[~ready], skip[~ready]]
            more, waiting = [held], 0


def link_cluster(
    sets: list[np.ndarray], percent: int, second: np.ndarray | None = None, count: Callable[[int, np.ndarray], None] | None = None
) -> list[tuple[int, int]]:
    """Links that connect what is connected among the sets, found exactly; at most one fewer than sets.

    ``count`` is told of all links, each once: a set and others that it links
    with.  Without it, sets that are connected already aren't compared.  With ``second``, which marks the sets of a second block, only links
    between the two blocks are looked for.
    """
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    tokens = np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(flat.max()) + 1, bool)
    group = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    reach = (100 - percent) / 100 + 1e-9

    def compared(pivot: int, others: np.ndarray, packed: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shingles that a pivot has in common with others, and those that either has."""
        marked[tokens[pivot]] = True
        common = np.add.reduceat(marked[packed], starts, dtype=np.int64)
        marked[tokens[pivot]] = False
        return common, sizes[pivot] + sizes[others] - common

    def pack(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([tokens[i] for i in members]), np.concatenate(([0], np.cumsum(sizes[members])[:-1]))

    # Each region has its members and which of them count their links to later sets here.
    regions = [(np.arange(len(sets)), np.ones(len(sets), bool))]
    while regions:
        members, counting = regions.pop()
        if len(members) < 2 or not counting.any() or (second is not None and len(np.unique(second[members])) < 2):
            continue
        to_first = np.zeros(len(members))
        if len(members) > 8 * PIVOTS:
            pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
            whole = pack(members)
            away = np.stack([1 - common / union for common, union in (compared(p, members, *whole) for p in pivots)])
            inside = away <= away.min(axis=0) + 2 * reach
            if inside.sum() <= 2 * len(members) and inside.sum(axis=1).max() < 0.9 * len(members):
                nearest = away.argmin(axis=0)
                regions += [(members[x], counting[x] & (nearest[x] == i)) for i, x in enumerate(inside)]
                continue
            order = np.argsort(away[0], kind="stable")
            members, counting, to_first = members[order], counting[order], away[0][order]
        counts_here = np.zeros(len(sets), bool)
        counts_here[members[counting]] = True
        ones = np.arange(len(members)) if second is None else np.flatnonzero(~second[members])
        others = ones if second is None else np.flatnonzero(second[members])
        partners, distance = members[others], to_first[others]
        packed, starts = pack(partners)
        ends = np.append(starts[1:], len(packed))
        for i, at in enumerate(ones):
            # Sorted by the distance to one pivot, partners of a document lie within the threshold around it.
            begin = i + 1 if second is None else int(np.searchsorted(distance, to_first[at] - reach))
            end = int(np.searchsorted(distance, to_first[at] + reach, side="right"))
            if begin >= end:
                continue
            one, near = members[at], partners[begin:end]
            if not count and (group[near] == group[one]).all():
                continue
            common, union = compared(one, near, packed[starts[begin] : ends[end - 1]], starts[begin:end] - starts[begin])
            near = near[100 * common >= percent * union]
            near = near[counts_here[np.minimum(one, near)]]
            if count and len(near):
                count(one, near)
            for other in near[np.unique(group[near], return_index=True)[1]]:
                if group[other] != group[one]:
                    links.append((int(one), int(other)))
                    group[group == group[other]] = group[one]
    return links


def near_copy_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """``doc_id, text_key, n_shingles, n_links, component_id, first`` for each row of ``documents``.

    Documents link when their shingle sets have ``percent`` in a hundred in
    common; ``component_id`` is the smallest ``doc_id`` that links lead to.
    ``n_links`` counts the other texts that a document's text links with, each
    once however many rows have it; without ``count_links`` it is null, and large
    groups take less work.  ``first`` marks the row that stands for
    its group: that with the smallest id, and of several texts with this id one.
    A text without words links with nothing.  A row without a ``doc_id`` takes
    part; where a group has no ids at all, ``component_id`` is null.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingle, first = shingle_sets(part.column("text"), shingle_words)
                node = set_hashes(shingle, first)
                spare = spare_shingles(shingle, first, percent, probed(shingle, percent))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), pa.array(node.view(np.int64)), pa.array(np.diff(first)), pa.array(spare)],
                    ["id", "text_key", "node", "n_shingles", "spare"],
                )

    def shared_by_sets(texts: DataFrame, sizes: DataFrame, probe: bool) -> DataFrame:
        """Shingles that several sets of the texts hold, all or those probed; ``sizes`` has each text's ``n_shingles``."""
        dealt_percent = min(100, 2.5 * (100 - percent)) if probe else 100
        buckets = 1 + int((sizes.agg(F.sum("n_shingles")).first()[0] or 0) * dealt_percent / 100) // BUCKET_SHINGLES

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    yield sets_by_bucket(part.column("text"), shingle_words, percent, buckets, probe)

        dealt = texts.select("text").mapInArrow(deal, "bucket int, shingle binary, node binary, skip binary")
        by_bucket = dealt.repartitionById(min(buckets, COUNTING_TASKS), F.col("bucket")).sortWithinPartitions("bucket")
        return by_bucket.mapInArrow(shared_shingles, "shingle bigint, holders bigint, node bigint, skip int")

    def held_by(table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Rows whose ``text_key`` may be in a broadcast hash filter."""

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(may_hold(table.value, batch.column("text_key").to_numpy().view(np.uint64))))

        return keep

    rows = keyed(documents)
    sets = written(rows.mapInArrow(sketch, "id bigint, text_key bigint, node bigint, n_shingles bigint, spare bigint"), "shingle-sets")
    context = documents.sparkSession.sparkContext
    seen = shared_by_sets(rows, sets, probe=True).groupBy("node").agg(F.count("*").alias("seen"))
    hopeful = sets.join(seen, "node", "left").filter("n_shingles > 0 AND (spare < 0 OR seen > spare)")
    hopeful = written(hopeful.select("text_key", "n_shingles"), "maybe-linked")
    maybe_linked = context.broadcast(hash_filter(hopeful, F.col("text_key")))
    likely = rows.select("text_key", "text").mapInArrow(held_by(maybe_linked), "text_key bigint, text string")
    shared = shared_by_sets(likely, hopeful, probe=False)
    from_common = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("shingle")))
    region = shared.withColumn("place", from_common).filter("place > skip").select("node", "shingle")
    head = F.first("node").over(Window.partitionBy("shingle").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    meetings = region.select("node", head.alias("head")).filter("node != head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    clusters = written(connected_components(meetings), "near-clusters")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingle, first = shingle_sets(part.column("text"), shingle_words)
                node = set_hashes(shingle, first)
                chosen = np.flatnonzero(np.diff(first) > 0)
                chosen = chosen[np.unique(node[chosen], return_index=True)[1]]
                strings = [shingle[first[i] : first[i + 1]].tobytes() for i in chosen]
                yield pa.RecordBatch.from_arrays([pa.array(node[chosen].view(np.int64)), pa.array(strings, pa.binary())], ["node", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster in sorted_groups(batches, "component", "left", "right"):
            nodes, n_texts = (cluster.column(name).to_numpy() for name in ("node", "n_texts"))
            across = cluster.column("left")[0] != cluster.column("right")[0]
            linked = np.zeros(len(nodes), np.int64)

            def count(one: int, near: np.ndarray) -> None:
                linked[one] += n_texts[near].sum()
                linked[near] += n_texts[one]

            second = cluster.column("second").to_numpy(zero_copy_only=False) if across else None
            links = link_cluster([np.frombuffer(x.as_buffer(), np.uint64) for x in cluster.column("shingles")], percent, second, count if count_links else None)
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            some = np.flatnonzero(linked)
            columns = np.concatenate([nodes[a], nodes[some]]), np.concatenate([nodes[b], nodes[some]]), np.concatenate([np.zeros(len(a), np.int64), linked[some]])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b", "n_links"])

    clustered = context.broadcast(hash_filter(sets.join(clusters, "node"), F.col("text_key")))
    texts = rows.select("text_key", "text").mapInArrow(held_by(clustered), "text_key bigint, text string")
    members = texts.mapInArrow(gather, "node bigint, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    own = F.expr("cast(pmod(xxhash64(node), blocks) AS INT)")
    smallest = (
        sets.filter("n_shingles > 0").groupBy("node", "text_key").agg(F.min("id").alias("id"))
        .groupBy("node").agg(F.min(F.struct("id", "text_key")).alias("smallest"), F.count("*").alias("n_texts"))
    )
    pairs = (
        clusters.join(blocks, "component").join(smallest, "node")
        .select("component", "node", "n_texts", own.alias("block"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .select("component", "node", "n_texts", (F.col("block") > F.col("other")).alias("second"), F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )
    keys = ["component", "left", "right"]
    dealt = pairs.join(members, "node").repartition(*keys).sortWithinPartitions(*keys).select(*keys, "node", "n_texts", "second", "shingles")
    # Besides the links, each set has a row to itself with the number of texts that it links with.
    links = written(dealt.mapInArrow(link, "a bigint, b bigint, n_links bigint"), "near-links")
    groups = connected_components(links.filter("a != b").select("a", "b"))
    n_links = links.filter("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))

    joined = smallest.join(groups, "node", "left").join(n_links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = joined.join(joined.groupBy("component").agg(F.min("smallest").alias("head")), "component").select(
        "node", "head", (F.coalesce("n_links", F.lit(0)) + F.col("n_texts") - 1).alias("n_links")
    )
    return (
        sets.select("id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
        .join(named, "node", "left")
        .withColumn("component_id", F.coalesce("head.id", "id"))
        .select(
            original_id().alias("doc_id"), "text_key", "n_shingles", F.when(F.lit(count_links), F.coalesce("n_links", F.lit(0).cast("long"))).alias("n_links"),
            original_id("component_id").alias("component_id"),
            F.coalesce(F.struct("id", "text_key") == F.col("head"), F.lit(True)).alias("first"),
        )
    )


def without_near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, with one left of each group of near copies: that with the smallest id.

    Rows without an id come last.  Different texts that share an id are judged
    apart; of rows equal in id and text, one stays.  Texts without words are
    no copies and all stay.
    """
    others = without_rows(documents, near_copy_groups(documents, shingle_words, percent, count_links=False).filter("NOT first"))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return others.filter(~has_words).unionByName(others.filter(has_words).dropDuplicates(["doc_id", "text"]))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by three-word shingles that agree by nine tenths."""
    groups = near_copy_groups(read_corpus(spark, data_dir, "documents"), shingle_words=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")
