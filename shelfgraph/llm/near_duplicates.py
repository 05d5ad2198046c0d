"""Group near-duplicate documents by weighted Jaccard similarity of their word runs.

A text is the bag of its five-word runs, with counts. BagMinHash signatures of these
bags agree in each component with the probability of the bags' weighted Jaccard
similarity. Bands of five components bring similar documents together: a pair at
similarity 0.8 shares none of the 25 bands in about one case in 20,000, more similar
pairs less often. Texts that meet are compared exactly before they are linked.

A group of copies never becomes a list of all its pairs. Documents with equal bags are
represented by one of them, each bucket first compares its members with its most typical
one, and members already linked to each other aren't compared again. Buckets that still
hold several groups get more pivots. What is left then is compared in blocks: a task gets a
few hundred texts at once, counts the common runs of all of them by matrix products, and
returns which groups are linked, not which texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.arrow import byte_texts
from shelfgraph.llm.words import mix, window_hashes, word_hashes, word_spans
from shelfgraph.operators.components import connected_components
from shelfgraph.storage import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_SIZE = 5
#: Pivots of a large bucket in the rounds before its members are compared in blocks.
PIVOTS = (1, 16)
#: Texts in a block, and the word runs that they may have together, unless one has more.
BLOCK_TEXTS, BLOCK_RUNS = 512, 2_000_000
#: Distinct word runs in one matrix product.
COLUMNS_AT_ONCE = 4096
#: Members of a bucket that are all compared with each other in the second round.
SMALL_BUCKET = 64
#: Items signed together, to keep the arrays in the processor's cache.
ITEMS_AT_ONCE = 50_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xD6E8FEB86659FD93)


#: Distinct items and how often each occurs.
Bag = tuple[np.ndarray, np.ndarray]


def bag(data: bytes) -> Bag:
    """Hashes of the distinct five-word runs of a text, sorted, and their counts.

    A shorter text is one run; a text without words has none.
    """
    words = word_hashes(data, *word_spans(data))
    size = min(SHINGLE_WORDS, max(len(words), 1))
    return np.unique(window_hashes(words, size), return_counts=True)


def similarity(a: Bag, b: Bag) -> float:
    """Weighted Jaccard similarity: common counts over the larger counts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - common
    return float(common / total) if total else 0.0


def _processes(bags: list[Bag]) -> tuple[np.ndarray, ...]:
    """The Poisson processes below each item's count: bag, seed, width, share in use.

    The weight axis is cut at 1, 2, 4, 8 and so on; each interval has a process of its
    own, so equal items share all points below the smaller of their counts.
    """
    owner = np.repeat(np.arange(len(bags)), [len(items) for items, _ in bags])
    items, counts = (np.concatenate(x) for x in zip(*bags))
    parts = []
    low, width = 0, 1
    while len(items):
        seeds = mix(items + np.uint64(low * int(_OTHER) % 2**64))
        share = np.minimum(counts - low, width) / width
        parts.append((owner, seeds, np.full(len(items), float(width)), share))
        low += width
        width = low
        more = counts > low
        owner, items, counts = owner[more], items[more], counts[more]
    return tuple(np.concatenate(x) for x in zip(*parts))


def bag_minhash(bags: list[Bag], size: int, slack: float = 4.0) -> np.ndarray:
    """Signatures, one row a bag, that agree with the bags' weighted Jaccard similarity.

    Points arrive at each process in order of time and fall on a random component and
    a random height of the process's interval; those above the item's count are
    dropped. A component keeps its first point. Points later than the time by which
    all components are expected to be filled are never drawn, so a long text costs
    little more than a short one; the few bags with a gap are drawn again for longer.
    """
    owner, seed, width, share = _processes(bags)
    weight = np.bincount(owner, width * share, len(bags))
    horizon = ((np.log(size) + slack) / weight)[owner]
    rate, time, drawn = width * size, np.zeros(len(seed)), 0
    best = np.full(len(bags) * size, np.inf)
    found = []
    while len(seed):
        block = 1 + drawn // 3
        index = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * _STEP
        draw = mix(seed[:, None] + index)
        gaps = -np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / rate[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        process, column = np.nonzero(times <= horizon[:, None])
        points = draw[process, column]
        place = mix(points ^ _OTHER)
        used = (place & np.uint64(0xFFFFFFFF)) * 2.0**-32 < share[process]
        process, column, points, place = (x[used] for x in (process, column, points, place))
        slot = owner[process] * size + ((place >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(best, slot, times[process, column])
        found.append((slot, times[process, column], points))
        alive = times[:, -1] <= horizon
        time = times[alive, -1]
        owner, seed, rate, share, horizon = (x[alive] for x in (owner, seed, rate, share, horizon))
        drawn += block
    slot, times, points = (np.concatenate(x) for x in zip(*found))
    first = times == best[slot]
    signatures = np.zeros(len(best), dtype=np.uint64)
    signatures[slot[first]] = points[first]
    signatures = signatures.reshape(len(bags), size)
    gaps = np.flatnonzero(np.isinf(best.reshape(len(bags), size)).any(axis=1))
    if len(gaps):
        signatures[gaps] = bag_minhash([bags[i] for i in gaps], size, 2 * slack)
    return signatures


def _fold(values: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix."""
    out = np.zeros(len(values), dtype=np.uint64)
    for column in values.T:
        out = mix(out * _STEP + column)
    return out


def _band_keys(bags: list[Bag]) -> list[np.ndarray | None]:
    """The band hashes of each bag that has items, signed a few hundred texts at a time."""
    bands = np.arange(BANDS, dtype=np.uint64)[:, None]
    keys: list[np.ndarray | None] = [None] * len(bags)
    filled = [i for i, (items, _) in enumerate(bags) if len(items)]
    ends = np.cumsum([len(bags[i][0]) for i in filled]) // ITEMS_AT_ONCE
    for chunk in np.split(filled, np.flatnonzero(np.diff(ends)) + 1) if filled else ():
        signatures = bag_minhash([bags[i] for i in chunk], BANDS * BAND_SIZE)
        for i, signature in zip(chunk, signatures):
            rows = np.hstack([bands, signature.reshape(BANDS, BAND_SIZE)])
            keys[i] = _fold(rows).view(np.int64)
    return keys


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [bag(data) for data in byte_texts(batch.column("text"))]
        prints = [
            [int((mix(x ^ salt) * n.astype(np.uint64)).sum().view(np.int64)) for x, n in bags]
            for salt in (np.uint64(0), _OTHER)
        ]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "size": pa.array([int(n.sum()) for _, n in bags], pa.int64()),
                "print_1": pa.array(prints[0], pa.int64()),
                "print_2": pa.array(prints[1], pa.int64()),
                "bands": pa.array(_band_keys(bags), pa.list_(pa.int64())),
            }
        )


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pivots = {}
        keep = []
        for text, other in zip(*(byte_texts(batch.column(c)) for c in ("pivot_text", "text"))):
            if text not in pivots:
                pivots = {text: bag(text)}
            keep.append(similarity(pivots[text], bag(other)) >= SIMILARITY)
        yield batch.select(["pivot", "doc_id"]).filter(pa.array(keep, pa.bool_()))


def common_runs(bags: list[Bag], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many runs each text of ``left`` has in common with each other one of ``right``.

    A run that occurs ``n`` times counts as ``n`` different ones, so the smaller count of two is
    the number of those that both have, and a product of 0-1 matrices adds them up.
    """
    owner = np.repeat(np.arange(len(bags)), [n.sum() for _, n in bags])
    items = np.concatenate([np.repeat(x, n) for x, n in bags])
    repeat = np.concatenate([np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) for _, n in bags])
    _, column, count = np.unique(
        mix(items + repeat.astype(np.uint64) * _OTHER), return_inverse=True, return_counts=True
    )
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, column.max(initial=-1) + 1, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        has = np.zeros((len(bags), COLUMNS_AT_ONCE), dtype=np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        total += has[left] @ has[right].T
    return total


def _link_block(table: pa.Table) -> pa.Table:
    """The pairs of groups that a text of one slot links to a text of the other."""
    classes = table.column("class_id").combine_chunks()
    known = classes.dictionary_encode()
    group = known.indices.to_numpy()
    slot, low, high = (table.column(c).to_numpy() for c in ("slot", "low", "high"))
    left, right = np.flatnonzero(slot == low), np.flatnonzero(slot == high)
    links = np.zeros((0, 2), dtype=np.int64)
    if len(known.dictionary) > 1 and len(left) and len(right):
        bags = [bag(data) for data in byte_texts(table.column("text").combine_chunks())]
        sizes = np.array([n.sum() for _, n in bags], dtype=np.float64)
        common = common_runs(bags, left, right)
        whole = sizes[left][:, None] + sizes[right] - common
        a, b = np.nonzero((common >= SIMILARITY * whole) & (group[left][:, None] != group[right]))
        links = np.unique(np.stack([group[left[a]], group[right[b]]], axis=1), axis=0)
    ends = [known.dictionary.take(pa.array(links[:, i])) for i in (0, 1)]
    return pa.table({"pivot": ends[0], "doc_id": ends[1]})


def _links_by_block(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the groups of each bucket, from all pairs of its members.

    A bucket is cut into slots of bounded size, and each two slots meet in one task.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    slots = members.groupBy("bucket").agg(
        F.ceil(
            F.greatest(F.count("*") / F.lit(BLOCK_TEXTS), F.sum("size") / F.lit(BLOCK_RUNS))
        ).alias("slots")
    )
    slot, other = F.col("slot"), F.col("other")
    cells = (
        members.select("bucket", "doc_id", "class_id")
        .join(slots, "bucket")
        .withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.col("slots")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)))
        .select("bucket", "doc_id", "class_id", "slot", F.least(slot, other).alias("low"), F.greatest(slot, other).alias("high"))
    )
    return (
        cells.join(texts, "doc_id")
        .groupBy("bucket", "low", "high")
        .applyInArrow(_link_block, f"pivot {id_type}, doc_id {id_type}")
    )


def _can_reach(common: Column, size: Column, other: Column) -> Column:
    """Whether bags of these sizes are similar enough if they have ``common`` runs in common."""
    return common * (1 + SIMILARITY) >= SIMILARITY * (size + other)


def _items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [bag(data) for data in byte_texts(batch.column("text"))]
        rows = np.repeat(np.arange(len(bags)), [len(items) for items, _ in bags])
        if len(rows):
            items, counts = (np.concatenate(x) for x in zip(*bags))
            yield pa.RecordBatch.from_pydict(
                {
                    "item": pa.array(items.view(np.int64)),
                    "n": pa.array(counts, pa.int64()),
                    "doc_id": batch.column("doc_id").take(pa.array(rows)),
                }
            )


def _hopeful(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Members that may still find a partner, with the runs that another text shares.

    Runs that no other open text has can't be common to any pair. This settles copies
    with many changes of their own without comparing them with the rest of their group.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    own = (
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "text")
        .mapInArrow(_items, f"item long, n long, doc_id {id_type}")
        .groupBy("item")
        .agg(F.count("*").alias("texts"), F.min("doc_id").alias("doc_id"), F.min("n").alias("n"))
        .where("texts = 1")
        .groupBy("doc_id")
        .agg(F.sum("n").alias("own"))
    )
    smallest = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    return (
        members.drop("shared")
        .join(own, "doc_id", "left")
        .withColumn("shared", F.col("size") - F.coalesce("own", F.lit(0)))
        .join(smallest, "bucket")
        .where(_can_reach(F.col("shared"), F.col("size"), F.greatest("smallest", "shared")))
        .drop("own", "smallest")
    )


def _pairs(members: DataFrame, slots: int) -> DataFrame:
    """Pairs of a bucket's pivots with its members in other groups, of similar size.

    A bucket is cut into slots by document, and the most typical member of each slot is
    a pivot. In small buckets, from the second round on, every member is one. After the
    first round a pair is taken from the first bucket that it has in common only; if that
    one is no longer open, the pair is settled.
    """
    slot = F.lit(0)
    if slots > 1:
        few = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
        slot = F.struct(few, F.when(F.col("members") <= SMALL_BUCKET, F.col("doc_id")))
    pivots = (
        members.groupBy("bucket", slot.alias("slot"))
        .agg(F.max(F.struct("typical", "doc_id", "size", "shared", "class_id", "bands")).alias("p"))
        .select(
            "bucket",
            F.col("p.doc_id").alias("pivot"),
            F.col("p.size").alias("pivot_size"),
            F.col("p.shared").alias("pivot_shared"),
            F.col("p.class_id").alias("pivot_class"),
            F.col("p.bands").alias("pivot_bands"),
        )
    )
    common = F.get(F.array_intersect("bands", "pivot_bands"), F.lit(0))
    return (
        members.join(pivots, "bucket")
        .where("class_id <> pivot_class")
        .where(_can_reach(F.least("shared", "pivot_shared"), F.col("size"), F.col("pivot_size")))
        .where(F.lit(True) if slots == 1 else common == F.col("bucket"))
        .select(
            F.least("pivot", "doc_id").alias("pivot"), F.greatest("pivot", "doc_id").alias("doc_id")
        )
        .distinct()
    )


def _with_typicality(members: DataFrame) -> DataFrame:
    """Add how many members each document's buckets have in all.

    Copies that were changed in different places are less similar to each other than to
    the text they come from, and that text meets more of them.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("members"))
    sized = members.join(sizes, "bucket")
    typical = sized.groupBy("doc_id").agg(F.sum("members").alias("typical"))
    return sized.drop("members").join(typical, "doc_id")


def _unsettled(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one group, with the bucket's size."""
    open_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.min("class_id").alias("low"),
            F.max("class_id").alias("high"),
        )
        .where("low <> high")
        .select("bucket", "members")
    )
    return members.join(open_buckets, "bucket")


def _linked_classes(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """``node`` and ``component`` for the documents linked to another one."""
    banded = signed.select(
        F.explode("bands").alias("bucket"),
        "doc_id",
        "size",
        F.col("size").alias("shared"),
        F.col("doc_id").alias("class_id"),
    )
    members = cut_lineage(_with_typicality(cut_lineage(_unsettled(banded).drop("members"))))
    texts = cut_lineage(
        docs.select("doc_id", "text").join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    classes = None
    for slots in PIVOTS:
        pivot_texts = texts.select(F.col("doc_id").alias("pivot"), F.col("text").alias("pivot_text"))
        found = (
            _pairs(members.join(signed.select("doc_id", "bands"), "doc_id"), slots)
            .join(pivot_texts, "pivot")
            .join(texts, "doc_id")
            .select("pivot", "doc_id", "pivot_text", "text")
            .mapInArrow(_compare, f"pivot {id_type}, doc_id {id_type}")
        )
        if classes is not None:
            found = found.unionByName(classes.toDF("doc_id", "pivot"))
        classes = connected_components(found, "pivot", "doc_id")
        if slots > 1:
            members = members.where(F.col("members") > SMALL_BUCKET)
        regrouped = (
            members.drop("class_id", "members")
            .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("class_id", F.coalesce("component", "doc_id"))
            .drop("component")
        )
        open_members = cut_lineage(_unsettled(regrouped).drop("members"))
        members = cut_lineage(_unsettled(_hopeful(open_members, texts)))
        if members.isEmpty():
            return classes
    found = _links_by_block(members, texts).unionByName(classes.toDF("doc_id", "pivot"))
    return connected_components(found, "pivot", "doc_id")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id`` and ``class_id``, the
    smallest id of the documents linked to it by any chain of pairs with a similarity
    of 0.8 or more; a document without such a partner has a class of its own. Words are
    separated by ASCII white space. Texts without words, null ones included, are
    never linked. A row with a null id keeps a null class. Rows that repeat an id
    count as one document whose texts are all compared, and give one row each.
    """
    signed = cut_lineage(
        docs.select("doc_id", "text").mapInArrow(
            _sign,
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, size long,"
            " print_1 long, print_2 long, bands array<long>",
        )
    )
    prints = ["size", "print_1", "print_2"]
    copies = (
        signed.where("size > 0 AND doc_id IS NOT NULL")
        .groupBy(*prints)
        .agg(F.min("doc_id").alias("copy_of"), F.first("bands").alias("bands"))
    )
    classes = _linked_classes(docs, copies.withColumnRenamed("copy_of", "doc_id"))
    return (
        signed.drop("bands")
        .join(copies.select(*prints, "copy_of"), prints, "left")
        .join(classes.withColumnRenamed("node", "copy_of"), "copy_of", "left")
        .select(
            "doc_id",
            F.when(
                F.col("doc_id").isNotNull(), F.coalesce("component", "copy_of", "doc_id")
            ).alias("class_id"),
        )
    )
