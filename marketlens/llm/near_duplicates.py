"""Groups documents whose sets of word n-grams are nearly equal.

Two sets with a Jaccard similarity of at least t share a shingle among the first
few of any order of all shingles: of n shingles, the n - ceil(t n) + 1 first
ones. Documents meet under such shingles of a first order, in which common
shingles come last; cheap bounds drop most of those that can't be similar. What
is left falls into families, and each document's whole set goes once to its
family. There pairs must share a prefix shingle under further orders as well
before they are compared. Long texts hold so many shingles that chance links them
into large families; finer counts of their shingles part those beforehand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.lookup import with_ids
from marketlens.llm.passages import common_grams, gram_buckets, ids_and_texts
from marketlens.llm.tables import read_table
from marketlens.llm.text import (LOWER, NON_SPACE, SpanHasher, chunks, mix, ranges, text_bytes,
                                 whole_partition, word_spans)

#: Words are common from so many occurrences per document, and so many in all.
COMMON_WORDS = 0.0005, 20
#: Shingles are counted in so many bins to bound how similar two sets can be.
BINS = 16
#: Larger families are compared in blocks of so many sets.
BLOCK = 500
#: Salts of the orders that follow the first.
FURTHER_ORDERS = (1, 2)

_PAIRS_AT_ONCE = 1 << 18
_COLUMNS_AT_ONCE = 4096


def _lower_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, _ = word_spans(data, offsets, NON_SPACE)
    return SpanHasher(data)(starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int,
                 common: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct shingle hashes of each text in ascending order, and their borders.

    A text of fewer words than `size`, but not none, is one shingle. With the
    buckets of common words, also tells which shingles have no other words.
    """
    words, borders = _lower_words(data, offsets)
    counts = np.diff(borders)
    per_text = np.where(counts > 0, np.maximum(1, counts - size + 1), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    start = ranges(borders[:-1], per_text)
    shingles = SpanHasher(words)(start, start + np.minimum(size, counts[text]))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1]))[:len(text)]
    found = shingles[new], np.searchsorted(text[new], np.arange(len(offsets)))
    if common is None:
        return found
    rare = np.append(0, np.cumsum(~common[gram_buckets(SpanHasher(words).windows(1))]))
    start = start[order][new]
    return *found, rare[start + np.minimum(size, counts[text[new]])] == rare[start]


def _prefix_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    return sizes + (-percent * sizes // 100) + 1


_SET = "doc_id long, n_shingles long, node long, bins binary"


def _bin_count(n: np.ndarray) -> np.ndarray:
    """Bins for a set of n shingles: a power of two, for about eight shingles or fewer in each."""
    return 1 << np.maximum(4, np.ceil(np.log2(np.maximum(1, n) / 8)).astype(np.int64))


def _describe(size: int):
    """The set of each document: doc_id, n_shingles, node, the digest that names it, and bins."""

    def describe(batches):
        for part, data, offsets in chunks(batches):
            shingles, borders = shingle_sets(data, offsets, size)
            count = np.diff(borders)
            node = SpanHasher(shingles)(borders[:-1], borders[1:]).view(np.int64)
            bins = [np.bincount((shingles[a:b] % np.uint64(k)).astype(np.int64), minlength=k)
                    .clip(max=65535).astype(np.uint16).tobytes()
                    for a, b, k in zip(borders, borders[1:], _bin_count(count).tolist())]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_shingles": count,
                                   "node": pa.array(node, mask=count == 0), "bins": pa.array(bins, pa.binary())})

    return describe


def _prefixes(size: int, percent: int, bitmap: np.ndarray):
    """Each set's prefix shingles, once for equal sets of a partition."""

    def split(batches):
        common, met = np.unpackbits(bitmap).astype(bool), set()
        for part, data, offsets in chunks(batches):
            shingles, borders, ordinary = shingle_sets(data, offsets, size, common)
            count = np.diff(borders)
            node = SpanHasher(shingles)(borders[:-1], borders[1:])
            new = np.array([c > 0 and n not in met and not met.add(n)
                            for n, c in zip(node.tolist(), count.tolist())], bool)
            text = np.repeat(np.arange(len(count)), count)
            bins = np.bincount(text * BINS + (shingles % np.uint64(BINS)).astype(np.int64),
                               minlength=len(count) * BINS)
            bins = np.minimum(bins, 255).astype(np.uint8).reshape(-1, BINS)
            rank = (mix(shingles) >> np.uint64(1)) | (ordinary.astype(np.uint64) << np.uint64(63))
            order = np.lexsort((rank, text))
            place = np.arange(len(text)) - borders[text]
            first = np.flatnonzero((place < _prefix_sizes(count, percent)[text]) & new[text])
            owner = text[first]
            yield pa.record_batch({
                "shingle": rank[order[first]].view(np.int64), "node": node[owner].view(np.int64),
                "doc_id": part.column("doc_id").take(pa.array(owner)), "n": count[owner].astype(np.int32),
                "place": place[first].astype(np.int32),
                "bins": pa.array([row.tobytes() for row in bins], pa.binary()).take(pa.array(owner))})

    return split


def _smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n places the smallest place that links a-b lead to."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            break
    return root


class _Bounds:
    """What tells from sizes, places and bins that two sets can't be similar enough."""

    def __init__(self, n: np.ndarray, place: np.ndarray, bins: np.ndarray, percent: int):
        self._n, self._place, self._bins, self._percent = n, place, bins, percent

    def near(self, a, b: np.ndarray) -> np.ndarray:
        """Mask of the pairs (a, b) that may be similar."""
        n, place, percent = self._n, self._place, self._percent
        both = n[a] + n[b]
        near = np.abs(n[a] - n[b]) * (100 + percent) <= both * (100 - percent)
        near &= np.minimum(n[a] - place[a], n[b] - place[b]) * (100 + percent) >= both * percent
        rest = np.flatnonzero(near)
        first = a[rest] if np.ndim(a) else a
        apart = np.abs(self._bins[first] - self._bins[b[rest]]).sum(axis=1)
        near[rest] = apart * (100 + percent) <= both[rest] * (100 - percent)
        return near

    def linked(self, members: np.ndarray) -> tuple[list, list]:
        """Links that hold the members' families together, without looking at all pairs.

        A family grows from its first member; a member that joins is only
        compared with those that are still left over.
        """
        a, b, left = [], [], members
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                member = queue.pop()
                near = self.near(member, left)
                a.append(np.repeat(member, near.sum()))
                b.append(left[near])
                queue.extend(left[near])
                left = left[~near]
        return a, b


def _candidates(percent: int):
    """Links (a, b) between documents that may be similar and share a prefix shingle."""

    def meet(batches):
        table = whole_partition(batches)
        if table is None:
            return
        shingle, node, ids, n, place = (table[c].to_numpy() for c in ("shingle", "node", "doc_id", "n", "place"))
        order = np.lexsort((ids, node, shingle))
        one = np.append(True, (shingle[order[1:]] != shingle[order[:-1]]) | (node[order[1:]] != node[order[:-1]]))
        order = order[one]
        shingle, ids, n, place = (x[order] for x in (shingle, ids, n.astype(np.int64), place))
        bins = np.frombuffer(text_bytes(table["bins"].combine_chunks())[0], np.uint8)
        bounds = _Bounds(n, place, bins.reshape(-1, BINS)[order].astype(np.int16), percent)
        starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        sizes = np.diff(np.append(starts, len(shingle)))
        # In small groups each row pairs with the later ones.
        last, small = np.repeat(starts + sizes, sizes), np.repeat(sizes <= BLOCK, sizes)
        rows = np.flatnonzero(small & (last - np.arange(len(last)) > 1))
        later = last[rows] - rows - 1
        parts = np.append(0, np.cumsum(later))
        links, low = ([], []), 0
        while low < len(rows):
            high = max(low + 1, int(np.searchsorted(parts, parts[low] + _PAIRS_AT_ONCE, side="right")) - 1)
            a = np.repeat(rows[low:high], later[low:high])
            b = ranges(rows[low:high] + 1, later[low:high])
            near = bounds.near(a, b)
            links[0].append(a[near])
            links[1].append(b[near])
            low = high
        for start, size in zip(starts[sizes > BLOCK], sizes[sizes > BLOCK]):
            for kept, new in zip(links, bounds.linked(np.arange(start, start + size))):
                kept.extend(new)
        a, b = (np.concatenate(side or [np.zeros(0, np.int64)]) for side in links)
        root = _smallest_linked(a, b, len(ids))
        member = np.flatnonzero(root != np.arange(len(ids)))
        found = np.unique(np.column_stack([ids[member], ids[root[member]]]), axis=0)
        yield pa.record_batch({"a": found[:, 0], "b": found[:, 1]})

    return meet


def _meetings(families: DataFrame) -> DataFrame:
    """Where each document's set is compared: (doc_id, meetings).

    A family is one meeting. Members of a large one are dealt into blocks, with
    a meeting for every two blocks.
    """
    members = families.select(F.col("node").alias("doc_id"), "root").union(
        families.select("root", "root").distinct())
    blocks = (families.groupBy("root").agg(F.ceil((F.count("*") + 1) / BLOCK).cast("int").alias("blocks"))
              .checkpoint())
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        "root", F.least(other, own), F.greatest(other, own)))
    return members.join(blocks, "root").select("doc_id", others.alias("meetings"))


def _closer_candidates(percent: int):
    """Links between members of a meeting whose bins allow them to be similar."""

    def meet(batches):
        table = whole_partition(batches)
        if table is None:
            return
        meeting, ids, n = (table[c].to_numpy() for c in ("meeting", "doc_id", "n_shingles"))
        order, column, found = np.lexsort((n, meeting)), table["bins"], []
        borders = np.append(np.flatnonzero(np.append(True, np.diff(meeting[order]) != 0)), len(order))
        for low, high in zip(borders, borders[1:]):
            rows = order[low:high]
            size, bins = n[rows], _bin_count(n[rows])
            own = [np.frombuffer(column[int(r)].as_buffer(), np.uint16).astype(np.int32) for r in rows]
            # Larger sets come later and have as many bins or more, which fold into fewer.
            last = np.searchsorted(size, size * 100 // percent, side="right")
            a, b, folded, width = [], [], None, 0
            for i in range(len(rows) - 1):
                if bins[i] != width:
                    width, first = int(bins[i]), i
                    end = int(last[np.searchsorted(bins, width, side="right") - 1])
                    folded = np.array([x.reshape(-1, width).sum(axis=0) for x in own[i:end]])
                others = np.arange(i + 1, last[i])
                apart = np.abs(folded[others - first] - folded[i - first]).sum(axis=1)
                near = others[apart * (100 + percent) <= (size[i] + size[others]) * (100 - percent)]
                a.append(np.repeat(i, len(near)))
                b.append(near)
            if a:
                root = _smallest_linked(np.concatenate(a), np.concatenate(b), len(rows))
                linked = np.flatnonzero(root != np.arange(len(rows)))
                found.append(np.column_stack([ids[rows[linked]], ids[rows[root[linked]]]]))
        found = np.concatenate(found or [np.zeros((0, 2), np.int64)])
        yield pa.record_batch({"a": found[:, 0], "b": found[:, 1]})

    return meet


def _sets_for_meetings(size: int):
    def send(batches):
        for part, data, offsets in chunks(batches):
            shingles, borders = shingle_sets(data, offsets, size)
            node = SpanHasher(shingles)(borders[:-1], borders[1:]).view(np.int64)
            meetings = part.column("meetings")
            owner = np.repeat(np.arange(part.num_rows), np.diff(meetings.offsets.to_numpy()))
            sets = pa.array([shingles[a:b].tobytes() for a, b in zip(borders, borders[1:])], pa.binary())
            step = max(1, len(owner) * (1 << 22) // max(1, int(np.diff(borders)[owner].sum()) * 8))
            for low in range(0, len(owner), step):
                some = pa.array(owner[low:low + step])
                yield pa.record_batch({"meeting": meetings.flatten().slice(low, step),
                                       "node": pa.array(node).take(some), "shingles": sets.take(some)})

    return send


def _common_counts(columns: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of columns that each two of n sets share; columns ascend."""
    total = np.zeros((n, n), np.float32)
    low = 0
    while low < len(columns):
        high = int(np.searchsorted(columns, columns[low] + _COLUMNS_AT_ONCE))
        matrix = np.zeros((n, _COLUMNS_AT_ONCE), np.float32)
        matrix[owner[low:high], columns[low:high] - columns[low]] = 1
        total += matrix @ matrix.T
        low = high
    return total


def similar_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places i < j of all sets with a similarity of at least `percent` %."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    start = np.cumsum(sizes) - sizes
    place = np.arange(len(shingles)) - start[owner]
    candidates = np.triu(np.ones((n, n), bool), 1)

    def shared(keep: np.ndarray) -> np.ndarray:
        _, column, count = np.unique(shingles[keep], return_inverse=True, return_counts=True)
        met = count[column] > 1
        column, who = column[met], owner[keep][met]
        column = np.unique(column, return_inverse=True)[1]
        by_column = np.argsort(column, kind="stable")
        return _common_counts(column[by_column], who[by_column], n)

    for salt in FURTHER_ORDERS:
        order = np.lexsort((mix(shingles ^ np.uint64(salt)), owner))
        candidates &= shared(order[place < _prefix_sizes(sizes, percent)[owner]]) > 0
    if not candidates.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    both = shared(np.arange(len(shingles))).astype(np.int64)
    return np.nonzero(candidates & (100 * both >= percent * (sizes[:, None] + sizes - both)))


def _links(percent: int):
    """Links that hold each meeting's groups of similar sets together."""

    def compare(batches):
        table = whole_partition(batches)
        if table is None:
            return
        meeting, node = table["meeting"].to_numpy(), table["node"].to_numpy()
        order = np.argsort(meeting, kind="stable")
        borders = np.append(np.flatnonzero(np.append(True, np.diff(meeting[order]) != 0)), len(order))
        column, a, b = table["shingles"], [], []
        for low, high in zip(borders, borders[1:]):
            rows = order[low:high]
            sets = [np.frombuffer(column[int(r)].as_buffer(), np.uint64) for r in rows]
            root = _smallest_linked(*similar_sets(sets, percent), len(rows))
            linked = np.flatnonzero(root != np.arange(len(rows)))
            a.append(node[rows[linked]])
            b.append(node[rows[root[linked]]])
        yield pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})

    return compare


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of `percent` % or more.

    A document's set holds its distinct runs of `size` words, with A-Z
    lower-cased and words parted by white space; a shorter text is one run.
    Takes doc_id (long) and text; other columns are ignored. Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to, itself
    included. A null text or one without words has no shingles and no links; a
    row with a null doc_id links to nothing and has a null component_id.

    Equal sets count as one, told by a digest of 64 bits; no pairs are listed.
    """
    docs = ids_and_texts(docs)
    known = docs.where("doc_id is not null")
    sets = known.mapInArrow(_describe(size), _SET).checkpoint()
    bitmap = common_grams(known, _lower_words, 1, *COMMON_WORDS)
    candidates = (known.mapInArrow(_prefixes(size, percent, bitmap),
                                   "shingle long, node long, doc_id long, n int, place int, bins binary")
                  .repartition("shingle").mapInArrow(_candidates(percent), "a long, b long"))
    closer = (sets.join(_meetings(connected_components(candidates)), "doc_id")
              .select("doc_id", "n_shingles", "bins", F.explode("meetings").alias("meeting"))
              .repartition("meeting").mapInArrow(_closer_candidates(percent), "a long, b long"))
    # Few documents have a family: the texts of the others stay where they are.
    links = (with_ids(known, _meetings(connected_components(closer)).checkpoint())
             .mapInArrow(_sets_for_meetings(size), "meeting long, node long, shingles binary")
             .repartition("meeting").mapInArrow(_links(percent), "a long, b long"))
    least = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    rooted = (least.join(connected_components(links), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    # Both are stored, so that Spark can split a group or set that very many documents share.
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id")).checkpoint()
    groups = rooted.join(components, "root").select("node", "component_id").checkpoint()
    unknown = docs.where("doc_id is null").mapInArrow(_describe(size), _SET)
    return sets.drop("bins").join(groups, "node", "left").unionByName(unknown, allowMissingColumns=True).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"), size=3, percent=90)
