"""Near-duplicate documents by a prefix-tree join of word n-gram sets.

All shingles have one order in the whole corpus, rare ones first. Two sets
that are similar enough must share one of their first shingles, so each
shared first shingle names a block: the smallest set that has it. Within a
block the sets lie in a prefix tree; a set walks down the tree, counts the
overlap once for all sets that start alike, and leaves a branch as soon as
the shingles that remain cannot make up what is missing, or the sketches of
all its sets rule out a link.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepace.llm.components import connected_components
from storepace.llm.scratch import Scratch
from storepace.llm.words import NOT_BLANK, Words, mix, row_slices, shingle_hashes

Frequent = tuple[np.ndarray, np.ndarray]  # sorted hashes and their counts
HASH_BITS = np.uint64((1 << 56) - 1)


def frequent_shingles(docs: DataFrame, words: int, share: float = 0.0005, least: int = 4) -> Frequent:
    """Shingles that occur in the corpus ``share`` times a document or more.

    They only serve to put frequent shingles last, so a missing one costs
    time, never a link. There are at most (shingles a document) / ``share``
    of them, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, rows = [], 0, 0

        def often() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
            keep = n >= max(least, share * rows)
            return pa.RecordBatch.from_arrays([pa.array(tokens[keep].view("i8")), pa.array(n[keep])], names=["token", "n"])

        for batch in batches:
            for lo, hi, part in row_slices(batch["text"], NOT_BLANK):
                held.append(part.shingles(words)[part.whole(words)])
                size, rows = size + len(held[-1]), rows + hi - lo
                if size > 4_000_000:
                    yield often()
                    held, size, rows = [], 0, 0
        yield often()

    counts = docs.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= max(least, share * docs.count())).toPandas()
    tokens = found["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["n"].to_numpy(np.int64)[order]


def ordered_sets(part: Words, words: int, frequent: Frequent) -> Iterator[np.ndarray]:
    """The shingle set of each row, as numbers in the order of the corpus.

    The upper byte ranks a shingle: long before short, as long words are
    rare, and frequent ones last by count. The rest is its hash.
    """
    tokens, length = part.shingles(words), np.cumsum(np.append(0, part.length))
    rank = 127 - np.minimum(127, length[words:] - length[: len(tokens)])
    if len(frequent[0]):
        at = np.minimum(np.searchsorted(frequent[0], tokens), len(frequent[0]) - 1)
        known = frequent[0][at] == tokens
        rank[known] = np.minimum(255, 128 + 6 * np.log2(frequent[1][at[known]])).astype(np.int64)
    keys = (rank.astype(np.uint64) << np.uint64(56)) | (tokens & HASH_BITS)
    for a, b in zip(part.first, part.first[1:]):
        if b - a >= words:
            yield np.unique(keys[a : b - words + 1])
        elif b > a:  # too short for a shingle: all its words are one
            yield shingle_hashes(part.hash[a:b], int(b - a)) & HASH_BITS
        else:
            yield np.empty(0, np.uint64)


SKETCH = 1 << 10, 1 << 14  # least and most bits


def sketch(tokens: np.ndarray) -> bytes:
    """For each of some bits whether an odd number of shingles falls on it.

    Every shingle that only one of two sets has changes one bit, so the sets
    differ in at least as many shingles as their sketches do in bits. Large
    sets have more bits, always a power of two: a long sketch whose halves
    are joined by exclusive or is the short sketch of the same set.
    """
    least, most = SKETCH
    bits = min(most, max(least, 1 << len(tokens).bit_length()))
    return np.packbits(np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) % 2 == 1).tobytes()


def fold(long: np.ndarray, n: int) -> np.ndarray:
    """The sketch of ``n`` numbers of the same set."""
    return np.bitwise_xor.reduce(long.reshape(-1, n), axis=0)


def has_possible_link(sketches: list[np.ndarray], size: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Which sets of a block may be similar enough to another one of it."""
    part, whole = similarity
    found, length = np.zeros(len(size), bool), np.array([len(s) for s in sketches])
    for n in np.unique(length):  # sets with sketches of n numbers, against these and longer ones
        rows = np.flatnonzero(length >= n)
        short = np.stack([fold(sketches[i], n) for i in rows])
        own, step = np.flatnonzero(length[rows] == n), max(1, (1 << 22) // short.size)
        for lo in range(0, len(own), step):
            now = own[lo : lo + step]
            differ = np.bitwise_count(short[now, None] ^ short).sum(-1, dtype=np.int64)
            near = differ * (whole + part) <= (whole - part) * (size[rows[now], None] + size[rows])
            near[np.arange(len(now)), now] = False  # the set itself
            found[rows[now]] |= near.any(1)
            found[rows] |= near.any(0)
    return found


class PrefixTree:
    """Sets in lexicographic order; a node is a range of sets that start alike."""

    def __init__(self, sets: list[np.ndarray], similarity: tuple[int, int]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.size = np.array([len(s) for s in self.sets])
        self.part, self.whole = similarity
        self.left = np.ones(len(sets), bool)
        self.sketches = [np.frombuffer(sketch(s), np.uint64) for s in self.sets]
        length = np.array([len(s) for s in self.sketches])
        # by length: the sets with sketches of at least so many numbers, and these cut to it
        self.short = {}
        for n in np.unique(length).tolist():
            rows = np.flatnonzero(length >= n)
            self.short[n] = rows, np.stack([fold(self.sketches[i], n) for i in rows])
        shared = [self._shared(a, b) for a, b in zip(self.sets, self.sets[1:])]
        # node: first and last set, shingles before and after it, its children
        self.nodes: list[tuple[int, int, int, int, list[int]]] = []
        self.root = self._grow(np.array(shared, np.int64), 0, len(sets), 0)

    @staticmethod
    def _shared(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        return int(differ[0]) if len(differ) else n

    def _grow(self, shared: np.ndarray, lo: int, hi: int, depth: int) -> int:
        stack, top = [(lo, hi, depth, None)], 0
        while stack:
            lo, hi, depth, parent = stack.pop()
            inner = shared[lo : hi - 1]
            to = int(inner.min()) if hi - lo > 1 else len(self.sets[lo])
            number = len(self.nodes)
            self.nodes.append((lo, hi, depth, to, []))
            if parent is not None:
                self.nodes[parent][4].append(number)
            if hi - lo > 1:
                cuts = [lo, *(lo + 1 + np.flatnonzero(inner == to)).tolist(), hi]
                # reversed, so that children are numbered in the order of their sets
                stack += [(a, b, to, number) for a, b in zip(cuts, cuts[1:])][::-1]
        return top

    def _possible(self, i: int) -> np.ndarray:
        """Which sets may be similar enough to set ``i`` by their sketches."""
        near = np.zeros(len(self.sets), bool)
        for n, (rows, short) in self.short.items():
            if n <= len(self.sketches[i]):  # the longest sketch that both sets have decides
                differ = np.bitwise_count(fold(self.sketches[i], n) ^ short).sum(-1, dtype=np.int64)
                near[rows] = differ * (self.whole + self.part) <= (self.whole - self.part) * (self.size[i] + self.size[rows])
        return near

    def take_similar(self, i: int) -> list[int]:
        """Sets similar enough to set ``i``, which leave the tree."""
        wanted = np.flatnonzero(self.left & self._possible(i)).tolist()
        if not wanted:
            return []
        x, found, stack = self.sets[i], [], [(self.root, 0, 0)]
        both = self.part + self.whole
        while stack:
            node, overlap, seen = stack.pop()
            lo, hi, depth, to, children = self.nodes[node]
            if to > depth:
                own = self.sets[lo][depth:to]
                at = np.searchsorted(x, own)
                overlap += int((x[np.minimum(at, len(x) - 1)] == own).sum())
                seen = int(at[-1])
            size = self.size[lo:hi]
            most = overlap + min(len(x) - seen, int(size.max()) - to)
            if most * both < self.part * (len(x) + int(size.min())):
                continue
            if children:
                at = bisect_left(wanted, lo)
                while at < len(wanted) and wanted[at] < hi:  # only children with wanted sets
                    child = children[bisect_right(children, wanted[at], key=lambda c: self.nodes[c][0]) - 1]
                    stack.append((child, overlap, seen))
                    at = bisect_left(wanted, self.nodes[child][1])
            elif overlap * both >= self.part * (len(x) + len(self.sets[lo])):
                self.left[lo] = False
                found.append(lo)
        return found

    def groups(self) -> Iterator[list[int]]:
        """Connected sets: each is looked up once among those not yet reached."""
        for first in range(len(self.sets)):
            if self.left[first]:
                self.left[first] = False
                group = [first]
                for i in group:  # grows while it is read
                    group += self.take_similar(i)
                yield [self.order[i] for i in group]


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, similarity: tuple[int, int] = (80, 100), block_sets: int = 4000
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A document's set are the distinct ``words``-word shingles of its text
    (A-Z lower-cased, words parted by blanks), or all its words as one if it
    has fewer. Two documents are linked if their common shingles are at least
    ``similarity`` (a fraction) of all their shingles; ``component_id`` is the
    smallest ``doc_id`` that links lead to. Null and blank texts have no set
    and no links; repeated rows stay and are linked; equal sets are compared
    with others only once.

    A block of more than ``block_sets`` sets is cut into parts, and every two
    parts meet in a task of their own, so no task holds more than two.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, words))
    part, whole = similarity

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, names, firsts, sketches = [], [], [], []
            for _, _, texts in row_slices(batch["text"], NOT_BLANK):
                for s in ordered_sets(texts, words, frequent.value):
                    n = len(s)
                    size.append(n)
                    names.append(int(mix(mix(s).sum(keepdims=True) + np.uint64(n)).view(np.int64)[0]) if n else None)
                    sketches.append(sketch(s))
                    firsts.append(s[: n - -(-part * n // whole) + 1].view(np.int64) if n else s.view(np.int64))
            columns = (size, pa.int64()), (names, pa.int64()), (firsts, pa.list_(pa.int64())), (sketches, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], *(pa.array(c, t) for c, t in columns)],
                names=["doc_id", "text_key", "n_shingles", "name", "firsts", "sketch"],
            )

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_key bigint, n_shingles bigint, name bigint, firsts array<bigint>, sketch binary"
    sets = scratch.save(texts.mapInArrow(describe, schema), "sets")

    # One document stands for all with the same set.
    distinct = scratch.save(sets.where("name is not null").dropDuplicates(["name"]), "distinct")
    sets = scratch.save(sets.drop("firsts", "sketch"), "names")
    scratch.drop("sets")

    # Sets that share a first shingle form blocks, named by their smallest set.
    # Between two sizes too far apart for a link a new block begins.
    by_size = Window.partitionBy("token").orderBy("n_shingles", "name")
    apart = lambda small, large: F.col(small) * whole < F.col(large) * part
    firsts = distinct.select("name", "n_shingles", F.explode("firsts").alias("token"))
    firsts = firsts.withColumns({"below": F.lag("n_shingles").over(by_size), "above": F.lead("n_shingles").over(by_size)})
    begins = F.col("below").isNull() | apart("below", "n_shingles")
    ends = F.col("above").isNull() | apart("n_shingles", "above")
    block = F.last(F.when(begins, F.col("name")), ignorenulls=True).over(by_size)
    members = scratch.save(
        firsts.withColumn("block", block).where(~(begins & ends)).select("name", "block").distinct(), "members"
    )
    large = members.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / block_sets).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j"))
    )
    members = (
        members.join(large, "block", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("name", "block", F.explode(meetings).alias("meeting"))
        .select("name", F.xxhash64("block", "meeting").alias("block"))
    )

    # Many small blocks share a task. Sets whose sketches rule out every link go.
    tasks = max(1, members.count() // 1000)

    def compare(table: pa.Table) -> pa.Table:
        blocks, size = table["block"].to_numpy(), table["n_shingles"].to_numpy()
        sketches = [np.frombuffer(s, np.uint64) for s in table["sketch"].to_pylist()]
        order = np.argsort(blocks, kind="stable")
        possible = np.zeros(len(size), bool)
        for own in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            possible[own] = has_possible_link([sketches[i] for i in own], size[own], similarity)
        return table.select(["name", "block"]).filter(pa.array(possible))

    task = F.pmod("block", F.lit(tasks)).alias("task")
    described = members.join(distinct, "name").select("name", "block", "n_shingles", "sketch", task)
    members = scratch.save(described.groupBy("task").applyInArrow(compare, "name bigint, block bigint"), "candidates")

    # The text of each remaining set goes to its blocks.
    wanted = members.groupBy("name").agg(F.collect_set("block").alias("blocks")).join(distinct, "name")
    wanted = wanted.select("name", "blocks", F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"))
    found = texts.join(wanted, texts["doc_id"].eqNullSafe(F.col("of_id")) & (texts["text_key"] == F.col("of_key")))
    dealt = found.select("name", "text", F.explode("blocks").alias("block")).withColumn("task", task)

    def link(table: pa.Table) -> pa.Table:
        names, blocks = table["name"].to_numpy(), table["block"].to_numpy()
        texts = table["text"].combine_chunks()
        sets = [s for _, _, t in row_slices(texts, NOT_BLANK) for s in ordered_sets(t, words, frequent.value)]
        order = np.argsort(blocks, kind="stable")
        edges = []
        for own in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            tree = PrefixTree([sets[i] for i in own], similarity)
            edges += [(names[own[g[0]]], names[own[i]]) for g in tree.groups() for i in g[1:]]
        return pa.table(np.array(edges, np.int64).reshape(-1, 2).T.tolist(), schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    roots = connected_components(dealt.groupBy("task").applyInArrow(link, "a bigint, b bigint"), scratch)

    # The smallest document of each set, then of each component.
    smallest = sets.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("doc_id"))
    rooted = smallest.join(roots, smallest["name"] == roots["node"], "left").select(
        "name", F.coalesce("root", "name").alias("root"), "doc_id"
    )
    component = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_name = rooted.join(component, "root").select("name", "component_id")
    return sets.join(of_name, "name", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
