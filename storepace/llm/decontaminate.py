"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document
that holds a window holds all of its shingles, so it is enough to look for
one of them: the rarest in the whole corpus. Where a document has that
shingle, the window's place follows from the shingle's position in it;
places that would begin before the text or end after it are dropped and
the rest compared word by word.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepace.llm.scratch import Scratch
from storepace.llm.words import ALPHANUMERIC, Words, row_slices, shingle_hashes

FOUND = {"n_words": "bigint", "hits": "array<struct<first:int,last:int>>", "items": "array<string>"}
_HITS_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


class Windows:
    """Distinct windows of some benchmark items, as ranges of their words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int, shingle: int):
        texts = pa.array([t for _, t in items], pa.string())
        parts = list(row_slices(texts, ALPHANUMERIC))
        self.names = [i for i, _ in items]
        self.words = np.concatenate([w.hash for _, _, w in parts] or [np.empty(0, np.uint64)])
        first = np.cumsum([0, *np.concatenate([w.count for _, _, w in parts] or [np.empty(0, int)])])
        seen: dict[bytes, int] = {}
        self.start, self.size, self.item_of = [], [], []  # item_of: (window, item) pairs
        for item, (a, b) in enumerate(zip(first[:-1], first[1:])):
            size = min(window, b - a)
            for at in range(a, b - size + 1) if size else ():
                w = seen.setdefault(self.words[at : at + size].tobytes(), len(seen))
                if w == len(self.start):
                    self.start.append(at)
                    self.size.append(size)
                self.item_of.append((w, item))
        self.start, self.size = np.array(self.start, np.int64), np.array(self.size, np.int64)
        self.item_of = np.unique(np.array(self.item_of, np.int64).reshape(-1, 2), axis=0)
        # Windows of fewer words than a shingle are looked up whole.
        self.shingle = np.minimum(self.size, shingle)
        self.tokens = {int(k): shingle_hashes(self.words, int(k)) for k in np.unique(self.shingle)}

    def order(self, counts: dict[int, dict[int, int]]) -> None:
        """Choose each window's rarest shingle; ``index`` maps it to the windows."""
        self.index = {}
        for k, tokens in self.tokens.items():
            rarity = np.array([counts.get(k, {}).get(int(t), 0) for t in tokens])
            own = np.flatnonzero(self.shingle == k)
            offset = np.array(
                [np.lexsort((tokens[s : s + n - k + 1], rarity[s : s + n - k + 1]))[0] for s, n in zip(self.start[own], self.size[own])]
            )
            prefix = tokens[self.start[own] + offset]
            by = np.argsort(prefix, kind="stable")
            keys, at = np.unique(prefix[by], return_index=True)
            self.index[k] = keys, np.append(at, len(by)), own[by], offset[by]


def _matches(words: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of each occurrence."""
    found = []
    for k, (keys, at, window, offset) in windows.index.items():
        shingles = words.shingles(k)
        place = np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)
        here = np.flatnonzero(keys[place] == shingles)
        place = place[here]
        for lo in range(0, len(here), 100_000):  # bounded, also where one shingle fills a text
            p, h = place[lo : lo + 100_000], here[lo : lo + 100_000]
            n = at[p + 1] - at[p]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            c = np.repeat(at[p], n) + nth
            w, start = window[c], np.repeat(h, n) - offset[c]
            row = words.row[np.repeat(h, n)]
            fits = (start >= words.first[row]) & (start + windows.size[w] <= words.first[row + 1])
            w, start = w[fits], start[fits]
            for i in range(int(windows.size[w].max(initial=0))):
                same = (windows.size[w] <= i) | (
                    words.hash[np.minimum(start + i, len(words.hash) - 1)]
                    == windows.words[np.minimum(windows.start[w] + i, len(windows.words) - 1)]
                )
                w, start = w[same], start[same]
            found.append((start, w))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _runs(words: Words, start: np.ndarray, size: np.ndarray) -> list[list[tuple[int, int]]]:
    """Of each row, the maximal runs of words that some occurrence covers."""
    n = len(words.hash)
    covered = np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(start + size, minlength=n + 1))[:n] > 0
    edge = np.flatnonzero(covered & ~(np.append(False, covered[:-1]) & np.append(False, words.row[1:] == words.row[:-1])))
    stop = np.flatnonzero(covered & ~(np.append(covered[1:], False) & np.append(words.row[1:] == words.row[:-1], False)))
    runs: list[list[tuple[int, int]]] = [[] for _ in words.count]
    for row, a, b in zip(words.row[edge], edge, stop):
        runs[row].append((int(a - words.first[row]), int(b - words.first[row])))
    return runs


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted runs (first and last word) that neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if merged and a <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    columns: Sequence[str] | None = None,
    window: int = 13,
    shingle: int = 3,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """``columns`` (all by default) of every document, with ``n_words``,
    ``hits`` and ``items``, which replace columns of these names.

    ``docs`` has a ``text``, ``benchmark`` an ``item_id`` and a ``text``.
    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased. ``hits`` are the runs of words inside any occurrence of an
    item's ``window`` consecutive words (all of its words if it has fewer),
    ``items`` the ids with an occurrence, sorted as text. Null texts have no
    words; an item without id marks words but is not listed; equal items are
    all listed; repeated rows stay.

    The benchmark is sent to the executors in blocks of ``block_bytes`` of
    text, one pass over the documents for each, so its size does not matter.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "decontaminate")
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    columns = [c for c in (docs.columns if columns is None else columns) if c not in FOUND]
    found = docs.drop(*FOUND)
    for b in range(blocks):
        rows = benchmark.select(F.col("item_id").cast("string"), "text").where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b
        )
        windows = Windows([tuple(r) for r in rows.collect()], window, shingle)
        windows.order(_corpus_counts(docs, {k: np.unique(t) for k, t in windows.tokens.items()}))
        last = b == blocks - 1
        found = _add_hits(found, windows, columns if last else [*dict.fromkeys([*columns, "text"])])
        if not last:
            found = scratch.save(found, f"block_{b}")
    return found


def _corpus_counts(docs: DataFrame, tokens: dict[int, np.ndarray]) -> dict[int, dict[int, int]]:
    """How often the corpus holds each of the benchmark block's shingles."""
    known = docs.sparkSession.sparkContext.broadcast(pickle.dumps(tokens))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pickle.loads(known.value)
        totals = {k: np.zeros(len(t), np.int64) for k, t in tokens.items()}
        for batch in batches:
            for _, _, words in row_slices(batch["text"], ALPHANUMERIC):
                for k, t in tokens.items():
                    shingles = words.shingles(k)
                    place = np.minimum(np.searchsorted(t, shingles), len(t) - 1)
                    totals[k] += np.bincount(place[t[place] == shingles], minlength=len(t))
        for k, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), k)), pa.array(tokens[k][seen].view(np.int64)), pa.array(total[seen])],
                names=["k", "token", "n"],
            )

    counts = docs.select("text").mapInArrow(count, "k bigint, token bigint, n bigint")
    by_size: dict[int, dict[int, int]] = {}
    for k, token, n in counts.groupBy("k", "token").agg(F.sum("n")).collect():  # as many as the block has at most
        by_size.setdefault(k, {})[token % (1 << 64)] = n
    return by_size


def _add_hits(docs: DataFrame, windows: Windows, columns: Sequence[str]) -> DataFrame:
    """Join one block of windows to the documents, adding to earlier blocks' hits."""
    part = docs.sparkSession.sparkContext.broadcast(pickle.dumps(windows))
    earlier = "hits" in docs.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pickle.loads(part.value)
        for batch in batches:
            counts, hits, items = [np.empty(0, np.int64)], [], []
            for _, _, words in row_slices(batch["text"], ALPHANUMERIC):
                start, window = _matches(words, windows)
                hits += _runs(words, start, windows.size[window])
                counts.append(words.count)
                names: list[set[str]] = [set() for _ in words.count]
                row = np.searchsorted(words.first, start, "right") - 1
                for r, w in np.unique(np.stack([row, window], 1), axis=0).tolist():
                    lo, hi = np.searchsorted(windows.item_of[:, 0], [w, w + 1])
                    names[r].update(windows.names[i] for i in windows.item_of[lo:hi, 1] if windows.names[i] is not None)
                items += names
            if earlier:
                before = ([(h["first"], h["last"]) for h in row] for row in batch["hits"].to_pylist())
                hits = [merge_runs(a + b) for a, b in zip(before, hits)]
                items = [a | set(b) for a, b in zip(items, batch["items"].to_pylist())]
            found = [
                pa.array(np.concatenate(counts)),
                pa.array(hits, _HITS_TYPE),
                pa.array([sorted(i) for i in items], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *found], names=[*columns, *FOUND])

    given = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns]
    return docs.mapInArrow(search, ", ".join([*given, *(f"{c} {t}" for c, t in FOUND.items())]))
