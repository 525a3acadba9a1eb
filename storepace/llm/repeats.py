"""Passages that repeat an earlier document, found with sorted suffixes.

Only some suffixes are sorted: of the 35 places where a 16-byte string can
start within 50 bytes, the one whose string hashes lowest is sampled. Equal
50-byte strings sample the same place, so nothing is missed, and about one
suffix in 17 remains. Suffixes that begin like one of another document are
sorted on each executor, exchanged as front-coded runs (each suffix without
what it shares with the one before) and merged by a loser tree. A merged
suffix keeps the length it shares with its predecessor, so prefixes known
to be equal are never compared again, and equal strings lie side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepace.llm.scratch import Scratch
from storepace.llm.words import mix, text_bytes

LENGTH = 50  # bytes of a repeated string
START = 16  # bytes by which a place is sampled
BLOCK = 1 << 22  # windows of a text looked at together
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Sample(NamedTuple):
    """Sampled places of one text: each stands for the windows ``lo`` to ``hi``."""

    at: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    key: np.ndarray


def sample_suffixes(data: np.ndarray) -> Sample:
    parts = [np.empty((4, 0), np.uint64)]
    low = np.uint64((1 << 24) - 1)
    for base in range(0, len(data) - LENGTH + 1, BLOCK):
        text = data[base : base + BLOCK + LENGTH - 1]
        n = len(text) - START + 1
        padded = np.append(text, np.zeros(8, np.uint8))
        eight = np.ndarray(len(text), np.uint64, padded, 0, (1,)).copy()  # the 8 bytes from each place on
        h = eight[:n] * SPREAD
        h = mix((h ^ (h >> np.uint64(29))) + eight[8 : 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F))
        best, width, have = (h & ~low) | np.arange(n, dtype=np.uint64), LENGTH - START + 1, 1
        while have < width:  # least of twice as many places each time; the first of equals
            step = min(have, width - have)
            best, have = np.minimum(best[:-step], best[step:]), have + step
        at = (best & low).astype(np.int64)
        lo = np.append(0, np.flatnonzero(np.diff(at)) + 1)
        hi = np.append(lo[1:] - 1, len(at) - 1)
        parts.append(np.stack([at[lo] + base, lo + base, hi + base, h[at[lo]].view(np.int64)]).astype(np.uint64))
    at, lo, hi, key = np.concatenate(parts, 1)
    return Sample(at.astype(np.int64), lo.astype(np.int64), hi.astype(np.int64), key)


class Run(NamedTuple):
    """Suffixes in sorted order, front-coded, with what lies before them."""

    shared: np.ndarray  # bytes in common with the suffix before
    length: np.ndarray  # bytes of the suffix
    tails: bytes  # what is not shared, one after the other
    before: np.ndarray  # the bytes before each suffix, nearest first
    doc: np.ndarray
    at: np.ndarray
    lo: np.ndarray
    hi: np.ndarray

    TYPES = ("u1", "u1", None, "u1", "<i8", "<i4", "<i4", "<i4")

    def pack(self) -> list[bytes]:
        return [x if t is None else np.ascontiguousarray(x, t).tobytes() for x, t in zip(self, self.TYPES)]

    @classmethod
    def unpack(cls, parts: Sequence[bytes]) -> Run:
        run = cls(*(p if t is None else np.frombuffer(p, t) for p, t in zip(parts, cls.TYPES)))
        return run._replace(before=run.before.reshape(-1, LENGTH - START))

    def suffixes(self) -> Iterator[tuple[int, bytes]]:
        at, last = 0, b""
        for shared, length in zip(self.shared.tolist(), self.length.tolist()):
            last = last[:shared] + self.tails[at : at + length - shared]
            at += length - shared
            yield shared, last


def front_code(text: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Bytes shared with the row before, and the rest; rows are zero-padded."""
    same = np.zeros(len(text), np.int64)
    if len(text) > 1:
        unlike = np.column_stack([text[1:] != text[:-1], np.ones(len(text) - 1, bool)])
        same[1:] = np.minimum(unlike.argmax(1), np.minimum(length[1:], length[:-1]))
    place = np.arange(text.shape[1])
    return same, text[(place >= same[:, None]) & (place < length[:, None])].tobytes()


def merge_runs(runs: Sequence[Run]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of all suffixes (as numbers in the runs laid end to end)
    and the length each shares with the one before it.

    A player is a run with its next suffix and the length ``known`` that this
    shares with the last suffix put out. The longer known length is the
    smaller suffix; only at equal lengths are bytes compared, from there on.
    """
    n = len(runs)
    feeds = [r.suffixes() for r in runs]
    number = np.cumsum([0, *(len(r.doc) for r in runs)]).tolist()
    known, head = [0] * n, [b""] * n
    for i in range(n):
        _, head[i] = next(feeds[i], (0, None))
        known[i] = 0 if head[i] is not None else -1

    def beats(a: int, b: int) -> bool:
        """Whether run a's suffix comes first; sets what the loser shares with it."""
        if known[a] != known[b]:
            return known[a] > known[b]
        i = known[a]
        if i < 0:
            return True
        x, y = head[a], head[b]
        if x == y:
            known[b] = len(y)
            return True
        end = min(len(x), len(y))
        while i < end and x[i] == y[i]:
            i += 1
        first = i == len(x) or (i < len(y) and x[i] < y[i])
        known[b if first else a] = i
        return first

    winner, loser = [0] * n + list(range(n)), [0] * n
    for node in range(n - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], loser[node] = (a, b) if beats(a, b) else (b, a)
    order, common, now = [], [], winner[1] if n > 1 else 0
    while head[now] is not None:
        order.append(number[now])
        common.append(known[now])
        number[now] += 1
        known[now], head[now] = next(feeds[now], (-1, None))
        node = (n + now) // 2
        while node:
            if beats(loser[node], now):
                loser[node], now = now, loser[node]
            node //= 2
    return np.array(order, np.int64), np.array(common, np.int64)


Ranges = tuple[np.ndarray, np.ndarray, np.ndarray]  # document, first and last window


def repeated_windows(runs: Sequence[Run]) -> Ranges:
    """Windows whose string also starts in a document with a smaller id."""
    order, common = merge_runs(runs)
    joined = [np.concatenate([getattr(r, f) for r in runs])[order] for f in ("length", "before", "doc", "at", "lo", "hi")]
    length, before, doc, at, lo, hi = joined
    repeats = np.zeros((len(doc), LENGTH - START + 1), bool)
    left = np.zeros(len(doc), np.uint64)
    for back in range(LENGTH - START + 1):  # windows that start so many bytes before the suffix
        if back:
            left = mix(left * SPREAD + before[:, back - 1] + np.uint64(1))
        own = np.flatnonzero((at - back >= lo) & (at - back <= hi))
        alike = mix(np.cumsum(common < LENGTH - back).astype(np.uint64) * SPREAD ^ left)[own]
        by = np.argsort(alike, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(alike[by]) != 0)) if len(by) else by
        if len(by):
            least = np.minimum.reduceat(doc[own[by]], starts)
            repeats[own[by], back] = np.repeat(least, np.diff(np.append(starts, len(by)))) < doc[own[by]]
    # Neighbouring windows of one suffix as one range.
    padded = np.pad(repeats, ((0, 0), (1, 1))).astype(np.int8)
    edge = np.diff(padded, axis=1)
    row, near = np.nonzero(edge == 1)
    _, far = np.nonzero(edge == -1)
    return doc[row], at[row] - far + 1, at[row] - near


def by_document(doc: np.ndarray, *values: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each document's values as 32-bit numbers, those of one row together."""
    order = np.argsort(doc, kind="stable")
    table = np.column_stack(values).astype("<i4")[order]
    cuts = np.flatnonzero(np.diff(doc[order])) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(doc)]):
        if b > a:
            yield int(doc[order[a]]), table[a:b].tobytes()


def _pairs(found: Iterator[tuple[int, bytes]]) -> pa.Table:
    ids, values = zip(*found) if (found := list(found)) else ((), ())
    return pa.table([pa.array(ids, pa.int64()), pa.array(values, pa.binary())], names=["doc_id", "found"])


def spread(doc: np.ndarray, groups: int) -> np.ndarray:
    """The group of each document, whatever order its id follows."""
    return (mix(doc.astype(np.int64).view(np.uint64)) % np.uint64(groups)).astype(np.int64)


DEALT = "documents bigint, doc binary, found binary"


def dealt(groups: int, doc: np.ndarray, *values: np.ndarray) -> pa.Table:
    """Values found for many documents, in one row per group of documents."""
    group, table = spread(doc, groups), np.column_stack(values).astype("<i4")
    order = np.argsort(group, kind="stable")
    rows = [own for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(own)]
    columns = (
        pa.array([int(group[own[0]]) for own in rows], pa.int64()),
        pa.array([doc[own].astype("<i8").tobytes() for own in rows], pa.binary()),
        pa.array([table[own].tobytes() for own in rows], pa.binary()),
    )
    return pa.table(columns, names=["documents", "doc", "found"])


def gathered(found: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and everything ``found`` for it, ``width`` numbers each time."""

    def gather(table: pa.Table) -> pa.Table:
        doc = np.frombuffer(b"".join(table["doc"].to_pylist()), "<i8")
        values = np.frombuffer(b"".join(table["found"].to_pylist()), "<i4").reshape(-1, width)
        return _pairs(by_document(doc, values))

    return found.groupBy("documents").applyInArrow(gather, "doc_id bigint, found binary")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for i in range(len(batch)):
            yield batch, i, data[offsets[i] : offsets[i + 1]]


def shared_places(texts: DataFrame, parts: int, groups: int, most: int = 2_000_000) -> DataFrame:
    """Sampled places whose first bytes also begin a sampled suffix elsewhere.

    A task that sees a string in two documents knows all its places at once
    and tells the others of two of them. The places it knows are spread by
    document, so a passage that very many documents share gathers nowhere.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            key, doc, at = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((doc, key))
            key, doc, at = key[order], doc[order], at[order]
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            ends = np.append(starts[1:], len(key)) - 1
            shared = np.repeat(doc[starts] != doc[ends], ends - starts + 1)
            sent = ~shared
            sent[starts], sent[ends] = True, True
            out = []
            by_key = ((key >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            for own, part, first in ((np.flatnonzero(sent), by_key, 0), (np.flatnonzero(shared), spread(doc, parts), parts)):
                own = own[np.lexsort((doc[own], part[own]))]
                for group in np.split(own, np.flatnonzero(np.diff(part[own])) + 1):
                    if len(group):
                        columns = (key[group].astype("<u4"), doc[group].astype("<i8"), at[group].astype("<i4"))
                        out.append((int(part[group[0]]) + first, *(c.tobytes() for c in columns)))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["part", "key", "doc", "at"])

        for batch, i, data in _texts(batches):
            s = sample_suffixes(data)
            held.append((s.key, np.full(len(s.key), batch["doc_id"][i].as_py()), s.at))
            size += len(s.key)
            if size > most:
                yield rows()
                held, size = [], 0
        if size:
            yield rows()

    def find(part: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        key, doc, at = (
            np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("key", "<u4"), ("doc", "<i8"), ("at", "<i4"))
        )
        if part[0].as_py() >= parts:  # known to be shared
            return dealt(groups, doc, at)
        order = np.lexsort((doc, key))
        starts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        ends = np.append(starts[1:], len(key)) - 1
        own = order[np.repeat(doc[order[starts]] != doc[order[ends]], ends - starts + 1)]
        return dealt(groups, doc[own], at[own])

    sampled = texts.mapInArrow(sample, "part bigint, key binary, doc binary, at binary")
    return gathered(sampled.groupBy("part").applyInArrow(find, DEALT), 1)


def repeats_at(texts: DataFrame, places: DataFrame, parts: int, groups: int, most: int = 300_000) -> DataFrame:
    """Ranges of repeated windows, from the suffixes at the given places."""
    names = ("part", *Run._fields)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            suffix, length, before, doc, at, lo, hi = (np.concatenate(x) for x in zip(*held))
            # Of equal suffixes with equal bytes before them only the smallest id
            # is sent on; the windows of the others are known to be repeated.
            whole = np.ascontiguousarray(np.column_stack([suffix, length.astype("u1"), before, (at - lo).astype("u1")]))
            whole = whole.view(f"V{whole.shape[1]}")[:, 0]
            _, group = np.unique(whole, return_inverse=True)
            order = np.lexsort((doc, group))
            first = np.append(True, np.diff(group[order]) != 0)
            least = doc[order][first][group]
            part = mix(np.ascontiguousarray(suffix[:, :START]).view("<u8") @ np.array([3, 5], np.uint64)) % np.uint64(parts)
            known, out = least < doc, []
            for p, own in enumerate(np.split(np.flatnonzero(known), np.arange(20_000, known.sum(), 20_000))):
                empty = np.empty(0)
                run = Run(empty, empty, b"", empty, doc[own], empty, lo[own], hi[own])
                out.append((parts + (p + int(doc[0])) % parts, *run.pack()))
            sent = np.zeros(len(doc), bool)
            sent[order[first]] = True
            sent |= ~known & (doc == least)
            own = np.flatnonzero(sent)
            own = own[np.lexsort((*suffix[own].T[::-1], part[own]))]
            for group in np.split(own, np.flatnonzero(np.diff(part[own])) + 1):
                shared, tails = front_code(suffix[group], length[group])
                run = Run(shared, length[group], tails, before[group], doc[group], at[group], lo[group], hi[group])
                out.append((int(part[group[0]]), *run.pack()))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

        for batch, i, data in _texts(batches):
            s = sample_suffixes(data)
            found = np.frombuffer(batch["places"][i].as_py(), "<i4")
            own = np.isin(s.at, found)
            at, lo, hi = s.at[own], s.lo[own], s.hi[own]
            place = np.arange(LENGTH)
            length = hi + LENGTH - at
            suffix = np.where(place < length[:, None], data[np.minimum(at[:, None] + place, len(data) - 1)], 0)
            place = np.arange(1, LENGTH - START + 1)
            before = np.where(place <= (at - lo)[:, None], data[np.maximum(at[:, None] - place, 0)], 0)
            held.append((suffix, length, before, np.full(len(at), batch["doc_id"][i].as_py()), at, lo, hi))
            size += len(at)
            if size > most:
                yield rows()
                held, size = [], 0
        if size:
            yield rows()

    def merge(part: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = [Run.unpack(r) for r in zip(*(table[f].to_pylist() for f in Run._fields))]
        if part[0].as_py() >= parts:
            doc, lo, hi = (np.concatenate([getattr(r, f) for r in rows]) for f in ("doc", "lo", "hi"))
        else:
            doc, lo, hi = repeated_windows(rows)
        return dealt(groups, doc, lo, hi)

    sorted_runs = texts.join(places, "doc_id").select("doc_id", "text", F.col("found").alias("places"))
    schema = ", ".join(["part bigint", *(f"`{f}` binary" for f in Run._fields)])
    return gathered(sorted_runs.mapInArrow(runs, schema).groupBy("part").applyInArrow(merge, DEALT), 2)


def covered(ranges: np.ndarray) -> list[tuple[int, int]]:
    """Bytes in any window of the given ranges of window starts."""
    spans: list[tuple[int, int]] = []
    for lo, hi in ranges[np.argsort(ranges[:, 0])].tolist():
        if spans and lo <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], hi + LENGTH)
        else:
            spans.append((lo, hi + LENGTH))
    return spans


CUT = "doc_id bigint, digest string, removed array<struct<start:int,stop:int>>, kept binary"


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Every byte inside a 50-byte string that also starts in a document with a
    smaller id is removed; strings are judged on the texts as given. Texts
    are UTF-8 bytes, null is empty, and a match never runs on into another
    document. A null id neither loses nor costs bytes; rows that repeat an id
    are judged against smaller ids only. Texts are shuffled once, by id, and
    equal texts are searched once.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    rows = scratch.save(docs.select("doc_id", digest.alias("digest"), F.octet_length("text").cast("bigint").alias("n_bytes")), "rows")
    long = rows.where(F.col("doc_id").isNotNull() & (F.col("n_bytes") >= LENGTH))
    firsts = scratch.save(long.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "firsts")

    ids = firsts.select(F.col("first_id").alias("doc_id")).distinct()
    texts = scratch.save_by(docs.join(ids, "doc_id"), "texts", "doc_id")
    size = int(rows.agg(F.sum("n_bytes")).first()[0] or 0)
    parts, groups = max(8, size >> 24), 1 + (size >> 26)  # of suffixes and of documents
    ranges = repeats_at(texts, shared_places(texts, parts, groups), parts, groups)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, removed, kept = [], [], []
            for _, i, data in _texts(iter([batch])):
                found = np.frombuffer(batch["found"][i].as_py(), "<i4").reshape(-1, 2)
                spans = covered(found[found[:, 1] + LENGTH <= len(data)])
                edges = [0, *(e for s in spans for e in s), len(data)]
                digests.append(hashlib.sha256(data.tobytes()).hexdigest())
                removed.append([{"start": a, "stop": b} for a, b in spans])
                kept.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            types = (pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])), pa.binary())
            columns = [pa.array(c, t) for c, t in zip((digests, removed, kept), types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "digest", "removed", "kept"])

    changed = texts.join(ranges, "doc_id").select("doc_id", "text", "found").mapInArrow(cut, CUT)
    changed = changed.select("doc_id", "digest", "removed", F.sha2("kept", 256).alias("kept_sha256")).distinct()
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    copied = F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))
    return (
        rows.join(firsts, "digest", "left")
        .join(changed, ["doc_id", "digest"], "left")
        .select(
            "doc_id",
            "n_bytes",
            F.when(copied, F.col("n_bytes")).otherwise(F.coalesce(n_removed, F.lit(0))).cast("bigint").alias("n_removed"),
            F.when(copied, 1).otherwise(F.coalesce(F.size("removed"), F.lit(0))).cast("bigint").alias("n_spans"),
            F.when(copied, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
        )
    )
