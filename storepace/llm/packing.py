"""Packing of tokenised documents into fixed-length training sequences.

Documents are dealt at random into groups of bounded size, and each group
is packed on its own: every full sequence of a long document is cut off,
and the remainders are placed by first-fit decreasing. A tournament tree
over the free room of the open sequences finds the first that fits in
logarithmic time.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)
# How a byte-level vocabulary writes its words, before byte pairs are merged.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_BLANKS = re.compile(r"\s{20000}")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_pair_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Encoder of a byte-level BPE vocabulary given as the text of its JSON file.

    The ids are those of the ``tokenizers`` library, which takes several times
    as long. Its ids number the merges in their order, so they serve as ranks.
    Special tokens inside a text keep their own ids. Texts with very long
    runs of blanks, which the faster library can't take, go to ``tokenizers``.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = byte_characters()
    ranks = {bytes(to_byte[c] for c in w): i for w, i in spec["model"]["vocab"].items() if w not in special}
    fast = tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    plain = Tokenizer.from_str(vocabulary)

    def encode(text: str) -> list[int]:
        if LONG_BLANKS.search(text):
            return plain.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


class TournamentTree:
    """Free room of numbered bins; each inner node holds the larger of two."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Number of the first bin with room for ``size``, which it then fills."""
        at, room = 1, self.room
        while at < self.leaves:
            at *= 2
            if room[at] < size:
                at += 1
        room[at] -= size
        found = at - self.leaves
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return found


def first_fit_decreasing(sizes: Iterable[int], room: int) -> list[int]:
    """Bin of each size; a bin holds ``room`` at most."""
    sizes = list(sizes)
    tree, bins = TournamentTree(len(sizes), room), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bins[i] = tree.take(sizes[i])
    return bins


def pack_group(ids: list[np.ndarray], room: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece of a group."""
    pieces, rest, sequence = [], [], 0
    for d, own in enumerate(ids):
        full = len(own) // room * room
        for start in range(0, full, room):
            pieces.append((d, start, room, sequence, 0))
            sequence += 1
        if full < len(own):
            rest.append((d, full, len(own) - full))
    filled: dict[int, int] = {}
    for (d, start, length), b in zip(rest, first_fit_decreasing([r[2] for r in rest], room)):
        pieces.append((d, start, length, sequence + b, filled.get(b, 0)))
        filled[b] = filled.get(b, 0) + length
    return pieces


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    group_docs: int = 2000,
    group_bytes: int = 64 << 20,
    seed: int = 7,
) -> DataFrame:
    """Pieces of all documents and their places in the packed sequences.

    ``vocabulary`` is the path of a byte-level BPE vocabulary in JSON, by
    default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. A
    document is its tokens and ``end_id``; a null or empty text is that id
    alone. Each row is a document of its own, also when ids repeat. ``ids``
    holds the piece's tokens as little-endian 32-bit numbers. A group takes
    about ``group_docs`` rows or ``group_bytes`` of text, whichever is less,
    dealt by row number, never by content, so no group outgrows the others;
    only text is shuffled, tokens never are.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    encoder: list[Callable[[str], list[int]]] = []

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if not encoder:
            encoder.append(byte_pair_encoder(spec.value))
        ids = [np.array([*encoder[0](t or ""), end_id], "<u4") for t in table["text"].to_pylist()]
        pieces = pack_group(ids, sequence_tokens)
        d, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces))
        columns = [
            table["doc_id"].take(pa.array(d)),
            start,
            length,
            pa.array([ids[i][s : s + n].tobytes() for i, s, n, _, _ in pieces], pa.binary()),
            np.array([len(x) for x in ids], np.int64)[d],
            (key[0].as_py() << 32) + sequence,
            offset,
        ]
        return pa.table(columns, names=[c.split()[0] for c in PIECES_SCHEMA.split(", ")])

    n_rows, n_bytes = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, math.ceil(n_rows / group_docs), math.ceil(n_bytes / group_bytes))
    dealt = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(groups)).alias("_group"),
    )
    return dealt.groupBy("_group").applyInArrow(pack, PIECES_SCHEMA)
