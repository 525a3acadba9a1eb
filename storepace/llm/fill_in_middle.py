"""Fill-in-middle examples: texts cut in three, with the middle moved to the end.

A text is cut between units, a unit being a run of ASCII letters or any
other single character. For a batch of texts, the units and the characters
that start in each fixed block of bytes are counted into Fenwick trees. One
descent per cut leads to its block, and only that block is searched.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepace.llm.words import slices, text_bytes

# What opens the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
BLOCK_BYTES = 256
CUTS_SCHEMA = "n bigint, prefix_chars bigint, middle_chars bigint"

_IS_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])


class FenwickTree:
    """Counts over numbered blocks, for many questions at once."""

    def __init__(self, counts: np.ndarray):
        total, own = np.concatenate([[0], np.cumsum(counts)]), np.arange(len(counts) + 1)
        self.sums = total - total[own - (own & -own)]

    def before(self, block: np.ndarray) -> np.ndarray:
        """Sum of the counts of all earlier blocks."""
        block, found = block.copy(), np.zeros(len(block), np.int64)
        while block.any():
            found += self.sums[block]
            block &= block - 1
        return found

    def find(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block that holds the ``rank``-th item, and the item's rank there."""
        last = len(self.sums) - 1
        block, rank = np.zeros(len(rank), np.int64), rank.copy()
        for step in (1 << k for k in reversed(range(last.bit_length()))):
            ahead = np.minimum(block + step, last)
            skipped = (block + step <= last) & (self.sums[ahead] <= rank)
            rank -= np.where(skipped, self.sums[ahead], 0)
            block = np.where(skipped, ahead, block)
        return block, rank


class Starts:
    """Places in a byte buffer where items start."""

    def __init__(self, is_start: np.ndarray):
        blocks = len(is_start) // BLOCK_BYTES + 1
        self.blocks = np.zeros((blocks, BLOCK_BYTES), bool)
        self.blocks.reshape(-1)[: len(is_start)] = is_start
        self.tree = FenwickTree(self.blocks.sum(1))

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many items start before each byte."""
        block = at // BLOCK_BYTES
        inside = self.blocks[block] & (np.arange(BLOCK_BYTES) < (at % BLOCK_BYTES)[:, None])
        return self.tree.before(block) + inside.sum(1)

    def place(self, rank: np.ndarray) -> np.ndarray:
        """The byte at which the ``rank``-th item starts."""
        block, rank = self.tree.find(rank)
        return block * BLOCK_BYTES + (np.cumsum(self.blocks[block], 1) > rank[:, None]).argmax(1)


def cut_texts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Units, characters before the middle and characters in it, by text.

    ``draws`` has two numbers for each text; each modulo the number of units
    and one is a cut.
    """
    letter, char = _IS_LETTER[data], (data & 0xC0) != 0x80
    unit = char.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    unit[offsets[:-1][np.diff(offsets) > 0]] = True  # letters never run on from the text before
    units, chars = Starts(unit), Starts(char)
    first = units.before(offsets)
    n = np.diff(first)
    cuts = np.sort(draws % (n + 1)[:, None], 1)
    ends = np.repeat(offsets[1:, None], 2, 1)
    inner = cuts < n[:, None]
    ends[inner] = units.place((first[:-1, None] + cuts)[inner])
    edges = chars.before(np.column_stack([offsets[:-1], ends]).reshape(-1)).reshape(-1, 3)
    return np.column_stack([n, np.diff(edges, axis=1)])


def find_cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    data, offsets = text_bytes(text)
    draws = np.column_stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)])
    found = [np.zeros((0, 3), np.int64)]
    for lo, hi in slices(offsets):
        found.append(cut_texts(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], draws[lo:hi]))
    names = [c.split()[0] for c in CUTS_SCHEMA.split(", ")]
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], names)


def _any_mark() -> str:
    return "|".join(re.escape(m) for m in MARKS)


def fill_in_middle(docs: DataFrame, seed: int = 1, cut_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Add ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``cut_percent`` of the texts are cut: ``spm_percent`` of these into
    suffix, prefix, middle (form ``spm``), the rest into prefix, suffix,
    middle (``psm``). The others are ``plain``, as are empty or null texts
    and those in which a mark occurs: their output is the text, and they
    have no ``prefix_chars`` and ``middle_chars``. All draws hang on the
    seed and ``doc_id`` alone, so a run can be repeated; rows with equal ids
    share their draws, and a null id counts as an id of its own. Columns of
    ``docs`` with the name of an added one are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (draw[2] % 100 >= cut_percent)
    for mark in MARKS:
        plain |= F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(draw[3] % 100 < spm_percent, "spm").otherwise("psm")

    cut = docs.withColumns({"form": form, "_cuts": F.arrow_udf(find_cuts, CUTS_SCHEMA)(text, draw[0], draw[1])})
    before, middle = F.col("_cuts.prefix_chars").cast("int"), F.col("_cuts.middle_chars").cast("int")
    prefix, rest = F.substr(text, F.lit(1), before), F.substr(text, before + middle + 1)
    opened = [F.concat(F.lit(m), part) for m, part in zip(MARKS, (prefix, rest, F.substr(text, before + 1, middle)))]
    is_cut = F.col("form") != "plain"
    return cut.withColumns(
        {
            "n": F.col("_cuts.n"),
            "prefix_chars": F.when(is_cut, F.col("_cuts.prefix_chars")),
            "middle_chars": F.when(is_cut, F.col("_cuts.middle_chars")),
            "output": F.when(F.col("form") == "psm", F.concat(*opened))
            .when(F.col("form") == "spm", F.concat(opened[1], opened[0], opened[2]))
            .otherwise(text),
        }
    ).drop("_cuts")


def original_text(output: Column, form: Column) -> Column:
    """The text from which an output of :func:`fill_in_middle` was made."""
    part = F.split(output, _any_mark())
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
