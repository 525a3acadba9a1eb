"""Toxicity from a learned lexicon, also where its terms are misspelled.

The terms lie in a trie. Every word acts as a Levenshtein automaton whose
states are the bits of one number, and all distinct words of a slice of
text walk down the trie together; a branch is left as soon as no word can
still come within one edit. How much a found term counts depends on the
words around it: inside quotation marks it may be reported, not meant.
"""

from __future__ import annotations

import pickle
import string
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepace.llm.labels import training_sample
from storepace.llm.words import ALPHANUMERIC, LOWER, Words, slices, text_bytes

SHORT = 62  # bytes of a word whose states fit in 64 bits
FUZZY = 5  # shortest term, in bytes, that may be misspelled
# What a non-ASCII character counts as: a quotation mark, a blank for other
# punctuation and spaces, or (0) itself.
QUOTE, BLANK = ord('"'), ord(" ")
MARKS = np.array([BLANK if c >= 128 and unicodedata.category(chr(c))[0] in "PZ" else 0 for c in range(1 << 16)], np.uint8)
MARKS[[ord(q) for q in "“”„«»"]] = QUOTE
FEATURES = ("meant", "quoted", "misspelled", "misspelled_quoted")


def plain_marks(data: np.ndarray) -> np.ndarray:
    """The UTF-8 text with each byte of typographic punctuation as ``"`` or a
    blank, so that it parts words as ASCII punctuation does."""
    data = data.copy()
    lead = np.flatnonzero((data >= 0xC2) & (data < 0xF0))
    for size, at in ((2, lead[data[lead] < 0xE0]), (3, lead[data[lead] >= 0xE0])):
        code = data[at].astype(np.int64) & (0xFF >> (size + 1))
        for i in range(1, size):
            code = code << 6 | data[at + i] & 0x3F
        mark = MARKS[code]
        for i in range(size):
            data[at[mark > 0] + i] = mark[mark > 0]
    return data


@dataclass
class Node:
    children: dict[int, Node] = field(default_factory=dict)
    term: int = -1


def build_trie(terms: list[bytes]) -> Node:
    root = Node()
    for i, term in enumerate(terms):
        node = root
        for b in term:
            node = node.children.setdefault(b, Node())
        node.term = i
    return root


def find_terms(words: np.ndarray, length: np.ndarray, root: Node, terms: list[bytes]) -> tuple[np.ndarray, ...]:
    """(word, term, edits) of every word within one edit of a term.

    ``words`` holds 64 bytes a word or a multiple of that, padded with zeros.
    An edit changes, adds or removes one byte, or swaps two neighbours.
    """
    short = words.shape[1] == 64  # the states of longer words are Python's whole numbers
    number = np.uint64 if short else int
    one, two = number(1), number(2)
    found = []

    def bits(rows: np.ndarray) -> np.ndarray:
        packed = np.packbits(rows, axis=1, bitorder="little")
        if short:
            return packed.view("<u8")[:, 0]
        return np.array([int.from_bytes(r.tobytes(), "little") for r in packed], object)

    def walk(node: Node, own: np.ndarray, exact: np.ndarray, near: np.ndarray, swap: np.ndarray) -> None:
        if node.term >= 0:
            end = length[own].astype(np.uint64 if short else object)
            same = (exact >> end) & one == one
            close = ((near >> end) & one == one) & ~same & (len(terms[node.term]) >= FUZZY)
            for hit, edits in ((same, 0), (close, 1)):
                found.append((own[hit], np.full(hit.sum(), node.term), np.full(hit.sum(), edits)))
        for byte, child in node.children.items():
            has = bits(words[own] == byte)
            # Bit i: the term so far and the word's first i bytes agree.
            exact_next = (exact & has) << one
            near_next = ((near & has) << one) | exact | (exact << one) | (exact_next << one)
            near_next |= (swap & has) << two
            # Bit i: they agree so far, and this byte of the term comes one late in the word.
            swap_next = exact & (has >> one)
            alive = (exact_next | near_next) != 0
            if alive.any():
                walk(child, own[alive], exact_next[alive], near_next[alive], swap_next[alive])

    start = np.full(len(words), one, np.uint64 if short else object)
    walk(root, np.arange(len(words)), start, start | (start << one), start & two)
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def learn_lexicon(sample: DataFrame, least: int = 6, odds: float = 20.0) -> dict[bytes, float]:
    """Terms of labelled texts and how strongly each speaks for label 1.

    A word counts once for each word it follows, so that a text copied many
    times is no more evidence than one. The sample bounds the lexicon.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = sample.select("label", F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F\p{P}\p{Z}]+").alias("w"))
    pairs = words.select(
        "label", F.explode(F.arrays_zip(F.col("w"), F.concat(F.array(F.lit("")), F.col("w")).alias("before"))).alias("p")
    ).select("label", F.col("p.w").alias("word"), F.col("p.before").alias("before"))
    seen = pairs.where("word <> ''").groupBy("word", "before").agg(F.min("label").alias("label"))
    counts = seen.groupBy("word").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    total = counts.agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
    ratio = ((F.col("bad") + 0.5) / (F.col("all_bad") + 1)) / ((F.col("good") + 0.5) / (F.col("all_good") + 1))
    terms = (
        counts.where(F.col("bad") >= least)
        .join(F.broadcast(total))
        .select("word", ratio.alias("ratio"), "bad")
        .where(F.col("ratio") >= odds)
        .orderBy(F.desc("bad"), "word")
        .collect()
    )
    return {t["word"].encode(): float(np.log(t["ratio"])) for t in terms}


@dataclass
class Model:
    terms: list[bytes]
    weights: np.ndarray
    factors: np.ndarray  # one a feature, then the constant
    window: int = 5

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Summed term weights of each row: meant, quoted, and both misspelled."""
        data = plain_marks(data)
        words = Words(data, offsets, ALPHANUMERIC)
        out = np.zeros((len(offsets) - 1, len(FEATURES)))
        hashes, first = np.unique(words.hash, return_index=True)
        near = words.length[first] <= 1 + max(map(len, self.terms), default=-1)  # one edit away at most
        hashes, first = hashes[near], first[near]
        if not len(first):
            return out
        length, trie, hits = words.length[first], build_trie(self.terms), []
        for own in (np.flatnonzero(length <= SHORT), np.flatnonzero(length > SHORT)):
            if len(own):
                place = np.arange(64 * (1 + (length[own].max() + 1) // 64))
                at = words.start[first[own]][:, None] + place
                text = np.where(place < length[own][:, None], LOWER[data[np.minimum(at, len(data) - 1)]], 0)
                word, term, edits = find_terms(text, length[own], trie, self.terms)
                hits.append((own[word], term, edits))
        word, term, edits = (np.concatenate(x) for x in zip(*hits))
        # A word close to several terms counts as the closest, then the strongest.
        order = np.lexsort((-self.weights[term], edits, word))
        word, nearest = np.unique(word[order], return_index=True)
        term, edits = term[order][nearest], edits[order][nearest]
        place = np.minimum(np.searchsorted(hashes[word], words.hash), len(word) - 1) if len(word) else None
        for i in np.flatnonzero(hashes[word][place] == words.hash) if len(word) else ():
            row = words.row[i]
            lo = max(words.first[row], i - self.window)
            hi = min(words.first[row + 1] - 1, i + self.window)
            end = words.start[i] + words.length[i]
            before = data[max(offsets[row], words.start[lo] - 1) : words.start[i]].tobytes()
            after = data[end : min(offsets[row + 1], words.start[hi] + words.length[hi] + 1)].tobytes()
            quoted = QUOTE in before and QUOTE in after
            out[row, 2 * edits[place[i]] + quoted] += self.weights[term[place[i]]]
        return np.log1p(out)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.factors[:-1] + self.factors[-1], -30, 30)))


# What each feature is worth before any label is seen; the constant comes last.
PRIOR = np.array([3.0, 0.5, 1.0, 0.2, -3.0])


def fit_factors(x: np.ndarray, y: np.ndarray, pull: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards ``PRIOR``."""
    x = np.column_stack([x, np.ones(len(x))])
    w = PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull * (w - PRIOR)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)), slope)
    return w


def _with_features(docs: DataFrame, model: Model, kept: Sequence[str], scored: bool) -> DataFrame:
    """The ``kept`` columns with the features or with the ``score``."""
    sent = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(sent.value)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            rows = [np.empty((0, len(FEATURES)))]
            for lo, hi in slices(offsets):
                rows.append(model.features(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]))
            rows = np.concatenate(rows)
            added = [model.probability(rows)] if scored else list(rows.T)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array(a) for a in added)], names=[*kept, *names]
            )

    names = ["score"] if scored else list(FEATURES)
    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.mapInArrow(run, ", ".join([*fields, *(f"{n} double" for n in names)]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts: int = 10_000) -> Model:
    """Learn lexicon and factors from at most ``texts`` labelled documents."""
    sample = training_sample(docs, labels, texts).select("label", "text")
    lexicon = learn_lexicon(sample)
    model = Model(list(lexicon), np.array(list(lexicon.values())), PRIOR)
    rows = np.array(_with_features(sample, model, ["label"], scored=False).collect(), float).reshape(-1, 1 + len(FEATURES))
    model.factors = fit_factors(rows[:, 1:], rows[:, 0])
    return model


def score_toxicity(docs: DataFrame, model: Model, columns: Sequence[str] | None = None) -> DataFrame:
    """``columns`` (all by default) of each row and ``score``, the probability
    that the document is toxic.

    Every word of every text is looked up. A null or empty text has no terms
    and scores low; equal texts score alike; a column named ``score`` is
    replaced.
    """
    kept = [c for c in (docs.columns if columns is None else columns) if c != "score"]
    return _with_features(docs, model, kept, scored=True)
