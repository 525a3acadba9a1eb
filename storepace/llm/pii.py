"""Personal data by fixed patterns and a conditional random field.

Four patterns find what has a regular form. A linear-chain conditional
random field over word shapes adds what they miss, such as phone numbers
without a country code, unfinished addresses and access keys. It learns
from a small labelled table and is decoded by Viterbi's algorithm for many
runs of words at once.
"""

from __future__ import annotations

import itertools
import pickle
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Span = tuple[str, int, int]
KINDS = ("email", "ip", "card", "phone", "key")
# Outside, then the first and each further word of every kind.
STATES = ("", *(f"{part}{kind}" for kind in KINDS for part in ("B-", "I-")))

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and start, in code points."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:  # from each @ to both sides: linear also in long words
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            spans.append(("email", start, end := m.end()))
        at = text.find("@", max(at + 1, end))
    for m in ADDRESS.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups()):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


WORD = re.compile(r"\S+")
# What personal data has: a digit, an @, a value that is set or many letters in a row.
TELLING = re.compile(r"[0-9@]|[A-Za-z]=[\"'A-Za-z]|[A-Za-z]{16}")
SEPARATOR = re.compile(r"[^\w\s]+")


def shape(word: str) -> str:
    """Runs of digits, small and other letters as 9, a and A; the rest as it is."""
    word = re.sub(r"[^\W\d_A-Z]+", "a", re.sub(r"[A-Z]+", "A", word))
    return re.sub(r"[0-9]+", "9", word).rstrip(".,;:!?")


def word_features(words: Sequence[str], i: int) -> list[str]:
    word = words[i]
    digits = sum(c in "0123456789" for c in word)
    letters = max(re.findall("[A-Za-z]{16,}", word), key=len, default="")
    own = [f"capitals {round(4 * sum(c.isupper() for c in letters) / len(letters))}"] if letters else []
    if "=" in word:
        own.append(f"sets {word.lower().strip(chr(34)).partition('=')[0]}")
    before, after = (words[j] if 0 <= j < len(words) else "" for j in (i - 1, i + 1))
    return [
        "bias",
        f"shape {shape(word)}",
        f"digits {min(digits, 20)}",
        f"size {min(len(word), 40) // 4}",
        f"at {'@' in word}",
        f"mixed {bool(re.search('[A-Za-z]', word)) and digits > 3}",
        f"plain {not TELLING.search(word)}",
        f"before {shape(before)}",
        f"after {shape(after)}",
        f"word before {before.lower().strip('.,:')}",
        *own,
    ]


def run_features(words: Sequence[str]) -> list[list[str]]:
    """Features of every word of a run.

    Neighbouring words of digits are also taken as one number: if it is as
    long as a card's, whether it passes the card checksum tells the two apart.
    """
    features = [word_features(words, i) for i in range(len(words))]
    digits = [re.sub("[-.,:;!?]", "", w) for w in words]
    for numeric, group in itertools.groupby(range(len(words)), lambda i: digits[i].isascii() and digits[i].isdigit()):
        own = list(group)
        number = "".join(digits[i] for i in own) if numeric else ""
        if 14 <= len(number) <= 19:
            for i in own:
                features[i].append(f"checksum {passes_luhn(number)}")
    return features


def labelled_words(line: str) -> tuple[list[str], list[int]]:
    """Words and states of a line that marks its personal data as ``[kind:...]``."""
    words, states = [], []
    for kind, marked, plain in re.findall(r"\[(\w+):([^\]]+)\]|([^\[]+)", line):
        if kind and words and not line[line.index(f"[{kind}:{marked}]") - 1].isspace():
            words[-1] += marked
            continue
        for n, word in enumerate((marked or plain).split()):
            if plain and n == 0 and words and not plain[0].isspace():
                words[-1] += word  # punctuation after personal data
                continue
            words.append(word)
            states.append(STATES.index(f"{'I-' if n else 'B-'}{kind}") if kind else 0)
    return words, states


@dataclass
class RandomField:
    features: dict[str, int]
    emit: np.ndarray  # feature x state
    move: np.ndarray  # state x state

    def emissions(self, runs: Sequence[Sequence[Sequence[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Scores (run x place x state) of runs padded to one length, and lengths."""
        size = np.array([len(r) for r in runs])
        out = np.zeros((len(runs), size.max(initial=0), len(STATES)))
        for r, run in enumerate(runs):
            for i, names in enumerate(run):
                known = [self.features[n] for n in names if n in self.features]
                out[r, i] = self.emit[known].sum(0)
        return out, size

    def decode(self, runs: Sequence[Sequence[Sequence[str]]]) -> list[list[int]]:
        """Best states of each run, by Viterbi's algorithm over all runs at once."""
        scores, size = self.emissions(runs)
        n, longest, _ = scores.shape
        back = np.zeros(scores.shape, np.int8)
        best = scores[:, 0] if longest else scores
        last = best.copy()
        for t in range(1, longest):
            paths = best[:, :, None] + self.move
            back[:, t] = paths.argmax(1)
            best = paths.max(1) + scores[:, t]
            last[size == t + 1] = best[size == t + 1]
        found = []
        for r in range(n):
            state, states = int(last[r].argmax()), []
            for t in range(size[r] - 1, -1, -1):
                states.append(state)
                state = int(back[r, t, state])
            found.append(states[::-1])
        return found


# A further word of a kind can only follow a word of that kind.
FORBIDDEN = np.array([[b.startswith("I-") and a[2:] != b[2:] for b in STATES] for a in STATES])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def fit(lines: Iterable[str], steps: int = 150, rate: float = 0.5, decay: float = 0.002) -> RandomField:
    """Train on labelled lines by gradient ascent on their likelihood."""
    rows = [labelled_words(line) for line in lines if line.strip()]
    runs = [run_features(words) for words, _ in rows]
    names = sorted({n for run in runs for f in run for n in f})
    field = RandomField(
        {n: i for i, n in enumerate(names)}, np.zeros((len(names), len(STATES))), np.where(FORBIDDEN, -50.0, 0.0)
    )
    speed = [np.full_like(field.emit, 1e-3), np.full_like(field.move, 1e-3)]
    for _ in range(steps):
        scores, size = field.emissions(runs)
        g_emit, g_move = -decay * field.emit, np.where(FORBIDDEN, 0, -decay * field.move)
        for r, (run, (_, states)) in enumerate(zip(runs, rows)):
            own = scores[r, : size[r]]
            ahead, behind = [own[0]], [np.zeros(len(STATES))]
            for t in range(1, len(own)):
                ahead.append(_log_sum(ahead[-1][:, None] + field.move, 0) + own[t])
                behind.append(_log_sum(field.move + (own[-t] + behind[-1]), 1))
            behind.reverse()
            total = _log_sum(ahead[-1], 0)
            for t, known in enumerate(run):
                wrong = -np.exp(ahead[t] + behind[t] - total)
                wrong[states[t]] += 1
                g_emit[[field.features[n] for n in known]] += wrong
                if t:
                    g_move -= np.exp(ahead[t - 1][:, None] + field.move + own[t] + behind[t] - total)
                    g_move[states[t - 1], states[t]] += 1
        for w, g, s in zip((field.emit, field.move), (g_emit, g_move), speed):
            s += g * g
            w += rate * g / np.sqrt(s)
    field.move[FORBIDDEN] = -1e6
    return field


def default_field() -> RandomField:
    return fit(Path(__file__).with_name("pii_examples.txt").read_text(encoding="utf-8").splitlines())


def word_runs(text: str) -> list[list[re.Match[str]]]:
    """Runs of telling words, each with one plain word on both sides.

    A run goes on over words of punctuation only, as in ``0171 / 5550123``.
    Plain words are never personal data here, so the best path through a
    text is made up of the best paths through these runs.
    """
    runs, run, before = [], [], None
    for m in WORD.finditer(text):
        if TELLING.search(m[0]):
            run = run or ([before] if before else [])
            run.append(m)
        elif run:
            run.append(m)
            if not SEPARATOR.fullmatch(m[0]):
                runs.append(run)
                run = []
        before = m
    return [*runs, run] if run else runs


def run_spans(run: Sequence[re.Match[str]], states: Sequence[int]) -> list[Span]:
    spans: list[Span] = []
    for m, s in zip(run, states):
        if not s or not TELLING.search(m[0]):
            continue
        start, end = m.start(), m.start() + len(m[0].rstrip(".,;:!?"))
        if STATES[s].startswith("I-") and spans:
            spans[-1] = (spans[-1][0], spans[-1][1], end)
        else:
            spans.append((STATES[s][2:], start, end))
    return spans


def find_personal_data(docs: DataFrame, field: RandomField | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """``columns`` (all by default), ``base`` and ``spans`` of every document.

    Both are arrays of ``kind``, ``start`` and ``stop`` in code points, by
    kind and start: what the patterns match, and that with what the field
    adds beside it. A null or empty text has none. Whole texts are searched;
    repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pickle.dumps(field or default_field()))
    columns = [c for c in (docs.columns if columns is None else columns) if c not in ("base", "spans")]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = pickle.loads(sent.value)
        for batch in batches:
            base: list[list[Span]] = []
            runs = []
            for row, text in enumerate(batch["text"].to_pylist()):
                telling = bool(text) and TELLING.search(text)
                base.append(pattern_spans(text) if telling else [])
                runs += [(row, run) for run in (word_runs(text) if telling else ())]
            spans = [list(b) for b in base]
            runs.sort(key=lambda r: len(r[1]))  # runs decoded together have like lengths
            for lo in range(0, len(runs), 512):
                part = runs[lo : lo + 512]
                words = [[m[0] for m in run] for _, run in part]
                states = field.decode([run_features(w) for w in words])
                for (row, run), own in zip(part, states):
                    spans[row] += [
                        s for s in run_spans(run, own) if not any(s[1] < b[2] and b[1] < s[2] for b in base[row])
                    ]
            spans = [sorted(s, key=lambda s: (KINDS.index(s[0]), s[1])) for s in spans]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(map(_structs, base), kind), pa.array(map(_structs, spans), kind)],
                names=[*columns, "base", "spans"],
            )

    found = "array<struct<kind:string,start:int,stop:int>>"
    given = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns]
    return docs.mapInArrow(search, ", ".join([*given, f"base {found}", f"spans {found}"]))


def _structs(spans: list[Span]) -> list[dict[str, str | int]]:
    return [{"kind": k, "start": a, "stop": b} for k, a, b in spans]
