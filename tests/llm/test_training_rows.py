"""Token ids, fill-in-middle, sharding and manifests against plain versions."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storepace.llm import fill_in_middle, jobs, merkle, packing, sharding

DOCS = "doc_id bigint, text string, n string, shard string, _key string"


@pytest.fixture(scope="module")
def texts():
    """Null, empty, repeated, marked and long texts, repeated and null ids."""
    odd = [None, "", "a", "é", "ab", "a b", "\n", "x<P>y", "<S", "P>", "1<M>", "日本 語x", "🙂a🙂", "<<S>", "naïve Ünit"]
    rows = list(enumerate(odd * 4)) + [(3, "twice"), (3, "twice"), (None, "no id"), (None, None)]
    return rows + [(1000 + i, ("word é! " * i) + "end") for i in range(0, 400, 7)] + [(5000, "ab-" * 900_000)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_middle(doc_id, text):
    text = text or ""
    h = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, rest = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{rest}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{rest}<M>{middle}"


def test_middles_match_plain_python_and_read_back(spark, texts):
    docs = spark.createDataFrame([(*r, "own", "own", "kept") for r in texts], DOCS)
    made = fill_in_middle.fill_in_middle(docs)
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    rows = made.withColumn("restored", restored).collect()
    got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows)
    assert got == Counter(expected_middle(*r) for r in texts)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert all(r.restored == (r.text or "") and r["_key"] == "kept" for r in rows)
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_cuts_fall_on_edges_of_blocks():
    import numpy as np

    size = fill_in_middle.BLOCK_BYTES
    texts = ["a" * size, "-" * size, "é" * size, "", "z", "-" * (3 * size + 1)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    for one, other in ((0, 0), (1, size), (size - 1, size), (size, 2 * size), (2 * size, 3 * size + 1)):
        found = fill_in_middle.cut_texts(data, offsets, np.full((len(texts), 2), [one, other]))
        for text, (n, before, middle) in zip(texts, found.tolist()):
            units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
            a, b = sorted((one % (len(units) + 1), other % (len(units) + 1)))
            assert (n, before, middle) == (len(units), len("".join(units[:a])), len("".join(units[a:b])))


def test_shards_hold_every_row_once_in_a_repeatable_order(spark, texts, tmp_path):
    docs = spark.createDataFrame([(*r, "own", "own", "kept") for r in texts], DOCS)
    orders = []
    for i, given in enumerate((docs.repartition(1), docs.repartition(7))):
        stored = sharding.write_shards(given, str(tmp_path / f"run{i}"), shards=6, bucket_bytes=4000)
        rows = stored.collect()
        assert Counter((r.doc_id, r.text) for r in rows) == Counter(texts) and {r["_key"] for r in rows} == {"kept"}
        by = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(6)}
        assert all(slots == list(range(len(slots))) for slots in by.values())
        assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
        orders.append([(r.doc_id, r.text) for r in sorted(rows, key=lambda r: (r.shard, r.slot))])
    assert orders[0] == orders[1] != sorted(orders[0], key=str)
    assert (tmp_path / "run0" / "shard=5").is_dir()
    assert sharding.write_shards(docs.limit(0), str(tmp_path / "none")).count() == 0
    one = sharding.write_shards(docs.limit(1), str(tmp_path / "one"), shards=5).collect()
    assert [(r.shard, r.slot) for r in one] == [(0, 0)]


def test_shuffle_is_uniform(spark, tmp_path):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    rows = sharding.write_shards(docs, str(tmp_path / "even"), shards=4, bucket_bytes=9000).collect()
    quarter = Counter((r.doc_id // 1000, r.shard) for r in rows)
    assert len(quarter) == 16 and all(190 < n < 310 for n in quarter.values())
    assert len({(r.doc_id - r.slot) for r in rows}) > 2000  # neighbours are parted


def leaf(row, text):
    fields = [*row[:4], text]
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def fold(digests, at, changed):
    """The root, the neighbours on the way up from ``at``, and the root if that digest is ``changed``."""
    near = []
    while len(digests) > 1:
        run = digests[at // 3 * 3 : at // 3 * 3 + 3]
        near += [d for i, d in enumerate(run) if i != at % 3]
        changed = sha("".join(changed if i == at % 3 else d for i, d in enumerate(run)))
        digests, at = [sha("".join(digests[i : i + 3])) for i in range(0, len(digests), 3)], at // 3
    return digests[0], near, changed


@pytest.mark.parametrize("stretch", [3**7, 9])
def test_manifest_matches_plain_python(spark, monkeypatch, stretch):
    monkeypatch.setattr(merkle, "CLIMB_SQL", merkle.CLIMB_SQL.replace(str(merkle.STRETCH), str(stretch)))
    monkeypatch.setattr(merkle, "STRETCH", stretch)
    sizes = {None: 2, "a": 1, "B": 3, "é": 40, "": 10, "z": 4}
    rows = [
        (i * 7 % 100 + 100 * k, s, None if i % 3 else "de", i, f"line {i}\nmore" if i % 4 else None)
        for k, (s, n) in enumerate(sizes.items())
        for i in range(n)
    ]
    rows.append((None, "z", None, None, ""))
    received = [None if r[4] is None else r[4].replace("\n", "") if i % 2 else r[4] for i, r in enumerate(rows)]
    schema = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string"
    docs = spark.createDataFrame([(*r, t, "extra") for r, t in zip(rows, received)], schema)
    trees = {}
    for r, t in zip(rows, received):
        trees.setdefault(r[1], []).append((-1 if r[0] is None else r[0], leaf(r, r[4]), leaf(r, t), r[0]))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(trees[s]) for s in order}
    tops = [fold([x[1] for x in trees[s]], 0, "")[0] for s in order]
    expected = set()
    for k, s in enumerate(order):
        for i, (_, own, changed, doc_id) in enumerate(trees[s]):
            subroot, near, folded = fold([x[1] for x in trees[s]], i, changed)
            root, above, folded = fold(tops, k, folded)
            expected.add((doc_id, own, subroot, root, sha("".join(near + above)), folded, folded == root))
    got = [tuple(r) for r in merkle.manifest_report(docs).collect()]
    assert len(got) == len(rows) and set(got) == expected
    assert {r[6] for r in got} == {True, False}


def test_manifest_of_one_source_one_row_and_none(spark):
    same = [F.lit("x").alias(c) for c in ("source", "lang", "text", "received")]
    docs = spark.range(5).select(F.col("id").alias("doc_id"), *same, F.lit(1).alias("n_chars"))
    for n in (5, 1, 0):
        rows = merkle.manifest_report(docs.where(F.col("doc_id") < n)).collect()
        assert len(rows) == n and all(r.verified and r.subroot == r.root for r in rows)
        assert n != 1 or (rows[0].leaf == rows[0].root and rows[0].proof_sha256 == sha(""))


def test_token_ids_are_those_of_the_tokenizers_library(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a<|endoftext|>b", "<|endoftext|><|endoftext|>", "<|endoftext", "x" + " " * 2_000_000 + "y", " \t\n" * 9, "\u00a0 \u3000a  b"]
    rows = [(i, t) for i, t in enumerate([*odd, *(t for _, t in texts)])]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    found = jobs.packed_pieces(spark, str(tmp_path)).collect()
    for p in found:
        own = ids[p.doc_id]
        piece = b"".join(i.to_bytes(4, "little") for i in own[p.start : p.start + p.length])
        assert (p.doc_tokens, p.ids_crc32) == (len(own), zlib.crc32(piece))
    assert sum(p.length for p in found) == sum(map(len, ids.values()))
    groups = packing.pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), group_bytes=1 << 20)
    assert groups.selectExpr("sequence_id >> 32").distinct().count() > 1
