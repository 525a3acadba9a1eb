"""Reports over a folder of corpus tables: ``job(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html), each a Parquet file or folder. A job reads whole
tables and whole texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepace.llm.decontaminate import find_benchmark
from storepace.llm.exact_dedup import DigestIndex, exact_duplicates, text_digest
from storepace.llm.fill_in_middle import fill_in_middle, original_text
from storepace.llm.labels import is_held_out
from storepace.llm.near_duplicates import near_duplicate_groups
from storepace.llm.packing import pack_documents
from storepace.llm.pii import find_personal_data
from storepace.llm.quality import fit_quality, score_quality
from storepace.llm.repeats import cut_repeats
from storepace.llm.scratch import Scratch
from storepace.llm.sharding import row_bytes, write_shards
from storepace.llm.toxicity import fit_toxicity, score_toxicity
from storepace.llm.url_filter import Rule, judge_urls

URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def n_hit_words() -> Column:
    return F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["last"] - h["first"] + 1)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document; a twentieth of its words contaminate it."""
    docs, benchmark = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    found = find_benchmark(docs.select("doc_id", "text"), benchmark, ["doc_id"]).withColumn("n_hit", n_hit_words())
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def row_digests(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Stored ``row``, ``doc_id`` and text ``digest`` of every row."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_digest(F.col("text")).alias("digest"))
    return scratch.save(rows, "digests")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    scratch = Scratch(spark, "exact-dedup")
    index = DigestIndex(
        spark,
        f"digests_{uuid.uuid4().hex}",
        f"{scratch.folder}/index",
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    verdicts = exact_duplicates(row_digests(table(spark, data_dir, "documents"), scratch), index, "documents")
    return verdicts.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url may be crawled, and by which rule or template."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = pack_documents(table(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def scored(docs: DataFrame, threshold: float) -> DataFrame:
    return docs.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good prose."""
    docs, labels = table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels")
    network = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return scored(score_quality(docs, network, ["doc_id"]), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return scored(score_toxicity(docs, model, ["doc_id"]), 0.5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds addresses, card and phone numbers or keys."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"), columns=["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select(
        "doc_id",
        *(count(kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), words=3, similarity=(90, 100))
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    return cut_repeats(table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies after a global shuffle into 40 shards."""
    stored = write_shards(table(spark, data_dir, "documents"), f"{Scratch(spark, 'shards').folder}/shards", shards=40)
    return stored.select(
        "doc_id",
        row_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-middle form of each document, and what its output reads back as."""
    made = fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(original_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
