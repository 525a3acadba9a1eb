"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Rows are the leaves. In every group of rows each run of three neighbours
is hashed into a parent, level by level, up to the group's root; the groups'
roots are joined in the same way into the root of the dataset. What was
built is stored as one row per parent, linked to the next parent up. A
recursive query then climbs from every leaf to the root at once: each step
appends the hashes of the neighbours and folds them with the leaf's.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepace.llm.scratch import Scratch
from storepace.operators.positions import with_global_position

RUN = 3
# Leaves whose way to the root is stored once. Parents above more leaves are
# stored for each such stretch, so that no join key gathers more than these.
STRETCH = RUN**7

PARENTS_SCHEMA = "tree bigint, parent bigint, leaves bigint, width bigint, children binary, step int"

CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT tree, leaf_no, 1 AS step, first_node AS node, folded, CAST(X'' AS BINARY) AS siblings
  FROM {{leaves}}
  UNION ALL
  SELECT c.tree, c.leaf_no, c.step + 1, p.next_node,
         unhex(sha2(CAST(lower(hex(concat(substring(p.children, 1, 32 * (c.node % {RUN})), c.folded,
                                          substring(p.children, 32 * (c.node % {RUN}) + 33)))) AS BINARY), 256)),
         concat(substring(p.children, 1, 32 * (c.node % {RUN})), substring(p.children, 32 * (c.node % {RUN}) + 33))
  FROM climb c JOIN {{parents}} p
    ON p.tree = c.tree AND p.stretch = c.leaf_no DIV {STRETCH} AND p.step = c.step AND p.parent = c.node DIV {RUN}
)
SELECT tree, leaf_no, max_by(folded, step) AS folded_root,
       sha2(CAST(lower(hex(listagg(siblings) WITHIN GROUP (ORDER BY step))) AS BINARY), 256) AS proof_sha256
FROM climb GROUP BY tree, leaf_no
"""


def row_digest(*fields: Column) -> Column:
    """SHA-256 over fields written as length, colon and value; null as a dash."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


@contextmanager
def unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Let recursive queries return any number of rows while the block runs."""
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def build_trees(nodes: DataFrame, scratch: Scratch, name: str) -> tuple[DataFrame, DataFrame]:
    """The parents and the roots of trees over ``tree``, ``node``, ``digest``, ``leaves``.

    ``node`` numbers a tree's leaves from 0, ``leaves`` counts them. Parents
    have ``step`` (1 above the leaves), ``parent``, ``width`` (parents of the
    tree on this step) and the joined hashes of their ``children``; roots
    have ``height``. A tree of one leaf is its own root. Each level is
    written before the next is built.
    """
    level = nodes.withColumns({"width": F.col("leaves"), "height": F.lit(0)})
    widest = level.agg(F.max("width")).first()[0] or 1
    roots, parents = [level.where("width = 1")], []
    while widest > 1:
        runs = (
            level.where("width > 1")
            .groupBy("tree", F.expr(f"node DIV {RUN}").alias("parent"), "leaves", "width")
            .agg(F.expr("listagg(digest) WITHIN GROUP (ORDER BY node)").alias("children"))
            .withColumns({"width": F.expr(f"(width + {RUN - 1}) DIV {RUN}"), "step": F.lit(len(parents) + 1)})
        )
        parents.append(scratch.save(runs, f"{name}-{len(parents) + 1}"))
        digest = F.unhex(F.sha2(F.lower(F.hex("children")).cast("binary"), 256))
        level = parents[-1].select(
            "tree", F.col("parent").alias("node"), digest.alias("digest"), "leaves", "width", F.col("step").alias("height")
        )
        roots.append(level.where("width = 1"))
        widest = -(-widest // RUN)
    none = nodes.sparkSession.createDataFrame([], PARENTS_SCHEMA)
    return reduce(DataFrame.unionByName, parents, none), reduce(DataFrame.unionByName, roots)


class Manifest:
    """The stored tree over the rows of a dataset.

    ``rows`` needs ``source``, ``doc_id`` and ``leaf``, a row's digest; it
    may have more columns. Rows of a source are ordered by ``doc_id``, null
    first, and equal ids by their digest; sources are ordered bytewise, null
    first, null being a source of its own. A source may hold any share of
    the rows: all steps work on runs or on :data:`STRETCH` leaves.
    ``leaves`` holds the rows with ``tree``, ``leaf_no`` and ``subroot``,
    ``root`` the digest of all; an empty dataset has none.
    """

    def __init__(self, rows: DataFrame):
        self.scratch = scratch = Scratch(rows.sparkSession, "merkle")
        placed = with_global_position(rows, [F.col("source"), F.col("doc_id"), F.col("leaf")], "_place")
        sources = placed.groupBy("source").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("leaves"))
        sources = with_global_position(sources, [F.col("source")], "tree").withColumnRenamed("source", "_source")
        numbered = placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumns(
            {"tree": F.col("tree") - 1, "leaf_no": F.col("_place") - F.col("_first")}
        )
        numbered = scratch.save(numbered.drop("_source", "_place", "_first"), "numbered")

        nodes = numbered.select("tree", F.col("leaf_no").alias("node"), F.col("leaf").alias("digest"), "leaves")
        parents, subroots = build_trees(nodes, scratch, "source")
        subroots = scratch.save(subroots.select("tree", "leaves", "height", F.col("digest").alias("subroot")), "subroots")
        n_trees = subroots.count()
        tops = subroots.selectExpr("0L AS tree", "tree AS node", "subroot AS digest", f"{n_trees}L AS leaves")
        upper, root = build_trees(tops, scratch, "top")
        found = root.first()
        self.root: bytes | None = bytes(found["digest"]) if found else None
        # Bucketed as the climb looks them up, so that its steps don't shuffle them again.
        ways = self._ways_up(parents, subroots, upper, n_trees)
        self.parents = scratch.save_by(ways, "parents", "tree", "stretch", "step", "parent")
        scratch.drop(*(name for name in scratch.written if name.startswith(("source-", "top-"))))
        self.leaves = numbered.join(subroots.drop("leaves"), "tree").withColumn(
            "first_node", F.when(F.col("leaves") == 1, F.col("tree")).otherwise(F.col("leaf_no"))
        )

    @staticmethod
    def _ways_up(parents: DataFrame, subroots: DataFrame, upper: DataFrame, n_trees: int) -> DataFrame:
        """Parents by tree, stretch of leaves and step, linked to the node they are on the next step."""
        below = f"cast(power({RUN}, step) as bigint)"
        stretches = f"sequence(parent * {below} DIV {STRETCH}, (least((parent + 1) * {below}, leaves) - 1) DIV {STRETCH})"
        columns = ["tree", "stretch", "step", "parent", "children", "next_node"]
        own = parents.withColumns(
            {"stretch": F.explode(F.expr(stretches)), "next_node": F.expr("if(width = 1, tree, parent)")}
        ).select(columns)
        height = 0
        while RUN**height < n_trees:
            height += 1
        if not height:
            return own
        above = subroots.select("tree", "leaves", "height", F.explode(F.sequence(F.lit(1), F.lit(height))).alias("top_step"))
        above = above.withColumn("parent", F.expr(f"tree DIV cast(power({RUN}, top_step) as bigint)"))
        joined = above.join(upper.select(F.col("step").alias("top_step"), "parent", "children"), ["top_step", "parent"])
        return own.unionByName(
            joined.withColumns(
                {
                    "stretch": F.explode(F.expr(f"sequence(0L, (leaves - 1) DIV {STRETCH})")),
                    "step": F.expr("height + top_step"),
                    "next_node": F.col("parent"),
                }
            ).select(columns)
        )

    def prove(self, claimed: str = "leaf") -> DataFrame:
        """Climb from every leaf, whose digest is now said to be in column ``claimed``.

        Adds ``folded_root``, the root that follows from that digest, and
        ``proof_sha256``, the digest of all neighbours' digests on the way.
        """
        spark = self.leaves.sparkSession
        start = self.leaves.select("tree", "leaf_no", "first_node", F.col(claimed).alias("folded"))
        with unlimited_recursion(spark):
            climbed = self.scratch.save(spark.sql(CLIMB_SQL, leaves=start, parents=self.parents), "proofs")
        return self.leaves.join(climbed, ["tree", "leaf_no"]).drop("first_node", "leaves", "height")


def manifest_report(docs: DataFrame) -> DataFrame:
    """Check documents against the manifest of what was once stored.

    ``docs`` has the fields of a document and ``received``, the text as it
    is now. Nulls are values of their own. Returns the digests of leaf,
    source and dataset, each leaf's proof, the root that follows from the
    received text, and whether that is the dataset's.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    manifest = Manifest(
        docs.select(
            "doc_id",
            "source",
            row_digest(*fields, F.col("text")).alias("leaf"),
            row_digest(*fields, F.col("received")).alias("claimed"),
        )
    )
    text = lambda digest: F.lower(F.hex(digest))
    root = F.lit(manifest.root.hex() if manifest.root else None).cast("string")
    proved = manifest.prove("claimed")
    manifest.scratch.drop("parents")
    return proved.select(
        "doc_id",
        text("leaf").alias("leaf"),
        text("subroot").alias("subroot"),
        root.alias("root"),
        "proof_sha256",
        text("folded_root").alias("folded_root"),
        (text("folded_root") == root).alias("verified"),
    )
