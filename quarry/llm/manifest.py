"""A Merkle manifest of a dataset: one digest vouches for every row, and a short proof checks a row alone.

Every row is a leaf.  The leaves of a tree stand in order, and every run of eight
nodes has a parent, up to a single top; the tops of all trees are the leaves
of one more tree.  A node is labelled with the interval of leaf ranks that it
covers.  An ancestor is found by containment: among the nodes of its level, cut into
buckets of as many ranks as a node covers there, it is the one whose interval
holds the row's.  The siblings are what a parent covers beside the child's interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.running import null_safe_key
from quarry.operators.running import running_sums
from quarry.sources.tables import read_table

#: Nodes that share a parent.
FANOUT = 8


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 (lower-case hex) of all values, each written as its length in bytes, ``:`` and itself, or ``-`` for NULL."""
    def written(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)).cast("binary"), 256)


def attach_paths(leaves: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Adds ``top``, the digest at the top of the leaf's tree, and ``path``, its siblings on every level.

    ``leaves`` has ``tree`` (never NULL), ``order`` and ``leaf``, and is cheap to read
    again.  ``path`` goes from the leaf up; each level holds the joined digests to
    the ``left`` and to the ``right``.  A tree of one leaf has that leaf as its
    top and an empty path.
    """
    ranked = running_sums(leaves.withColumn("__one", F.lit(1).cast("long")), ["tree"], "order", ["__one"])
    ranked = (ranked.withColumns({"first": F.col("upto___one") - 1, "last": F.col("upto___one") - 1, "size": F.col("all___one")})
              .drop("__one", "upto___one", "all___one").checkpoint())
    biggest = ranked.agg(F.max("size")).first()[0] or 1
    levels, covered = [ranked.select("tree", "first", "last", "size", F.col("leaf").alias("digest"))], 1
    while covered < biggest:
        below = levels[-1].where(F.col("size") > covered)
        covered *= fanout
        levels.append(below.groupBy("tree", F.expr(f"first div {covered}").alias("bucket"))
                      .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first("size").alias("size"),
                           F.sort_array(F.collect_list(F.struct("first", "last", "digest"))).alias("held"))
                      .withColumn("digest", F.sha2(F.array_join("held.digest", "").cast("binary"), 256)).checkpoint())
    empty = F.array().cast("array<struct<left:string,right:string>>")
    above = None
    for height in range(len(levels) - 1, -1, -1):
        nodes = ranked.withColumn("digest", F.col("leaf")) if height == 0 else levels[height]
        alone = F.col("size") <= fanout ** height  # one node is left on this level: the top
        tops = nodes.where(alone).withColumns({"top": F.col("digest"), "path": empty})
        if above is not None:
            parent = above.select(F.col("tree").alias("__tree"), F.col("bucket").alias("__bucket"), F.col("first").alias("__first"),
                                  F.col("last").alias("__last"), "held", "top", F.col("path").alias("__path"))
            contained = ((F.col("tree") == F.col("__tree")) & (F.expr(f"first div {fanout ** (height + 1)}") == F.col("__bucket"))
                         & (F.col("first") >= F.col("__first")) & (F.col("last") <= F.col("__last")))
            beside = F.expr("struct(array_join(transform(filter(held, x -> x.last < first), x -> x.digest), '') AS left,"
                            " array_join(transform(filter(held, x -> x.first > last), x -> x.digest), '') AS right)")
            inner = nodes.where(~alone) if height == 0 else nodes.where(~alone).withColumnRenamed("held", "own")
            inner = (inner.join(parent, contained).withColumn("path", F.concat(F.array(beside), F.col("__path")))
                     .drop("__tree", "__bucket", "__first", "__last", "held", "__path"))
            tops = tops.unionByName(inner if height == 0 else inner.withColumnRenamed("own", "held"))
        above = tops
    return above.select(*leaves.columns, "top", "path")


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The digest at the top that follows from a leaf and its siblings."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]).cast("binary"), 256))


def build_manifest(df: DataFrame, tree: str, order: str, leaf: str, fanout: int = FANOUT) -> DataFrame:
    """``df`` with ``subroot`` (its tree's top), ``root`` (one for all trees) and ``proof``, the siblings from the leaf to the root.

    Leaves stand in ascending ``order``, NULL first, rows equal in it by their
    digest; repeated rows are leaves of their own.  Trees are ordered by name,
    byte by byte; NULL is a tree like any other and the first.  An empty table gives an empty
    result.  Columns of ``df`` with the names of results are replaced.
    """
    kept = df.drop(*({"subroot", "root", "proof"} - {tree, order, leaf}))
    leaves = kept.select(F.struct(*kept.columns).alias("row"), null_safe_key(tree).alias("tree"), F.col(tree).alias("name"),
                         F.struct(F.col(order), F.col(leaf)).alias("order"), F.col(leaf).alias("leaf")).checkpoint()
    placed = attach_paths(leaves, fanout).checkpoint()
    tops = placed.groupBy("tree").agg(F.first("name").alias("order"), F.first("top").alias("leaf"))
    upper = attach_paths(tops.select(F.lit("").alias("tree"), "order", "leaf", F.col("tree").alias("below")).checkpoint(), fanout)
    upper = upper.select(F.col("below").alias("tree"), F.col("top").alias("root"), F.col("path").alias("__upper"))
    return (placed.join(upper, "tree").select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "__upper").alias("proof")))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof, and whether its proof still holds after a third of the documents lost their capitals."""
    docs = read_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select("doc_id", "lang", leaf_digest(*fields, "text").alias("leaf"),
                         F.when(tampered, leaf_digest(*fields, lowered)).alias("changed"))
    proved = build_manifest(leaves, "lang", "doc_id", "leaf").withColumn("folded_root", fold(F.coalesce("changed", "leaf"), "proof"))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
