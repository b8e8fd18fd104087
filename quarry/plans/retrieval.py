"""Batch retrieval: exact cosine k-nearest neighbours, a passage index kept in sync,
reranking and prompt assembly.

Queries are cut into blocks of a bounded size.  A task holds one block, streams
candidates past it in batches that NumPy multiplies, and keeps the k best of
each query.  Work is quadratic in the number of vectors, as exact search must
be, but no pair becomes a row and memory does not grow with the tables.

The passage index is a log of Parquet versions with rows ``(id, content_hash,
embedding)``.  A sync compares content hashes with the source, embeds only new
and changed passages, and writes just these and the removed ids as the next
version.  The newest row of an id counts.  Every few versions are merged into a
snapshot, from which later reads start.  What was not finished is not read, so
a failed sync leaves the index as it was.

For large indexes ``InvertedLists`` files every vector under its nearest centroid,
and a question visits only the lists of the centroids nearest to it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.tables import read_table

K = 10
#: Queries that a task holds at once, and candidates that it compares with them at once.
BLOCK_SIZE, CANDIDATES_AT_ONCE = 4096, 1024
EMBED_DIM = 256
PROMPT_TEMPLATE = "Use only the context to answer.\n\nContext:\n{context}\n\nQuestion: {question}"


# ---- exact cosine k-nearest neighbours ---------------------------------------


class NearestSoFar:
    """The k most similar candidates seen so far for each query of a block."""

    def __init__(self, k: int):
        self.k, self.ids, self.vectors, self.least = k, np.empty(0, np.int64), None, np.empty(0)
        self.rows, self.found, self.similarity = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def ask(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.vectors = vectors if self.vectors is None else np.concatenate([self.vectors, vectors])
        self.least = np.full(len(self.ids), -np.inf)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Candidates come after all queries."""
        if self.vectors is None:
            return
        similarity = self.vectors @ vectors.T
        similarity[self.ids[:, None] == ids] = -np.inf
        bar = self.least if len(ids) <= self.k else np.maximum(self.least, np.partition(similarity, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((similarity >= bar[:, None]) & (similarity > -np.inf))
        rows, found = np.concatenate([self.rows, row]), np.concatenate([self.found, ids[column]])
        values = np.concatenate([self.similarity, similarity[row, column]])
        order = np.lexsort((found, -values, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order = order[rank < self.k]
        self.rows, self.found, self.similarity = rows[order], found[order], values[order]
        full = rank[rank < self.k] == self.k - 1
        self.least[self.rows[full]] = self.similarity[full]

    def result(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": self.ids[self.rows], "vec_id": self.found, "similarity": self.similarity})


def _stream_nearest(k: int):
    def run(batches):
        group, nearest = None, None
        for batch in batches:
            for key, part in batch.groupby(["block", "slice"], sort=False):
                if key != group:
                    if nearest is not None:
                        yield nearest.result()
                    group, nearest = key, NearestSoFar(k)
                vectors = np.stack(part["v"]).astype(np.float64)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                ids, offered = part["id"].to_numpy(), part["offered"].to_numpy()
                if not offered.all():
                    nearest.ask(ids[~offered], vectors[~offered])
                ids, vectors = ids[offered], vectors[offered]
                for at in range(0, len(ids), CANDIDATES_AT_ONCE):
                    nearest.offer(ids[at:at + CANDIDATES_AT_ONCE], vectors[at:at + CANDIDATES_AT_ONCE])
        if nearest is not None:
            yield nearest.result()
    return run


def _valid(df: DataFrame, vec: str) -> DataFrame:
    return df.filter(F.col(vec).isNotNull() & ~F.exists(vec, lambda v: v.isNull())
                     & (F.aggregate(vec, F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double")) > 0))


def knn_between(queries: DataFrame, candidates: DataFrame, key: str, vec: str, k: int = K,
                block_size: int = BLOCK_SIZE) -> DataFrame:
    """``(query_id, rank, vec_id, similarity)``: the k most cosine-similar candidates of each query,
    ties by smaller candidate id; a query is never its own candidate."""
    spark = queries.sparkSession
    q, c = (_valid(df, vec).select(F.col(key).cast("bigint").alias("id"), F.col(vec).cast("array<double>").alias("v")).checkpoint()
            for df in (queries, candidates))
    blocks = max(1, math.ceil(q.count() / block_size))
    # Few blocks leave tasks idle, so candidates are then cut into slices, but never into tiny ones.
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = max(1, min(math.ceil(tasks / blocks), math.ceil(c.count() / CANDIDATES_AT_ONCE)))

    def numbered(count: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = q.select("id", "v", numbered(blocks).alias("block"), every(slices).alias("slice"), F.lit(False).alias("offered"))
    offered = c.select("id", "v", every(blocks).alias("block"), numbered(slices).alias("slice"), F.lit(True).alias("offered"))
    partial = (asked.unionByName(offered).repartition("block", "slice").sortWithinPartitions("block", "slice", "offered")
               .mapInPandas(_stream_nearest(k), "query_id bigint, vec_id bigint, similarity double"))
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("vec_id").asc())
    return (partial.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "similarity"))


def knn_cosine(vectors: DataFrame, key: str = "vec_id", vec: str = "embedding", k: int = K,
               block_size: int = BLOCK_SIZE) -> DataFrame:
    """Each vector's k nearest other vectors of the same table."""
    v = vectors.checkpoint()
    return knn_between(v, v, key, vec, k, block_size)


# ---- lexical embedding and the passage index ---------------------------------


def content_hash(text) -> F.Column:
    return F.md5(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def embed_text(df: DataFrame, text: str, out: str = "embedding", dim: int = EMBED_DIM) -> DataFrame:
    """Default offline embedder: L2-normalised counts of lower-case word tokens hashed into ``dim`` slots.

    Uses MLlib's ``HashingTF`` (a JVM transformer, linear in the tokens)."""
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    toks = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: t != "")
    tmp = df.withColumn("_toks", toks)
    hashed = HashingTF(numFeatures=dim, inputCol="_toks", outputCol="_tf").transform(tmp)
    arr = hashed.withColumn("_arr", vector_to_array("_tf"))
    # The norm is its own column so it is computed once per row, not per element.
    normed = arr.withColumn("_norm", F.sqrt(F.aggregate("_arr", F.lit(0.0), lambda a, x: a + x * x)))
    emb = F.transform("_arr", lambda x: F.when(F.col("_norm") > 0, x / F.col("_norm")).otherwise(F.lit(0.0)).cast("float"))
    return normed.withColumn(out, emb).drop("_toks", "_tf", "_arr", "_norm")


def build_index(source: DataFrame, key: str, text: str) -> DataFrame:
    base = source.select(F.col(key).cast("bigint").alias("id"), content_hash(F.col(text)).alias("content_hash"), F.col(text))
    return embed_text(base, text).select("id", "content_hash", "embedding")


class PassageIndex:
    """An index folder of versions ``<root>/v=<n>/``, each holding the rows that it added, changed or removed.

    ``<root>/snapshot=<n>/`` holds the whole index as of version n.  Rows lie in folders by ``bucket``, a hash of
    the id, so that a snapshot is merged, and ids are looked up, bucket by bucket.
    """

    SCHEMA = "id bigint, content_hash string, embedding array<float>, status string, bucket int"

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, merge_after: int = 8):
        self.spark, self.root, self.buckets, self.merge_after = spark, root, buckets, merge_after

    def _finished(self, kind: str) -> list[int]:
        """Finished folders, found through Hadoop's file systems, so the index may lie in any store."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{kind}=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(int(status.getPath().getParent().getName().partition("=")[2]) for status in found)

    def versions(self) -> list[int]:
        return self._finished("v")

    def bucket(self, key: str = "id") -> F.Column:
        return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(self.buckets)).cast("int")

    def _read(self, folder: str, number: int) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.root}/{folder}={number}").withColumn("v", F.lit(number))

    def layers(self, version: int | None = None) -> list[DataFrame]:
        """What makes up the index as of a version: the newest snapshot up to it, or the first version, then what followed."""
        versions = [v for v in self.versions() if version is None or v <= version]
        start = max((n for n in self._finished("snapshot") if versions and n <= versions[-1]), default=None)
        base = [] if start is None else [self._read("snapshot", start)]
        return base + [self._read("v", v) for v in versions if start is None or v > start]

    def current(self, version: int | None = None) -> DataFrame | None:
        """The newest row of every id that has not been removed, with the version ``v`` that it was read from.

        Only ids decide which rows count, so a reader of the hashes never loads an embedding.
        """
        layers = self.layers(version)
        if not layers:
            return None
        base, *later = layers
        if later:
            changes = later[0]
            for layer in later[1:]:
                changes = changes.unionByName(layer)
            newest = changes.groupBy("bucket", "id").agg(F.max("v").alias("v"))
            if len(later) > 1:
                changes = changes.join(newest, ["bucket", "id", "v"], "left_semi")
            base = base.join(newest, ["bucket", "id"], "left_anti").unionByName(changes)
        return base.where("content_hash IS NOT NULL").drop("bucket")

    def _store(self, rows: DataFrame, folder: str) -> DataFrame:
        path = f"{self.root}/{folder}"
        rows.withColumn("bucket", self.bucket()).repartition("bucket").write.partitionBy("bucket").parquet(path)
        return self.spark.read.parquet(path).drop("bucket")

    def write(self, rows: DataFrame) -> DataFrame:
        """Adds ``rows`` as the next version and returns them as written; merges the log if it has grown long."""
        version = (self.versions() or [0])[-1] + 1
        written = self._store(rows, f"v={version}")
        if len(self.layers()) > self.merge_after:
            self._store(self.current().drop("v"), f"snapshot={version}")
        return written

    def lookup(self, ids: list[int]) -> DataFrame:
        """The current rows of a few ids, read from their buckets only."""
        wanted = self.spark.createDataFrame([(i,) for i in ids], "id bigint")
        buckets = [r[0] for r in wanted.select(self.bucket()).distinct().collect()]
        layers = self.layers
        narrowed = PassageIndex(self.spark, self.root, self.buckets, self.merge_after)
        narrowed.layers = lambda version=None: [layer.where(F.col("bucket").isin(buckets)) for layer in layers(version)]
        return narrowed.current().where(F.col("id").isin(ids))

    def sync(self, source: DataFrame, key: str, text: str) -> DataFrame:
        """Merges ``source`` into the index and returns it with each row's status: new, changed or unchanged.

        Only rows that are new or changed are embedded and written, and ids that
        the source no longer has are marked as removed.
        """
        passages = source.select(F.col(key).cast("bigint").alias("id"), content_hash(F.col(text)).alias("content_hash"), F.col(text).alias("_text"))
        known = self.current()
        known = passages.select("id", F.col("content_hash").alias("_before")).limit(0) if known is None else known.select(
            "id", F.col("content_hash").alias("_before"))
        status = F.when(F.col("_before").isNull(), "new").when(F.col("content_hash").isNull(), "removed").otherwise("changed")
        differing = passages.join(known, "id", "full").where(~F.col("content_hash").eqNullSafe(F.col("_before"))).withColumn("status", status)
        embedded = embed_text(differing, "_text").withColumn("embedding", F.when(F.col("status") != "removed", F.col("embedding")))
        self.write(embedded.select("id", "content_hash", "embedding", "status"))
        version = self.versions()[-1]
        changed = self._read("v", version).select("id", F.col("status").alias("_status"))
        return self.current().drop("v", "status").join(changed, "id", "left").withColumn("status", F.coalesce("_status", F.lit("unchanged"))).drop("_status")


# ---- inverted lists ------------------------------------------------------------


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 12, seed: int = 11) -> np.ndarray:
    """Unit centroids of unit vectors by spherical k-means; an empty cluster keeps its centroid."""
    start = np.random.default_rng(seed).choice(len(vectors), min(count, len(vectors)), replace=False)
    centroids = vectors[np.sort(start)].copy()
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def first_by_hash(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows that come first by a hash of their ``id``.

    The last of them is found among the ids alone, so no task hands over ``count`` whole rows.
    """
    place = F.struct(F.xxhash64("id").alias("hash"), F.col("id"))
    last = rows.select(place.alias("place")).orderBy("place").limit(count).agg(F.max("place").alias("place")).first().place
    if last is None:
        return rows.limit(0)
    return rows.where(place <= F.struct(F.lit(last.hash).alias("hash"), F.lit(last.id).alias("id"))).orderBy(F.xxhash64("id"), "id").limit(count)


class InvertedLists:
    """Vectors filed by their nearest centroid: ``<root>/lists/list=<n>/``, with the centroids in ``<root>/centroids``.

    The centroids are fitted on up to ``SAMPLE`` vectors; every vector is filed.
    """

    SAMPLE, MOST_LISTS = 20_000, 4_096

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def build(self, vectors: DataFrame, key: str, vec: str, lists: int | None = None) -> DataFrame:
        """Files all vectors that have a direction and returns them with their ``list``; about as many lists as the root of their number."""
        held = _valid(vectors, vec).select(F.col(key).cast("bigint").alias("id"), F.col(vec).cast("array<double>").alias("v")).checkpoint()
        lists = lists or max(1, min(self.MOST_LISTS, math.isqrt(held.count())))
        sample = np.array([r.v for r in first_by_hash(held, self.SAMPLE).collect()])
        centroids = fit_centroids(sample / np.linalg.norm(sample, axis=1, keepdims=True), lists) if len(sample) else np.zeros((0, 1))
        self.spark.createDataFrame(list(enumerate(centroids.tolist())), "list int, v array<double>").write.parquet(f"{self.root}/centroids")
        filed = held.withColumn("list", F.get(self._nearest("v", 1), F.lit(0)))
        filed.repartition("list").write.partitionBy("list").parquet(f"{self.root}/lists")
        return self.read()

    def read(self) -> DataFrame:
        return self.spark.read.schema("id bigint, v array<double>, list int").parquet(f"{self.root}/lists")

    def _nearest(self, vec: str, count: int) -> F.Column:
        centroids = np.array([r.v for r in self.spark.read.parquet(f"{self.root}/centroids").orderBy("list").collect()])

        @F.pandas_udf("array<int>")
        def nearest(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(np.argsort(-(np.stack(vectors) @ centroids.T), axis=1, kind="stable")[:, :count])) if len(vectors) else vectors

        return nearest(vec)

    def search(self, questions: DataFrame, key: str, vec: str, k: int = K, probes: int = 8) -> DataFrame:
        """``(query_id, rank, vec_id, similarity)`` of the k most similar vectors in the ``probes`` lists nearest to each question.

        With as many probes as lists the search is exact.  A question never finds its own id.
        """
        asked = (_valid(questions, vec).select(F.col(key).cast("bigint").alias("id"), F.col(vec).cast("array<double>").alias("v"))
                 .withColumn("block", F.explode(self._nearest("v", probes))).checkpoint())
        visited = [r.block for r in asked.select("block").distinct().collect()]
        offered = self.read().where(F.col("list").isin(visited)).withColumnRenamed("list", "block").withColumn("offered", F.lit(True))
        rows = asked.withColumn("offered", F.lit(False)).unionByName(offered).withColumn("slice", F.lit(0))
        partial = (rows.repartition("block").sortWithinPartitions("block", "slice", "offered")
                   .mapInPandas(_stream_nearest(k), "query_id bigint, vec_id bigint, similarity double"))
        w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("vec_id").asc())
        return (partial.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "similarity"))


# ---- reranking and prompts ----------------------------------------------------


def term_overlap(a, b) -> F.Column:
    """Default relevance scorer: shared distinct lower-case word tokens over the question's tokens."""
    def toks(x):
        return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(x, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: t != ""))
    qa, pb = toks(a), toks(b)
    return F.try_divide(F.size(F.array_intersect(qa, pb)).cast("double"), F.size(qa).cast("double"))


def retrieve(questions: DataFrame, passages: DataFrame, k: int = K) -> DataFrame:
    """Top-k passages per question by cosine of the lexical embeddings (blocked exact search)."""
    q = embed_text(questions.select((-F.col("item_id").cast("bigint") - 1).alias("id"), "text"), "text", "e").checkpoint()
    p = embed_text(passages.select(F.col("doc_id").cast("bigint").alias("id"), "text"), "text", "e").checkpoint()
    # Question ids are mapped to negative numbers so they never equal a
    # passage id (the search skips a query's own id).
    top = knn_between(q, p, "id", "e", k)
    return (top.select((-F.col("query_id") - 1).alias("item_id"), F.col("vec_id").alias("doc_id"),
                       F.col("rank").alias("retrieval_rank"), F.col("similarity").alias("retrieval_score"))
            .join(questions.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").alias("question")), "item_id")
            .join(passages.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("passage")), "doc_id"))


def rerank(candidates: DataFrame, keep: int = 2, scorer=term_overlap) -> DataFrame:
    scored = candidates.withColumn("rerank_score", scorer(F.col("question"), F.col("passage")))
    w = Window.partitionBy("item_id").orderBy(F.col("rerank_score").desc(), F.col("retrieval_rank").asc())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= keep)
            .select("item_id", "rank", "doc_id", "rerank_score", "retrieval_rank", "retrieval_score"))


def assemble_prompts(questions: DataFrame, ranked: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Per question: sources in rank order and the filled prompt (passages joined by blank lines)."""
    per = ranked.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("rank", "doc_id", "text"))).alias("r"))
    j = questions.select("item_id", F.col("text").alias("question")).join(per, "item_id", "left")
    r = F.coalesce(F.col("r"), F.array().cast("array<struct<rank:int,doc_id:bigint,text:string>>"))
    context = F.array_join(F.transform(r, lambda x: F.coalesce(x["text"], F.lit(""))), "\n\n")
    head, rest = template.split("{context}")
    mid, tail = rest.split("{question}")
    prompt = F.concat(F.lit(head), context, F.lit(mid), F.coalesce(F.col("question"), F.lit("")), F.lit(tail))
    return j.select(F.col("item_id").cast("bigint"), F.transform(r, lambda x: x["doc_id"]).cast("array<bigint>").alias("sources"),
                    prompt.alias("prompt"))


# ---- queries over a tables folder -------------------------------------------------


def similarity_search(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    return knn_cosine(read_table(spark, tables, "embeddings"), k=k)


def passage_index_build(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    root = root or work_dir(spark, "passage_index")
    return PassageIndex(spark, root).write(build_index(read_table(spark, tables, "documents"), "doc_id", "text"))


def question_neighbours(spark: SparkSession, tables: str, k: int = K, root: str | None = None) -> DataFrame:
    """The passages most similar to every benchmark question, found through inverted lists."""
    questions = embed_text(read_table(spark, tables, "benchmark").select((-F.col("item_id").cast("bigint") - 1).alias("id"), "text"), "text").checkpoint()
    lists = InvertedLists(spark, root or work_dir(spark, "passage_lists"))
    lists.build(build_index(read_table(spark, tables, "documents"), "doc_id", "text").checkpoint(), "id", "embedding")
    return lists.search(questions, "id", "embedding", k).select((-F.col("query_id") - 1).alias("item_id"), "rank", F.col("vec_id").alias("doc_id"), "similarity")


def passage_rerank(spark: SparkSession, tables: str, keep: int = 2) -> DataFrame:
    cands = retrieve(read_table(spark, tables, "benchmark"), read_table(spark, tables, "documents"))
    return rerank(cands, keep)


def question_context_run(spark: SparkSession, tables: str, keep: int = 2, candidates: int = 10, root: str | None = None) -> DataFrame:
    """Per question the best passages and the filled prompt: search in the stored index, rerank, assemble."""
    docs = read_table(spark, tables, "documents").where("text IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    questions = read_table(spark, tables, "benchmark").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    index = PassageIndex(spark, root or work_dir(spark, "question_index"))
    if index.current() is None:
        index.write(build_index(docs, "doc_id", "text"))
    # Questions have negative numbers, so none equals a passage's.
    asked = embed_text(questions.select((-F.col("item_id") - 1).alias("id"), "text"), "text", "e").select("id", "e").checkpoint()
    near = knn_between(asked, index.current().select("id", F.col("embedding").alias("e")), "id", "e", candidates)
    found = (near.select((-F.col("query_id") - 1).alias("item_id"), F.col("vec_id").alias("doc_id"), F.col("rank").alias("retrieval_rank"),
                         F.col("similarity").alias("retrieval_score"))
             .join(questions.withColumnRenamed("text", "question"), "item_id").join(docs.withColumnRenamed("text", "passage"), "doc_id"))
    best = rerank(found, keep).join(docs, "doc_id")
    return assemble_prompts(questions, best)


# ---- the same results as DuckDB statements ---------------------------------------

SIMILARITY_SEARCH_SQL = """
WITH v AS (
  SELECT vec_id, embedding::DOUBLE[] AS e FROM embeddings
  WHERE embedding IS NOT NULL AND NOT list_has_any(embedding, [NULL]) AND list_sum(list_transform(embedding, lambda x: x::DOUBLE * x)) > 0
), s AS (
  SELECT a.vec_id AS query_id, b.vec_id, list_dot_product(a.e, b.e) / sqrt(list_dot_product(a.e, a.e) * list_dot_product(b.e, b.e)) AS similarity
  FROM v a JOIN v b ON a.vec_id <> b.vec_id
)
SELECT query_id, rank::INT AS rank, vec_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, vec_id) AS rank FROM s) WHERE rank <= 10
"""
