"""From raw documents to token ids: five stages, each working on what the one before kept.

``run`` applies the stages to the ``documents`` table of a folder and writes each
result as Parquet under the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import BpeCodec
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.mixing import mix_sources, prose_weight, word_count
from quarry.llm.simhash import near_duplicates
from quarry.llm.toxicity import TOXIC_FROM, held_out, train
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit; NULL and empty texts stay."""
    model = train(docs, read_table(spark, sf_dir, "labels").where(~held_out("doc_id")))
    return docs.where(model.score(model.hits("text")) < TOXIC_FROM)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines in windows that occurred before; ``n_chars`` follows the text."""
    cut = drop_repeated_lines(docs, ["doc_id"], "text").drop("removed_lines")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates the document with the smallest id; NULL comes last, and a hash of the row decides between equal ids."""
    named = docs.withColumn("__row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("hash")))
    first = near_duplicates(named, "__row", "text").where("doc_id = component_id").select(F.col("doc_id").alias("__row"))
    return named.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    sized = docs.withColumns({"__size": word_count("text"), "__quality": prose_weight("text"), "__hash": F.xxhash64(*docs.columns)})
    mixed = mix_sources(sized, "source", "__size", "__quality", ["doc_id", "__hash"]).where("copies > 0")
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    codec = BpeCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return codec.encode(docs, "text", ["doc_id", "lang", "source"], decoded=True).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each),
    ("mixing", mix_to_weights),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the last one's result."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
