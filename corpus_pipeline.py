"""From raw documents to a training corpus: filter, deduplicate, decontaminate, mix and shard.

Every stage is a function of the session, the documents that the stage before it left, and the folder
of the tables, and returns the documents that go on. ``run`` writes the result of each stage as Parquet
in the shared folder before the next one reads it, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.decontaminate import find_leaks
from featurelab.llm.mixing import mix_thresholds, with_copies
from featurelab.llm.quality_model import fit_on_corpus, score_quality
from featurelab.llm.shards import assign_shards
from featurelab.llm.similar_texts import similar_documents
from featurelab.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble text labelled bad more than text labelled good."""
    return score_quality(docs, fit_on_corpus(spark, data_dir), into="__score").where("__score >= 0.5").drop("__score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep of each group of near copies the document with the smallest id."""
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each source its share of the corpus: leave documents out, or repeat them.

    The documents are a struct while they are mixed, so that their columns may have any names.
    """
    whole = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    taken = with_copies(whole, mix_thresholds(docs)).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document and its place there; documents near in metadata share shards."""
    sized = docs.withColumn("__bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    return assign_shards(sized, ["source", "lang", "__bytes"], ["__bytes", "doc_id"]).drop("__bytes")


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
