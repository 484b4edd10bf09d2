"""From raw documents to a tokenised training mix, in five stages.

Each stage takes (spark, docs, folder) and returns a table, which is written as
Parquet and read again for the next one.  All but the last return the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import jobs, quality_model, quality_rules, sentencepiece_codec, simhash_groups, source_mix
from courtside.llm.words import word_count
from courtside.session import run_folder, work_root


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass every quality rule."""
    return quality_rules.judge(docs, lang_column="lang").where("kept").select("doc.*")


def drop_low_scores(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier takes for good."""
    weights = jobs.quality_weights(spark, docs, folder)
    good = quality_model.score(F.col("text"), weights) >= jobs.GOOD
    return docs.where(good)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies.

    Rows that share an id count as one document; rows without an id stay.
    """
    work_root(spark)
    groups = simhash_groups.near_groups(docs, jobs.SHINGLE, jobs.DISTANCE)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some of them twice, so that sources reach their target weights."""
    work_root(spark)
    words = word_count(F.col("text"))
    mixed = source_mix.mix(docs, words, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, favour=jobs.longer_favoured(words))
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, end id included."""
    ids = sentencepiece_codec.encode(F.col("text"), jobs.model_file())
    encoded = docs.select("doc_id", "source", "lang", ids.alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("quality classifier", drop_low_scores),
    ("near-copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    at = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{at}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
