"""The operators applied to the tables of a folder.

Each function takes a session and the folder, and returns one row per document,
page or query.  Digests stand for long values, so that results can be compared.
"""

from __future__ import annotations

import os
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (backoff_model, curve_shards, filter_audit, impact_search, page_text, quality_model, quality_rules, sentencepiece_codec,
                           simhash_groups, source_divergence, source_mix, token_counts, toxicity)
from courtside.llm.words import word_count, word_list
from courtside.session import run_folder, work_root

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
NEIGHBOURS = 10
VECTOR_SCALE = 1024
SHINGLE = 3
DISTANCE = 3
GOOD = 0.3
TOXIC = 0.5


def model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    work_root(spark)  # operators write checkpoints
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document lies in the fold that is kept from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    ids = table(spark, folder, "documents").select("doc_id", sentencepiece_codec.encode(F.col("text"), model_file()).alias("ids"))
    texts = ids.select("doc_id", "ids", sentencepiece_codec.decode(F.col("ids"), model_file()).alias("decoded"))
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document, and whether the quality rules keep it."""
    judged = quality_rules.judge(table(spark, folder, "documents").select("doc_id", "text", "lang"), lang_column="lang")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc.doc_id", *(f"measures.{n}" for n in names), "base_failed", "kept", "failed")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    texts = table(spark, folder, "pages").select("page_id", "url", page_text.page_text(F.col("html")).alias("text"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of each document under a backoff model and a plain count of words, learnt without the held-out fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = backoff_model.fit(docs.where(~held_out(5, 1)), run_folder(spark, "backoff-model"))
    scored = model.score(docs.withColumn("held_out", held_out(5, 1)))
    return scored.select("doc.doc_id", "doc.held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product."""
    return impact_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, NEIGHBOURS, VECTOR_SCALE)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents, ordered by source, language and length together."""
    text = F.coalesce("text", F.lit(""))
    keep = {"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text.cast("binary"))}
    placed = curve_shards.shard_rows(table(spark, folder, "documents"), "doc_id", ["source", "lang", "n_chars"], SHARDS, keep)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_weights(spark: SparkSession, docs: DataFrame, folder: str):
    """Fit the classifier on labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").where(~held_out(5, 0)).select(F.col("doc_id").alias("labelled_id"), "quality")
    chosen = F.broadcast(quality_model.sample_labels(labels, "labelled_id"))
    rows = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id"))
    return quality_model.train(rows, "doc_id", "text", "quality")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's score of each document, and whether it counts as good."""
    docs = table(spark, folder, "documents")
    weights = quality_weights(spark, docs, folder)
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality_model.score(F.col("text"), weights).alias("score"))
    return scored.select("*", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of TOKEN_LIMIT tokens."""
    docs = table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_count(F.col("text"), model_file()).alias("n_tokens"))
    return counted.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def longer_favoured(size: Column) -> Column:
    """Within a source, a long document is up to half as likely again as a very short one."""
    return 1 + 0.5 * size / (size + 500)


def source_sample(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of sources by weight takes from each document."""
    words = word_count(F.col("text"))
    mixed = source_mix.mix(table(spark, folder, "documents"), words, SOURCE_WEIGHTS, MIX_SHARE, favour=longer_favoured(words))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the smallest id of its group of near-copies."""
    groups = simhash_groups.near_groups(table(spark, folder, "documents"), SHINGLE, DISTANCE)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language, in every order.

    A: under 100 words; B: under 80 % of them distinct; C: over 10 % capital letters; D: a symbol of markup;
    E: the whole text stands in a document with a smaller id.
    """
    text, words = F.coalesce("text", F.lit("")), F.size("words")
    docs = table(spark, folder, "documents").select("doc_id", "lang", text.alias("text"), word_list(text).alias("words"))
    capitals = F.length("text") - F.length(F.translate("text", ascii_uppercase, ""))
    docs = docs.select("doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"), (words < 100).alias("A"),
                       (100 * F.size(F.array_distinct("words")) < 80 * words).alias("B"), (100 * capitals > 10 * F.length("text")).alias("C"),
                       F.col("text").rlike("[#$%&*|]").alias("D")).checkpoint()
    docs = filter_audit.with_later_copies(docs, "doc_id", "digest").withColumnRenamed("later_copy", "E")
    labels = table(spark, folder, "labels").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = filter_audit.survivors(docs.join(labels, F.col("doc_id") == F.col("labelled_id"), "left"), "lang", list("ABCDE"), ["good", "toxic"])
    return filter_audit.chain_figures(counts.withColumnRenamed("lang", "part"), "part", "ABCDE", ["good", "toxic"])


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return source_divergence.divergence(table(spark, folder, "documents"), run_folder(spark, "source-terms"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The network's toxicity score of each document, learnt without the held-out fold, and whether it counts as toxic."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out(5, 0)).select(F.col("doc_id").alias("labelled_id"), "toxic")
    chosen = F.broadcast(quality_model.sample_labels(labels.where("toxic is not null"), "labelled_id", toxicity.SAMPLE))
    weights = toxicity.train(docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id")), "doc_id", "text", "toxic")
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity.score(F.col("text"), weights).alias("score"))
    return scored.select("*", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
