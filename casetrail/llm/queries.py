"""The text operators applied to whole tables of one folder, with production parameters.

Each function takes (spark, root), where ``root`` holds ``documents.parquet``
and ``labels.parquet``, and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.llm.exact_dedup import exact_duplicates
from casetrail.llm.imatch import edit_robustness
from casetrail.llm.interpolated_lm import score_texts
from casetrail.llm.mixing import mix_sources
from casetrail.llm.piece_codec import encode_checked
from casetrail.llm.quality import learn_quality, score_quality
from casetrail.llm.repeated_spans import drop_repeated_spans
from casetrail.llm.repetition import repetition_rules
from casetrail.llm.simhash import near_duplicates
from casetrail.llm.token_counts import count_tokens
from casetrail.llm.toxicity import learn_severity, score_severity

#: Documents of this expected severity or more count as toxic.
TOXIC_SEVERITY = 0.5
#: Documents of this score or more count as good.
GOOD_SCORE = 0.3
#: Texts with fewer words, or with more of them in repeated runs of five words, are not worth a closer look.
LEAST_WORDS, MOST_REPEATED = 10, 0.2
#: Token limit of one training sequence.
CONTEXT_TOKENS = 4096


def piece_model(folder: str | None = None) -> bytes:
    """Content of the 32k merge model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, root))


def toxicity_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, learnt from the toxicity labels."""
    docs = documents(spark, root)
    model = learn_severity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = score_severity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_SEVERITY).alias("toxic"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one of its exact copies that stays."""
    return exact_duplicates(documents(spark, root))


def lexicon_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how it holds when half of the text is replaced."""
    return edit_robustness(documents(spark, root))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a bigram model learnt from four folds of five."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(documents(spark, root), ~held_out).withColumn("held_out", held_out)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four folds of five."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    return score_quality(docs, learn_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mix of sources takes of every document."""
    mix = F.col("mix")
    return mix_sources(documents(spark, root)).select(
        "doc_id",
        mix["size"].alias("size"),
        mix["source_size"].alias("source_size"),
        mix["target"].alias("target"),
        (mix["size"] * mix["copies"]).alias("taken"),
        mix["copies"].alias("copies"),
        "source",
    )


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids with merge dropout, and the text that they were decoded to.

    ``decoded`` is null where the ids don't give the text back, which ``lossless`` tells, too.
    """
    docs = documents(spark, root).select("doc_id", "text")
    encoded = encode_checked(docs, piece_model(), key_columns=["doc_id"])
    text = F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "token_ids", F.when(F.col("lossless"), text).alias("decoded"), "lossless")


def repeated_span_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 20 words or more that occur earlier."""
    return drop_repeated_spans(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans"
    )


def piece_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and SentencePiece tokens."""
    return count_tokens(documents(spark, root), piece_model()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition in every document, and whether it is long and varied enough to keep."""
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found = repetition_rules(documents(spark, root)).withColumn("base_failed", failed)
    return found.withColumn("kept", ~F.col("base_failed") & ~F.col("repetitive")).drop("repetitive")
