"""The training-data jobs over whole tables.

Each takes a session and the folder that holds the tables, and returns one row per document
(or per search result). The operators do the work; here their outputs become counts, digests
and verdicts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (bpe, collocations, divergence, mixing, packing, pii, quality, rules, secret_scan,
                        simhash, topk, toxicity)
from quarry.llm.labels import bounded_sample, held_out, labelled_sample
from quarry.llm.spans import count_kind, written
from quarry.session import read_table

RANK_FILE, WORD_TOKENIZER = "byte_bpe_50k.tiktoken", "word_bpe_49k.json"
TOXIC_FROM, GOOD_FROM = 0.3, 0.7
TOXIC_EXAMPLES, QUALITY_EXAMPLES, SAMPLE_TEXTS = 4000, 2500, 2000


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_file() -> str:
    return tokenizer_file(RANK_FILE)


def _sha256(column: str):
    return F.sha2(F.col(column), 256)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give the digests of both."""
    docs = read_table(spark, folder, "documents")
    encoded = bpe.encode_texts(docs, rank_file(), ["doc_id"], decoded=True)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          _sha256("token_ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return topk.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def _predicted(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    examples = labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", TOXIC_EXAMPLES)
    return _predicted(toxicity.score_toxicity(docs, toxicity.fit_lexicon(examples), ["doc_id"]), TOXIC_FROM)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.AttentionModel:
    """The quality model for ``docs``, learned from the labels that are not held out."""
    return quality.fit_quality(labelled_sample(docs, labels, "quality", QUALITY_EXAMPLES))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = quality_model(docs, read_table(spark, folder, "labels"))
    return _predicted(quality.score_quality(docs, model, ["doc_id"]), GOOD_FROM)


def _span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return found.select("doc_id", *[count_kind("rule_spans", k).alias(f"n_{k}") for k in kinds],
                        F.sha2(written("rule_spans"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = read_table(spark, folder, "documents")
    return _span_digests(pii.find_personal_data(docs, pii.learn_span_model(docs), ["doc_id"]), pii.RULE_KINDS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules, and their verdict, for every document."""
    docs = read_table(spark, folder, "documents")
    cascade = rules.order_rules(rules.RULES, bounded_sample(docs, SAMPLE_TEXTS))
    return rules.apply_rules(docs, cascade, ["doc_id"], measured=True)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    docs = read_table(spark, folder, "documents")
    return _span_digests(secret_scan.find_secrets(docs, ["doc_id"]), secret_scan.RULE_KINDS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.cut_documents(docs, tokenizer_file(WORD_TOKENIZER), ["doc_id"]).select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack_pieces(pieces, ["doc_id", "piece", "ids_crc32"])


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that make them stand out."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))
