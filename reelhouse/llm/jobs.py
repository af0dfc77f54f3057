"""Named jobs over a folder of corpus tables: (spark, folder) -> DataFrame.

The folder holds `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `benchmark` (item_id, text),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding) as Parquet.  Each job works on its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontamination, extraction, language_model, languages, licenses, mixing, passages, phrases, quality_compression, quality_rules, simhash
from reelhouse.llm.frames import fold, table
from reelhouse.llm.top_k import top_k


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds, exact or edited."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_text(table(spark, folder, "pages"), extraction.train()).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of sources by weight takes from every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labelled ones is held out from fitting."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality_compression.train(docs.where(fold("doc_id", 5) != 0), table(spark, folder, "labels"))
    scored = quality_compression.score_quality(docs, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model; a seventh of the documents is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, fold("doc_id", 7) != 2)
    figures = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), *figures)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from fitting."""
    docs = table(spark, folder, "documents")
    model = languages.train(docs.where(fold("doc_id", 5) != 0))
    found = languages.predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence wording in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document loses as repeats of earlier documents, and a digest of what it keeps."""
    cut = passages.remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is worth keeping; a fifth of the labelled ones is held out from fitting."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality_rules.train(docs.where(fold("doc_id", 5) != 0), table(spark, folder, "labels"))
    return quality_rules.judge_quality(docs, model).drop("text")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return phrases.collocations(table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most like each twentieth one, by exact inner products of components in 64ths."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_k(vectors, vectors.where("id % 20 = 0"), 20, scale=64)
