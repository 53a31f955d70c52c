"""The training-data operators applied to the stored tables, one function per report.

Every function takes the session and the folder of the tables, and works on all rows and
whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (byte_pairs, chunk_dedup, context_mixing, filter_audit, hyper_language, mixture, packing,
                           page_text, quality, simhash_links, site_lines, token_alignment, vector_links)
from touchline.llm.frames import in_fold, stored
from touchline.llm.tokens import ByteTokens, PieceTokens


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their SimHash in hexadecimal and the smallest id of their group."""
    found = simhash_links.near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    profiles = hyper_language.learn_profiles(hyper_language.training_rows(docs), "text", "lang")
    found = hyper_language.predict_language(docs, profiles)
    return found.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")


def vocabulary(tokenizer_dir: str | None = None) -> byte_pairs.Vocabulary:
    """The multilingual vocabulary in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return byte_pairs.Vocabulary.read(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    words = vocabulary()
    encoded = byte_pairs.encode(spark, read(spark, tables_dir, "documents"), words)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_pairs.decode(spark, encoded, words).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on more than a tenth of its documents."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return site_lines.drop_boilerplate(docs, "source", "text", dropped_col="n_dropped_lines")


#: Shares of the languages in every domain; other languages get a hundredth each.
LANGUAGE_WEIGHTS = {(mixture.ANY, mixture.ANY): 0.01, (mixture.ANY, "en"): 0.55, (mixture.ANY, "de"): 0.15,
                    (mixture.ANY, "fr"): 0.15, (mixture.ANY, "es"): 0.15}


def mixture_levels() -> list[Column]:
    """Domain (a source's name without its number), language and source."""
    return [F.regexp_extract("source", r"^\D*", 0), F.col("lang"), F.col("source")]


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are used in which epoch so that languages and sources have their target weights."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mixture.mix(docs, mixture_levels(), LANGUAGE_WEIGHTS, epoch_col="epoch")
    return mixed.select("doc_id", "lang", "source", "epoch", mixture.count_words(F.col("text")).alias("n_words"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return page_text.extract(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with each repeated passage kept only where it comes first."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return chunk_dedup.drop_repeats(docs, removed_col="n_removed_chars")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and kept representative of every embedding."""
    return vector_links.near_duplicates(read(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict of every document, trusting those labelled as good and not toxic."""
    docs = read(spark, tables_dir, "documents")
    trusted = read(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    found = quality.judge(docs, quality.ngram_log_ratios(docs, trusted))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "score", "word_score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model and word-frequency scores of every document; a fifth is held out from learning."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = context_mixing.score_texts(spark, docs, docs.where(~in_fold(F.col("doc_id"), 5, 1)))
    return found.select("doc_id", in_fold(F.col("doc_id"), 5, 1).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score", "bits_per_byte")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes at each step, in every order and language.

    A: few words, B: repeated words, C: capitals, D: symbols, E: the text of an earlier document.
    """
    counts = filter_audit.mask_counts(read(spark, tables_dir, "documents"), filter_audit.text_failures(F.coalesce("text", F.lit(""))),
                                      read(spark, tables_dir, "labels"))
    return filter_audit.audit(counts, "ABCDE")


def _tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


#: The id that ends each document in packed sequences.
END_ID = 1


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 tokens, each with a checksum of its ids."""
    words = ByteTokens.read(_tokenizer("byte_bpe_50k.tiktoken"))
    pieces = packing.pack(spark, read(spark, tables_dir, "documents"), words, END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document: shared groups, links and a digest of them."""
    first = ByteTokens.read(_tokenizer("byte_bpe_50k.tiktoken"))
    second = PieceTokens.read(_tokenizer("piece_bpe_32k.model"))
    aligned = token_alignment.align(spark, read(spark, tables_dir, "documents"), first, second, packed=True)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment", token_alignment.BATCH_ROWS)
    counts = token_alignment.link_counts(spark, aligned, first, second)
    return token_alignment.score_links(spark, aligned, counts, first, second).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
