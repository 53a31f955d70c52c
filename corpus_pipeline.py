"""From raw documents to token ids: the stages of a language-model training corpus.

``run`` applies ``STAGES`` in order. Each stage takes the rows that its predecessor kept, is
written as Parquet to the shared working folder and read again for the next one, so a lost
executor never costs more than the stage in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import byte_pairs, hyper_language, mixture, queries, simhash_links, site_lines
from touchline.llm.frames import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language, labelled with it; the labels given teach the profiles."""
    profiles = hyper_language.learn_profiles(docs, "text", "lang")
    return hyper_language.keep_known_languages(docs, profiles)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on more than a tenth of its documents."""
    cleaned = site_lines.drop_boilerplate(docs, "source", "text")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_links.one_of_each(docs, shingle_words=3, radius=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or cut to the target weights of languages and sources."""
    return mixture.mix(docs, queries.mixture_levels(), queries.LANGUAGE_WEIGHTS)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, one row per use of it."""
    return byte_pairs.encode(spark, docs, queries.vocabulary())


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", without_near_copies),
    ("source mixing", mixed),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name.lower().replace(' ', '_')}")
    return docs
