"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is stored and read
back as the next stage's documents. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgem.llm.byte_bpe import encode
from clickgem.llm.language_id import UNKNOWN, identify_language, train_profiles
from clickgem.llm.near_dedup import drop_near_duplicates
from clickgem.llm.queries import vocabulary
from clickgem.llm.source_mixing import take_mix
from clickgem.llm.substring_dedup import remove_repeats
from clickgem.llm.workspace import Workspace


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set each document's language from its text; documents without one go."""
    found = identify_language(docs, train_profiles(docs), keep=docs.columns).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur elsewhere; other texts stay as they are, emptied ones go."""
    cut = remove_repeats(docs, keep=[c for c in docs.columns if c != "text"], spare_layout=True)
    length = F.char_length("kept_words").cast(docs.schema["n_chars"].dataType)
    return (
        cut.where("n_removed = 0 or n_removed < n_words")
        .withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
        .withColumnRenamed("kept_words", "text").select(docs.columns)
    )


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their shares."""
    return take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids, for the trainer."""
    return encode(docs, vocabulary("byte_bpe_multi_50k.tiktoken"), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("repeated passage removal", without_repeats),
    ("source mixing", mixed_sources),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.store(stage(spark, docs, root), f"stage_{number}")
    return docs
