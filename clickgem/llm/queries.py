"""Jobs over the corpus tables: each runs one operator on a whole table and returns its digest.

``root`` holds the tables ``documents``, ``embeddings``, ``pages`` and ``labels`` as
``<root>/<name>.parquet``. Vocabulary files lie in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgem.llm.bit_sliced_topk import top_k
from clickgem.llm.byte_bpe import encode
from clickgem.llm.compression_quality import score_quality, train
from clickgem.llm.language_id import identify_language, train_profiles
from clickgem.llm.lattice_lm import score_documents
from clickgem.llm.near_dedup import near_duplicates
from clickgem.llm.page_text import main_text
from clickgem.llm.phrase_automata import collocations
from clickgem.llm.quality_rules import judge, text_counts
from clickgem.llm.source_mixing import mix
from clickgem.llm.substring_dedup import remove_repeats
from clickgem.llm.token_counts import count_tokens

TOKEN_LIMIT = 1024


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    profiles = train_profiles(docs.where(~held_out))
    return identify_language(docs, profiles, keep=["doc_id", held_out.alias("held_out")])


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, root, "documents"))


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages found elsewhere."""
    cut = remove_repeats(read(spark, root, "documents"), keep=["doc_id"])
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth one."""
    return top_k(read(spark, root, "embeddings"), F.col("id") % 20 == 0, 20)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode(read(spark, root, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"), keep=["doc_id"], decoded="decoded")
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Every document's length in tokens, and whether it exceeds a training sequence."""
    counts = count_tokens(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), keep=["doc_id"])
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether it passes the fixed and the calibrated rules."""
    counts = text_counts(read(spark, root, "documents"), keep=["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judge(counts, read(spark, root, "labels"), ~failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document, learnt from six sevenths of them."""
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    return score_documents(read(spark, root, "documents"), vocabulary("piece_bpe_32k.model"), ~held_out, keep=["doc_id", held_out.alias("held_out")])


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read(spark, root, "pages"), keep=["page_id", "url"]).withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix by source weights takes from every document."""
    mixed = mix(read(spark, root, "documents"), keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality, learnt from two thirds of the labels."""
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    docs = read(spark, root, "documents")
    model = train(docs, read(spark, root, "labels").where(~held_out))
    scores = score_quality(docs, model, keep=["doc_id", held_out.alias("held_out")])
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations(read(spark, root, "documents"))
