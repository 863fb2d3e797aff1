"""Corpus reports: each operator applied to whole tables of a folder.

Every function takes the session and a folder with the Parquet tables it names, and returns a
small row per document, page or query vector: counts, verdicts and digests, not the texts.
Tokenizer files are looked up in ``tokenizers``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaykit.llm.bpe import encode_and_decode
from swaykit.llm.decontamination import find_test_text
from swaykit.llm.language_id import identify_language
from swaykit.llm.main_text import extract_main_text
from swaykit.llm.mixing import mix_sources
from swaykit.llm.near_duplicates import group_near_duplicates
from swaykit.llm.quality_classifier import learn_quality, score_quality
from swaykit.llm.quality_rules import MEASURES, apply_quality_rules
from swaykit.llm.token_counts import token_counts
from swaykit.llm.token_files import read_token_files, write_token_files
from swaykit.llm.vector_search import nearest_neighbours
from swaykit.session import shared_dir

WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
END_ID = 2  # closes a document in token files


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """The fold of a row, 0 to ``folds`` - 1, by a hash of its key; a row without one is in 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def token_file_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all ``documents`` as token files, read them back, and digest each one's ids."""
    files = shared_dir(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), files, tokenizer(WORD_BPE, tokenizers), END_ID)
    return read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of all ``documents``, learned from two thirds of the labelled ones."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 3) == 1
    model = learn_quality(docs, table(spark, folder, "labels").where(~held_out))
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for each twentieth of the ``embeddings``, by inner product."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def token_id_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all ``documents`` and digest both results."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, tokenizer(WORD_BPE, tokenizers))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each of the ``documents``, and which one stays."""
    return group_near_duplicates(table(spark, folder, "documents"), carry=["doc_id"])


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of all ``documents``, marking those too long for a context of 4096."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return token_counts(docs, tokenizer(PIECE_BPE, tokenizers)).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, learned from the labelled ones of four folds in five."""
    held_out = fold("doc_id", 5) == 0
    docs = table(spark, folder, "documents").withColumn("held_out", held_out)
    return identify_language(docs, ~held_out).select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of all ``documents`` and whether the rules for texts and hosts keep them."""
    return apply_quality_rules(table(spark, folder, "documents"), carry=["doc_id"]).select(
        "doc_id", *MEASURES, "base_failed", "kept", "host_rate")


def mixture_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each of the ``documents``."""
    return mix_sources(table(spark, folder, "documents"), carry=["doc_id"]).drop("parts")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """What each of the ``documents`` holds of the test items in ``benchmark``."""
    found = find_test_text(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
