"""From raw documents to token ids for training: filter, de-duplicate, mix and encode.

Each stage takes the session, the documents that the stage before it kept, and the folder with
the other tables. Stages are written as Parquet in the shared folder, so a lost executor or a
failed stage never costs more than that stage. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaykit.llm.bpe import encode_and_decode
from swaykit.llm.mixing import mix_sources, mixed_texts
from swaykit.llm.near_duplicates import group_near_duplicates
from swaykit.llm.quality_classifier import learn_quality, score_quality
from swaykit.llm.quality_rules import apply_quality_rules
from swaykit.llm.queries import WORD_BPE, table, tokenizer
from swaykit.session import materialize

SIMILAR = 80  # percent of shingles from which documents are near duplicates


def follow_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules for texts and hosts."""
    return apply_quality_rules(docs).where("kept").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from all labelled documents, finds good."""
    model = learn_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return group_near_duplicates(docs, similar=SIMILAR).where("kept").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of sources written out: a row for each pass over a document."""
    return mixed_texts(mix_sources(docs)).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the text they decode to."""
    return encode_and_decode(docs, tokenizer(WORD_BPE, None)).select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality_rules", follow_quality_rules),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` through all stages and return what the last one wrote."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
