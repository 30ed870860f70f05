"""Prepares a folder of raw documents for language-model training.

Five stages, each over everything the one before it kept: documents in no
known language go, lines repeated across documents go, one document of each
group of near-duplicates stays, documents holding benchmark passages go, and
what is left is encoded to token ids.  Every stage's result is written to the
shared folder before the next one reads it, so a lost executor costs one
stage at most.

Rows that share a ``doc_id`` count as one document and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.bpe import encode_texts, tokenizer_file
from touchline.llm.decontaminate import without_benchmark
from touchline.llm.language_id import held_out, identify_language, train_language_model, vocabulary
from touchline.llm.line_dedup import build_index, remove_repeated_lines
from touchline.llm.near_duplicates import near_duplicate_groups
from touchline.plans.publish import write_table

LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language fits better than all others together."""
    model = train_language_model(docs.where(~held_out()), vocabulary())
    made = identify_language(docs, model, lang_col="_lang", score_col="_score")
    return made.where((F.col("_lang") != "und") & (F.col("_score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them; ``n_chars`` follows the text."""
    made = remove_repeated_lines(docs, build_index(docs))
    return made.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicate_groups(docs)
    others = groups.where("id != component_id").select(F.col("id").alias("_copy"))
    return docs.join(others, docs["doc_id"] == others["_copy"], "left_anti")


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded): the token ids of each text, and the text they stand for."""
    made = encode_texts(docs.select("doc_id", "text"), tokenizer_file(), decoded_col="decoded")
    return made.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unique_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", no_benchmark),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
