"""Named corpus jobs over a folder of tables, one function of (spark, root) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.bpe import encode_texts, tokenizer_file
from touchline.llm.decontaminate import benchmark_matches
from touchline.llm.filter_audit import filter_interactions, repeats
from touchline.llm.language_id import held_out, identify_language, train_language_model, vocabulary
from touchline.llm.line_dedup import build_index, remove_repeated_lines
from touchline.llm.main_text import main_text
from touchline.llm.near_duplicates import near_duplicate_groups
from touchline.llm.personal_data import KINDS, TERM, disclosing_spans
from touchline.llm.quality import score_quality, train_quality_model
from touchline.llm.sharding import assign_shards
from touchline.plans.publish import write_table


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's near-duplicate group, on three-word shingles at 85% similarity."""
    groups = near_duplicate_groups(_documents(spark, root), shingle_words=3, threshold=0.85)
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", kept.alias("kept"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the long lines that five or more documents share."""
    docs = _documents(spark, root).select("doc_id", "text")
    cleaned = remove_repeated_lines(docs, build_index(docs))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    made = encode_texts(docs.select("doc_id", "text"), definition, decoded_col="decoded")
    return made.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return token_digests(_documents(spark, root), tokenizer_file())


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document; a fifth of them is held out of training."""
    docs = _documents(spark, root)
    model = train_language_model(docs.where(~held_out()), vocabulary())
    made = identify_language(docs.select("doc_id", "text"), model)
    return made.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row for each document and item."""
    found = benchmark_matches(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.withColumnRenamed("id", "doc_id")


def _span_text(kind: Column, span: Column) -> Column:
    return F.concat_ws(":", kind, span["start"].cast("string"), span["end"].cast("string"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, and terms that disclose it."""
    found = disclosing_spans(_documents(spark, root))
    base = F.transform("spans", lambda s: _span_text(s["kind"], s))
    terms = F.transform("terms", lambda s: _span_text(F.lit(TERM), s))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        F.col("id").alias("doc_id"), *counts,
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, terms), ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document; a fifth of them is held out of training."""
    docs, labels = _documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    weights = train_quality_model(docs, labels.where(~held_out()))
    scored = score_quality(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    texts = main_text(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and slot in a shuffle into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    sizes = _documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = assign_shards(sizes, shards=24, order=["doc_id", "text_crc32", "size"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_faults(docs: DataFrame) -> DataFrame:
    """(doc_id, part, digest, A, B, C, D): whether each text is short, repetitive, loud, or holds code-like marks."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), "")
    counted = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
        F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("different"),
        F.length(text).alias("chars"), F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"),
        text.rlike("[#$%&*|]").alias("D"),
    )
    return counted.select(
        "doc_id", "part", "digest", (F.col("words") < 50).alias("A"), (100 * F.col("different").cast("long") < 65 * F.col("words").cast("long")).alias("B"),
        (100 * F.col("capitals").cast("long") > 5 * F.col("chars").cast("long")).alias("C"), "D")


def filter_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source, in every order, and the good and toxic documents lost.

    The filters: under 50 words (A), under 65% different words (B), over 5% capitals (C),
    any of ``#$%&*|`` (D), and the text of a document with a smaller id (E).
    """
    faults = write_table(spark, document_faults(_documents(spark, root)), "document-faults")
    labels = spark.read.parquet(f"{root}/labels.parquet").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    judged = repeats(faults, "doc_id", "digest", "E").join(labels, "doc_id", "left")
    return filter_interactions(judged, {c: c for c in "ABCDE"}, "part", {"good_lost": "good", "toxic_lost": "toxic"})
