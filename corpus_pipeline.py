"""Clean a corpus and encode it: quality, repeated lines, near-duplicates, benchmarks, tokens.

Each stage takes all that the one before it kept.  All but the last return the columns of
``documents``; the last returns the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slarisk.llm import bpe, decontamination, jobs, line_dedup, minhash_dedup, quality
from slarisk.llm.storage import saved


#: Benchmark items of fewer bytes are ordinary phrases, which prove no copying.
MIN_ITEM_BYTES = 40


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key`` of id and text, so that rows without an id or with a shared one are told apart."""
    return docs.withColumn("_key", F.concat_ws(" ", "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from all labels.

    Each row is judged by its own text, also without an id or with one that others share.  Null and empty
    texts are judged too; repeated rows share their fate.
    """
    keyed = _keyed(docs)
    labels = jobs.table(spark, sf_dir, "labels").select("doc_id", "quality")
    labels = labels.join(keyed.select("doc_id", "_key"), "doc_id").select("_key", "quality").distinct()
    scores = quality.score_quality(keyed, labels, F.lit(True), id_column="_key")
    return keyed.join(scores.where("predicted = 0").select("_key").distinct(), "_key", "left_anti").select(*docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated lines, and documents of which nothing else is left.

    Documents without an id stay whole, as do null and empty texts.  Rows that share an id are one document,
    whose equal texts don't repeat each other.
    """
    left = line_dedup.delete_repeated_lines(docs)
    left = left.where((F.col("n_lines_deleted") == 0) | (F.trim(F.translate("text", "\n", "")) != ""))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id.

    Rows are compared one by one, whatever their ids: of repeated rows one stays, and rows without an id stay
    only if their group has no other.  Texts without words have no duplicates.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = minhash_dedup.near_duplicates(rows, shingle_words=5, threshold=0.8, id_column="_row")
    members = groups.select("_row", "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, or nearly.

    Items of fewer than MIN_ITEM_BYTES bytes aren't looked for.  Each row is judged by its own text, as in the
    quality stage; null and empty texts stay.
    """
    keyed = _keyed(docs)
    items = jobs.table(spark, sf_dir, "benchmark").where(F.octet_length(F.trim("text")) >= MIN_ITEM_BYTES)
    found = decontamination.find_passages(keyed, items, shingle_words=5, containment=0.8, id_column="_key")
    return keyed.join(found.where("n_hit > 0").select("_key").distinct(), "_key", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, as little-endian 32-bit integers; a row for each row, null and empty texts have none."""
    rows = bpe.encode_documents(docs, jobs.tokenizer_json())
    return rows.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", delete_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
