"""Jobs that apply the corpus operators to whole tables of a data folder.

Each takes (spark, data_dir) and returns a row for each row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slarisk.llm import bpe, decontamination, embedding_dedup, language_model, lexical_search, line_dedup, minhash_dedup
from slarisk.llm import nearest_neighbours, periodic_runs, quality, repeated_passages, warc
from slarisk.llm import token_counts as counting


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int, column: str = "doc_id") -> Column:
    """The fold of a row, from 0: a checksum of its id, so it never changes."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds, F.lit(0))


def tokenizer_json(tokenizer_dir: str | None = None) -> str:
    """The word-level BPE tokenizer's file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document; pieces are scored by their rank, so no trained tokenizer gives these counts."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return counting.with_token_counts(table(spark, data_dir, "documents"), counting.rank_scores(pieces))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of BPE tokens of every document, and digests of its ids and of the text decoded from them."""
    rows = bpe.encode_documents(table(spark, data_dir, "documents"), tokenizer_json())
    n_tokens = F.expr("octet_length(ids) div 4").cast("long")
    return rows.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    rows = repeated_passages.remove_repeated_passages(table(spark, data_dir, "documents"), 100)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for evaluation."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    rows = quality.score_quality(docs, labels, fold(4) != 2)
    return rows.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"), 0.9)


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the later copies of repeated runs of lines."""
    return line_dedup.delete_repeated_lines(table(spark, data_dir, "documents"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return minhash_dedup.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from the archives: size, digest and type."""
    rows = warc.archive_pages(table(spark, data_dir, "pages"))
    size = F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes")
    return rows.select("page_id", size.alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under models learnt from four fifths of them."""
    rows = language_model.score_texts(table(spark, data_dir, "documents"), fold(5) != 1)
    return rows.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside any ten words in a row of a benchmark item, and these items."""
    docs, items = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    rows = decontamination.find_passages(docs, items, window_words=10, shingle_words=3, containment=1.0)
    digest = F.sha2(F.array_join("items", ","), 256)
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by weighted words."""
    return lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select("item_id", "rank", "doc_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth embedding."""
    rows = table(spark, data_dir, "embeddings")
    graph = nearest_neighbours.build_graph(rows)
    found = nearest_neighbours.search(graph, rows.where("vec_id % 20 = 0"), 20)
    return found.select("query_id", "rank", "vec_id", "score")


def repetition_report(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every text: their number, the longest one, and digests of all and of the text without them."""
    rows = periodic_runs.collapse_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return rows.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("-(1000 * best.length div best.period)").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
