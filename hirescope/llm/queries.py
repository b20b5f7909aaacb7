"""Jobs over a folder of tables, one function per question."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import (bpe, disclosure, hard_negatives, line_frequency, main_text, metric_tree, near_copies, raking,
                           repeated_bytes, repeated_words, shards, source_divergence, token_counts)
from hirescope.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    checked = line_frequency.check_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "removed_share")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    found = near_copies.near_copies(read_table(spark, tables_dir, "documents"), words_per_shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it is over the limit of a short context."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    coded = bpe.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the word sequences that stand elsewhere too."""
    left = repeated_words.remove_repeated_words(read_table(spark, tables_dir, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the byte strings that stand elsewhere too."""
    left = repeated_bytes.remove_repeated_bytes(read_table(spark, tables_dir, "documents"), window=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, or words that give it away."""
    found = disclosure.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, disclosure.KINDS), F.sha2(written(F.col("spans")), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("spans", "terms"))).alias("spans"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are drawn for a mix with flatter shares of sources, languages and topics."""
    mixed = raking.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "drawn")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    embeddings = read_table(spark, tables_dir, "embeddings").where(metric_tree.finite("embedding"))  # floor hides NaN and infinity
    vectors = embeddings.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("vector"))
    best = metric_tree.largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return best.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def hard_negatives_of(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector, by inner products of components rounded down to 1/256.

    ``embeddings`` has vec_id, label and embedding; vectors that are null or hold null, NaN or infinity take no part.
    """
    rows = embeddings.where(metric_tree.finite("embedding")).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, rows.where("vec_id % 100 = 0"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in a random order over 40 shards, with its size and checksum.

    All shards have the same number of documents, give or take one (the law 'rows').
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shards.deal_into_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language diverge, and by which terms."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))
