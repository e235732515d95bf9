"""The operators with production parameters, over the tables of a data folder."""

from __future__ import annotations

import os
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    bpe_codec,
    chat_format,
    decontamination,
    language_scores,
    manifest,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    ranking,
    sharding,
    token_counts,
    vector_codes,
    warc,
)
from rivulet.llm.storage import Scratch
from rivulet.session import job_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(count: int):
    """A fold from 0 to count - 1 that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality with a model that never saw a third of the labels."""
    docs = _table(spark, folder, "documents")
    model = quality_classifier.fit(docs, _table(spark, folder, "labels").where(_fold(3) != 1))
    scores = quality_classifier.score(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", predicted.alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share at least 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items inside documents, with the place and the number of edits."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources, weighed 5, 2, 1 in turn, to one and a half times all words."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and decide which survive the removal of their bad lines."""
    rows = quality_rules.clean_lines(_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 16 shards with equal numbers of rows."""
    rows = sharding.shuffle_into_shards(_table(spark, folder, "documents").select("doc_id", "text"), 16)
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    grown = F.lit(None).cast("int").alias("grown_shard")
    return rows.select("doc_id", size, F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", grown)


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Render all conversations as training text, with their roles repaired."""
    return chat_format.format_conversations(_table(spark, folder, "conversations"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents with the tokenizer in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal pages once, and list what the archives hold."""
    path = job_folder(spark, "archived_pages")
    warc.write_archives(_table(spark, folder, "pages"), path, id_col="page_id", uri_col="url", payload_col="html")
    records = warc.read_archives(spark, path)
    ids = [warc.record_number(name).alias(alias) for name, alias in (("record_id", "page_id"), ("refers_to", "refers_to"))]
    return records.select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1])


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with models that never saw a fifth of them."""
    scores = language_scores.score(_table(spark, folder, "documents"), _fold(5) != 1)
    return scores.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the digest of all documents, some of them after tampering."""
    docs = _table(spark, folder, "documents")
    leaf = lambda text: manifest.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered = F.when(_fold(5) == 0, leaf(lowered))
    slim = docs.select("doc_id", "source", leaf(F.col("text")).alias("digest"), tampered.alias("tampered"))
    rows = manifest.proofs(slim, F.col("digest"), group="source", order="doc_id")
    rows = rows.withColumn("folded_root", manifest.folded(F.coalesce("tampered", "leaf"), F.col("proof")))
    proof = manifest.siblings_digest(F.col("proof")).alias("proof_sha256")
    return rows.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def coded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the ranks in the folder TOKENIZER_DIR, and decode them again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = bpe_codec.decode(bpe_codec.encode(_table(spark, folder, "documents"), path), path)
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return rows.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings to 16 bytes, with each vector's error and that of its label."""
    codes, books = vector_codes.compress(_table(spark, folder, "embeddings"), keep=("label",))
    codes = Scratch(spark, "vector_compression").keep(codes)
    total = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    found = ranking.with_group_value(codes, total, "label")
    digest = sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    code = F.lower(F.hex("codes")).alias("code")
    return found.select("vec_id", code, "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
