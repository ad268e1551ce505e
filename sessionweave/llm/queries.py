"""Queries that run each corpus operator over a full Parquet table in a directory and report digests of the output."""

import hashlib
from collections.abc import Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.llm.bpe import Tokenizer
from sessionweave.llm.exact_repeats import cut_repeats
from sessionweave.llm.frames import text_or_empty
from sessionweave.llm.fuzzy_passages import find_passages
from sessionweave.llm.mixing import Mix, Source, Weights
from sessionweave.llm.near_duplicates import near_duplicate_classes
from sessionweave.llm.quality import judge_documents
from sessionweave.llm.sharding import equal_weights, build_shard_manifest, assign_shard
from sessionweave.llm.top_k import find_nearest_neighbours
from sessionweave.llm.urls import (
    BLOCKED_PATTERNS,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from sessionweave.sources.files import literal_path

# Site rules applied by ``url_verdicts``, as (verdict, host, path) tuples.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table at ``<corpus_dir>/<name>.parquet``."""
    return spark.read.parquet(literal_path(f"{corpus_dir}/{name}.parquet"))


def cycling_weights(sources: Sequence[Source]) -> Weights:
    """Assign the weights 1, 2 and 3 to sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document stats for removing all occurrences of repeated 400-byte substrings, including the first."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return cut_repeats(
        docs, min_bytes=400, keep_first=False, whole_characters=False
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and number of lines removed by each rule."""
    evaluated_docs = judge_documents(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    text_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    cleaning_metrics = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "n_lost_words",
    ]
    return evaluated_docs.select(
        "doc_id", *text_metrics, "base_failed", "kept", *cleaning_metrics
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the verdict for each page's URL and the site ``rule`` or ``pattern`` that determined it."""
    site_rules = compile_site_rules(
        spark.createDataFrame(SITE_RULES, "verdict string, host string, path string")
    )
    pattern_rules = compile_pattern_rules(
        spark.createDataFrame(zip(BLOCKED_PATTERNS), "pattern string")
    )
    classified = classify_urls(
        read_table(spark, corpus_dir, "pages").select("page_id", "url"),
        site_rules.unionByName(pattern_rules),
    )
    site_rule, pattern = (
        F.when(F.col("rule_kind") == kind, F.col("rule"))
        for kind in ("site", "pattern")
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product, excluding self, for each vector with an id divisible by 50."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5, scale=256
    )


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = Tokenizer.load(spark)
    token_ids = F.col("ids")
    return (
        read_table(spark, corpus_dir, "documents")
        .select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
        .select(
            "doc_id",
            F.size(token_ids).cast("long").alias("n_tokens"),
            F.arrow_udf(_digest_ids, "string")(token_ids).alias("ids_sha256"),
            F.sha2(tokenizer.decode(token_ids), 256).alias("decoded_sha256"),
        )
    )


def duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the near-duplicate class of each document."""
    return near_duplicate_classes(read_table(spark, corpus_dir, "documents"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix using ``cycling_weights``."""
    return Mix(read_table(spark, corpus_dir, "documents"), cycling_weights).usage()


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return find_passages(read_table(spark, corpus_dir, "documents"))


def document_shards(
    spark: SparkSession, corpus_dir: str, n_shards: int = 24
) -> DataFrame:
    """Build a manifest of each document's shard and slot, plus its assignment with ``n_shards + 1`` shards.

    ``size`` is the text's byte length plus an eight-byte id. ``law`` records that the shard depends only on the key.
    """
    text_bytes = text_or_empty().cast("binary")
    records = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    manifest = build_shard_manifest(records, "doc_id", equal_weights(n_shards))
    return manifest.withColumn(
        "grown_shard", assign_shard(F.col("doc_id"), equal_weights(n_shards + 1))
    )


def _digest_ids(lists: pa.Array) -> pa.Array:
    """Compute the SHA-256 digest of each id list, encoded as little-endian unsigned 32-bit integers."""
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )
