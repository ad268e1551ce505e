"""From raw documents to token ids: clean, drop near duplicates, cut repeats, mix the sources and encode.

Every stage takes a session, the documents that the stage before it kept, and the folder of the tables. All but the
last return the columns that they were given, with ``n_chars`` brought up to date where a text changes. Nulls, empty
texts, repeated rows and empty tables are treated as each stage's operator says.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.llm.bpe import Tokenizer
from sessionweave.llm.exact_repeats import cut_repeats
from sessionweave.llm.frames import pack, text_or_empty, unpack
from sessionweave.llm.mixing import Mix
from sessionweave.llm.near_duplicates import drop_near_duplicates
from sessionweave.llm.quality import judge_documents
from sessionweave.llm.queries import cycling_weights, read_table
from sessionweave.llm.runtime import workspace
from sessionweave.scratch import materialize

MIN_REPEAT_BYTES = 200
"""About 50 tokens, the minimum repeat length used by Lee et al. ("Deduplicating Training Data", 2022)."""


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules."""
    return _unpack_with_text(
        judge_documents(_select_input_columns(docs, "text")).filter("kept"),
        F.col("clean_text"),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of long repeated substrings and drop documents that become empty."""
    trimmed_df = cut_repeats(
        _select_input_columns(docs, "doc_id", "text"), MIN_REPEAT_BYTES
    )
    is_fully_removed = (F.size("spans") > 0) & (F.length("kept") == 0)
    return _unpack_with_text(
        trimmed_df.filter(~is_fully_removed), F.col("kept").cast("string")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, up to three times each, and shuffle them."""
    return unpack(
        Mix(
            _select_input_columns(docs, "doc_id", "text", "source"), cycling_weights
        ).documents()
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text)."""
    tokenizer = Tokenizer.load(spark)
    ids = F.col("token_ids")
    round_trips = tokenizer.decode(ids) == text_or_empty().cast("binary")
    encoded_df = docs.withColumn("token_ids", tokenizer.encode(F.col("text")))
    return encoded_df.withColumns(
        {"n_tokens": F.size(ids).cast("long"), "round_trips": round_trips}
    ).drop("text")


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("suffix_array_dedup", remove_repeats),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with workspace(spark) as checkpoint:
        for name, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _select_input_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Expose only an operator's input columns, so its output cannot overwrite any of the others."""
    return pack(docs, **{name: F.col(name) for name in names})


def _unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    docs = unpack(packed_df, text=text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
