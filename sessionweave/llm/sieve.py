"""Prefilter documents so that most rows without a join match are dropped before the shuffle."""

from pyspark.sql import DataFrame

from sessionweave.operators.bloom import build_bloom_filter

# Maximum size of a broadcast Bloom filter, in 64-bit words.
_MAX_WORDS = 1 << 20


def bloom_prefilter_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep rows whose ``doc`` is in ``doc_keys``, plus some false positives, using a blocked Bloom filter.

    ``doc_keys`` should be a materialized table. Above roughly 25 million keys, the false positive rate is too high to
    justify broadcasting the filter, so all rows are returned.
    """
    bloom = build_bloom_filter(doc_keys, ["doc"], doc_keys.count(), _MAX_WORDS)
    return bloom.passed(docs) if bloom else docs
