from sessionweave.llm import sieve


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    docs = spark.range(20_000).toDF("doc")
    target_docs = spark.range(2_000).toDF("doc")
    candidate_ids = {
        row.doc for row in sieve.bloom_prefilter_docs(docs, target_docs).collect()
    }
    assert candidate_ids >= set(range(2_000))
    assert len(candidate_ids) < 2_400
    assert sieve.bloom_prefilter_docs(docs, target_docs.limit(0)).isEmpty()

    monkeypatch.setattr(sieve, "_MAX_WORDS", 10)
    assert sieve.bloom_prefilter_docs(docs, target_docs) is docs
