import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sessionweave.llm import queries
from sessionweave.llm.sharding import (
    equal_weights,
    find_reassigned_rows,
    build_shard_manifest,
    assign_shard,
    write_shards,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    has_clashing_columns,
    has_native_plan,
    with_conflicting_columns,
)


def has_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(60_000)
        .groupBy(assign_shard(F.col("id"), {0: 1, 5: 2, 9: 3}))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 10_000, 5: 20_000, 9: 30_000}, rel=0.03)
    with pytest.raises(ValueError, match="weight"):
        assign_shard(F.col("id"), {0: 0})


def test_resharding_only_moves_rows_to_or_from_changed_shard(spark):
    keys = spark.range(10_000)
    old_weights = equal_weights(9)
    reassigned_rows = find_reassigned_rows(
        keys, "id", old_weights, equal_weights(10)
    ).collect()
    assert {row.shard for row in reassigned_rows} == {9}
    assert len(reassigned_rows) == pytest.approx(1000, rel=0.1)
    assert {
        row.shard
        for row in find_reassigned_rows(
            keys, "id", old_weights, old_weights | {4: 3}
        ).collect()
    } == {4}
    assert {
        row.old_shard
        for row in find_reassigned_rows(
            keys, "id", old_weights, equal_weights(8)
        ).collect()
    } == {8}


def test_slots_are_contiguous_and_deterministic_with_skewed_null_and_duplicate_keys(
    spark,
):
    rows = (
        [(i, "x") for i in range(300)]
        + [(None, str(i)) for i in range(300)]
        + [(7, None)] * 300
    )
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    manifest = build_shard_manifest(docs, "doc_id", equal_weights(4)).collect()
    assert Counter((row.doc_id, row.text) for row in manifest) == Counter(rows)
    assert has_contiguous_slots(manifest)
    assert all(map(has_clashing_columns, manifest))
    assert len({(row.doc_id, row.shard) for row in manifest}) == 301
    assert set(
        build_shard_manifest(docs.repartition(5), "doc_id", equal_weights(4)).collect()
    ) == set(manifest)
    assert build_shard_manifest(docs.limit(0), "doc_id", equal_weights(4)).isEmpty()


def test_written_shards_match_native_manifest(spark, small, tmp_path):
    docs = queries.read_table(spark, small, "documents")
    write_shards(docs, "doc_id", equal_weights(24), str(tmp_path / "shards"))
    written_by_id = {
        row.doc_id: row
        for row in spark.read.parquet(str(tmp_path / "shards")).collect()
    }
    report = queries.document_shards(spark, small)
    assert has_native_plan(report)
    rows = report.collect()
    assert has_contiguous_slots(rows)
    for row in rows:
        doc = written_by_id.pop(row.doc_id)
        content = doc.text.encode()
        assert (row.size, row.text_crc32, row.shard) == (
            len(content) + 8,
            zlib.crc32(content),
            doc.shard,
        )
        assert row.grown_shard in {row.shard, 24}
    assert not written_by_id
