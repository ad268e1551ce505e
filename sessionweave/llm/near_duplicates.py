"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Each text is represented as a bag of word shingles weighted by frequency. Two texts *match* if their probability
Jaccard similarity meets the threshold; without repeated shingles this equals the standard Jaccard similarity.
Duplicate classes are the connected components of the match graph.

The probability that two texts agree on a ProbMinHash signature register is exactly that similarity (Ertl,
"ProbMinHash", 2020), and texts that agree on a whole band of registers share a *bucket*. Buckets are never capped or
exploded into pairs. Members are first compared with the bucket's most central member, the *pivot*. If the bucket still
contains multiple classes, members outside the largest class are compared with all members, block by block. Every match
within a bucket is therefore either found directly or implied transitively.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.llm import arrays
from sessionweave.llm.frames import (
    DOC_KEY_TYPE,
    doc_key,
    id_from_key,
    pack,
    text_or_empty,
    unpack,
)
from sessionweave.llm.runtime import TableWriter, prepare_workers, workspace
from sessionweave.llm.sieve import bloom_prefilter_docs
from sessionweave.operators.components import find_connected_components
from sessionweave.operators.joins import lookup_join
from sessionweave.scratch import materialize
from sessionweave.spark import get_shuffle_partitions

# A text's load is its size in bytes, with this minimum so that the row count per block is also bounded.
_MIN_LOAD = 8 * 1024

# Above this many blocks outside a bucket's largest class, counting shingles is cheaper than pairwise comparison.
_HOT_BUCKET_BLOCKS = 16

_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. Words are split on ASCII whitespace and lowercased.
        threshold: Minimum similarity for a match.
        n_bands: Bands per signature.
        band_size: Registers per band. With the defaults, the false negative rate (a pair sharing no bucket) is 1 in
            20,000 at the threshold and 1 in five billion at a similarity of 0.9.
        block_bytes: Approximate bytes of text per block within a bucket. Does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_size: int = 5
    block_bytes: int = 1 << 20


DEFAULT_SIMILARITY_SETTINGS = SimilaritySettings()


class ShingleBags(NamedTuple):
    """Distinct shingles and their counts for a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY_SETTINGS
) -> DataFrame:
    """Return each input row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``class_size``.

    A text shorter than one shingle is treated as a single shingle. All texts with no words, including nulls, form one
    class. A null ``doc_id`` sorts last, and identical rows count as ordinary duplicates. Other columns are ignored.
    """
    classes = _compute_duplicate_classes(docs, similarity)
    class_sizes = classes.groupBy("root").agg(F.count("*").alias("class_size"))
    return lookup_join(classes, class_sizes, ["root"]).select(
        id_from_key(F.col("doc")).alias("doc_id"),
        id_from_key(F.col("root")).alias("class_id"),
        "class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY_SETTINGS
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each class from ``near_duplicate_classes``, unchanged."""
    roots = (
        _compute_duplicate_classes(docs, similarity)
        .select(F.col("root").alias("doc"))
        .distinct()
    )
    canonical_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias(
        "row"
    )
    return unpack(
        pack(docs, doc=doc_key()).groupBy("doc").agg(canonical_row).join(roots, "doc")
    )


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> ShingleBags:
    """Build a bag of weighted shingles for each text. Every text produces at least one shingle."""
    words = arrays.split_words(pc.utf8_lower(texts))
    n_words = np.diff(words.offsets)
    padding = np.maximum(shingle_words - n_words, 0)
    ngrams = arrays.ngram_hashes(
        np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0), shingle_words
    )
    bounds = pairwise(arrays.counts_to_offsets(n_words + padding).tolist())
    sorted_shingles = np.concatenate(
        [np.sort(ngrams[start : end - shingle_words + 1]) for start, end in bounds]
    )

    text_offsets = arrays.counts_to_offsets(n_words + padding - shingle_words + 1)
    is_boundary = np.ones(len(sorted_shingles) + 1, bool)
    is_boundary[1:-1] = sorted_shingles[1:] != sorted_shingles[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ShingleBags(
        sorted_shingles[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, text_offsets),
    )


def prob_min_hash(bags: ShingleBags, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature per text. Each register stores the shingle with the earliest arrival time.

    Each shingle is modelled as a Poisson process, seeded by its hash and with its weight as the rate. Each arrival is
    assigned to a random register. Sampling stops for a shingle once it passes the maximum register time of its text.
    """
    n_texts = len(bags.offsets) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint64)
    shingles = bags.shingles
    weights = bags.weights
    elapsed = np.zeros(len(bags.shingles))
    text_idx = np.repeat(np.arange(n_texts), np.diff(bags.offsets))
    n_drawn = 0
    while len(shingles):
        draw_idx = np.arange(n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64)
        random_bits = arrays.mix64(
            shingles + (draw_idx[:, None] + 1) * arrays.GOLDEN_RATIO_64
        )
        intervals = (
            -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32) / weights
        )
        arrivals = elapsed + (
            intervals if len(draw_idx) == 1 else intervals.cumsum(axis=0)
        )
        registers = text_idx * n_registers + (
            (random_bits & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), arrivals.ravel())
        earliest_idx = np.flatnonzero(min_times[registers] == arrivals)
        signatures[registers.ravel()[earliest_idx]] = shingles[
            earliest_idx % len(shingles)
        ]

        active = np.flatnonzero(
            arrivals[-1] < min_times.reshape(n_texts, n_registers).max(axis=1)[text_idx]
        )
        shingles = shingles[active]
        weights = weights[active]
        text_idx = text_idx[active]
        elapsed = arrivals[-1, active]
        n_drawn += len(draw_idx)
    return signatures.reshape(n_texts, n_registers)


def probability_jaccard(
    first: np.ndarray, second: np.ndarray, first_total: float, second_total: float
) -> float:
    """Compute the probability Jaccard similarity of two bags from their shared-element weights and total weights.

    This is the sum over shared ``i`` of ``1 / sum(max(x[j] / x[i], y[j] / y[i]) for all j)``. When sorted by ``y / x``,
    the first term is larger up to ``i`` and the second after it, so cumulative sums give all denominators.
    """
    order = np.argsort(second / first)
    x, y = first[order], second[order]
    return float(
        np.sum(
            1
            / (
                (first_total - x.sum() + x.cumsum()) / x
                + (second_total - y.cumsum()) / y
            )
        )
    )


def _compute_duplicate_classes(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each row's ``doc`` key and the ``root`` of its duplicate class."""
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        doc_key().alias("doc"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = (
        f"doc {DOC_KEY_TYPE}, digest array<bigint>, load bigint, buckets array<bigint>"
    )
    with workspace(docs.sparkSession) as write_table:
        signatures = write_table(
            texts.mapInArrow(
                partial(_compute_signatures, similarity=similarity), schema
            ),
            "signatures",
        )
        first_doc = F.min(F.struct("doc", "load", "buckets")).alias("first")
        distinct_bags = write_table(
            signatures.groupBy("digest").agg(first_doc).select("digest", "first.*"),
            "distinct-bags",
        )
        roots = _find_component_roots(distinct_bags, texts, similarity, write_table)
        digest_roots = lookup_join(distinct_bags, roots, ["doc"], "left").select(
            "digest", _root_or_self().alias("root")
        )
        return materialize(
            lookup_join(signatures, digest_roots, ["digest"]).select("doc", "root"),
            "classes",
        )


def _find_component_roots(
    distinct_bags: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    write_table: TableWriter,
) -> DataFrame:
    """Return the component ``root`` of every ``doc`` that matches an earlier one, directly or transitively."""
    members = write_table(_bucket_members(distinct_bags), "members")
    centrality = write_table(
        members.groupBy("doc").agg(F.sum("size").alias("centrality")), "centrality"
    )
    pivots = (
        lookup_join(members, centrality, ["doc"])
        .groupBy("bucket")
        .agg(F.min(F.struct(-F.col("centrality"), "doc"))["doc"].alias("pivot"))
    )
    non_pivots = write_table(
        lookup_join(members, pivots, ["bucket"]).filter(F.col("doc") != F.col("pivot")),
        "others",
    )
    candidates = (
        bloom_prefilter_docs(texts, centrality)
        .dropDuplicates(["doc"])
        .join(centrality, "doc", "left_semi")
    )
    texts = write_table(candidates, "candidate-texts")

    def find_edges(cells: DataFrame) -> DataFrame:
        cell_texts = lookup_join(cells, texts, ["doc"]).repartition(
            get_shuffle_partitions(cells.sparkSession), "cell"
        )
        verify = partial(_verify_cells, similarity=similarity)
        return cell_texts.sortWithinPartitions("cell").mapInArrow(
            verify, f"high {DOC_KEY_TYPE}, low {DOC_KEY_TYPE}"
        )

    roots = find_connected_components(
        find_edges(_build_pivot_cells(non_pivots, similarity)), []
    ).toDF("doc", "root")
    multi_class_buckets = write_table(
        _find_multi_class_buckets(non_pivots, roots), "divided-buckets"
    )
    if multi_class_buckets.isEmpty():
        return roots
    hot_buckets = multi_class_buckets.filter(
        _block_count(_minority_load(), similarity) > _HOT_BUCKET_BLOCKS
    )
    if not hot_buckets.isEmpty():
        # Unmatchable texts are dropped from every bucket, so count shingles across all texts they could still match.
        unmatchable = _find_unmatchable_texts(
            lookup_join(
                texts,
                multi_class_buckets.select("doc").distinct(),
                ["doc"],
                "left_semi",
            ),
            similarity,
        )
        matchable = write_table(
            lookup_join(non_pivots, unmatchable, ["doc"], "left_anti"), "others"
        )
        multi_class_buckets = write_table(
            _find_multi_class_buckets(matchable, roots), "divided-buckets"
        )
    edges = write_table(
        find_edges(_block_cells(multi_class_buckets, similarity)), "links"
    )
    return (
        roots
        if edges.isEmpty()
        else find_connected_components(edges.union(roots), []).toDF("doc", "root")
    )


def _root_or_self() -> Column:
    return F.coalesce("root", "doc")


def _bucket_members(distinct_bags: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, deduplicating buckets with identical members across bands."""
    doc_bands = distinct_bags.select("doc", "load", F.explode("buckets").alias("band"))
    shared_bands = (
        doc_bands.groupBy("band")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc")).alias("bucket"))
        .filter(F.col("size") > 1)
    )
    return lookup_join(doc_bands, shared_bands, ["band"]).drop("band").distinct()


def _block_count(load: Column, similarity: SimilaritySettings) -> Column:
    return F.ceil(load / similarity.block_bytes)


def _assigned_block(n_blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc"), F.col(n_blocks))


def _explode_blocks(n_blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(n_blocks) - 1))


def _cell_rows(
    rows: DataFrame, cell: list[Column | str], doc: str, label: str, is_probe: bool
) -> DataFrame:
    """Assign rows to *cells*, groups in which each probe is compared with all non-probes of another class ``label``."""
    columns = {
        "cell": F.xxhash64(*cell),
        "doc": F.col(doc),
        "label": F.col(label),
        "is_probe": F.lit(is_probe),
    }
    return rows.select(*(value.alias(name) for name, value in columns.items()))


def _build_pivot_cells(
    non_pivots: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build cells that each pair a pivot with one block of the texts sharing a bucket with it."""
    pivot_pairs = non_pivots.select("pivot", "doc", "load").distinct()
    pivots = pivot_pairs.groupBy("pivot").agg(
        _block_count(F.sum("load"), similarity).alias("n_blocks")
    )
    probes = pivots.withColumn("block", _explode_blocks("n_blocks"))
    members = lookup_join(pivot_pairs, pivots, ["pivot"]).withColumn(
        "block", _assigned_block("n_blocks")
    )
    cell_keys = ["pivot", "block"]
    return _cell_rows(probes, cell_keys, "pivot", "pivot", True).union(
        _cell_rows(members, cell_keys, "doc", "doc", False)
    )


def _find_multi_class_buckets(non_pivots: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple classes, plus each bucket's ``total`` load and ``largest`` class."""
    labelled = lookup_join(non_pivots, roots, ["doc"], "left").select(
        "bucket", "doc", "load", _root_or_self().alias("label")
    )
    bucket_stats = (
        labelled.groupBy("bucket", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.sum("load").alias("total"),
            F.max(F.struct("load", "label")).alias("largest"),
        )
    )
    return lookup_join(
        labelled,
        bucket_stats.filter(F.col("total") > F.col("largest.load")),
        ["bucket"],
    )


def _minority_load() -> Column:
    return F.col("total") - F.col("largest.load")


def _find_unmatchable_texts(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Find texts with too much weight on unique shingles to match any other text.

    Pages built from the same template can fill buckets without being near duplicates. This prunes them in linear time.
    """
    schema = "id bigint, hash bigint, shingle bigint, share double"
    return (
        texts.mapInArrow(partial(_list_shingles, similarity=similarity), schema)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n_texts"),
            *(F.first(name).alias(name) for name in ("id", "hash", "share")),
        )
        .filter(F.col("n_texts") == 1)
        .groupBy(F.struct("id", "hash").alias("doc"))
        .agg(F.sum("share").alias("own_share"))
        .filter(1 - F.col("own_share") < similarity.threshold - 2 * _ROUNDING_MARGIN)
    )


def _block_cells(divided: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Build cells pairing each block of members outside a bucket's largest class with each block of all its members."""
    with_block_counts = divided.withColumns(
        {
            "n_rows": _block_count(_minority_load(), similarity),
            "n_columns": _block_count(F.col("total"), similarity),
        }
    )
    probes = with_block_counts.filter(
        F.col("label") != F.col("largest.label")
    ).withColumn("column", _explode_blocks("n_columns"))
    members = with_block_counts.withColumn("row", _explode_blocks("n_rows"))
    return _cell_rows(
        probes, ["bucket", _assigned_block("n_rows"), "column"], "doc", "label", True
    ).union(
        _cell_rows(
            members,
            ["bucket", "row", _assigned_block("n_columns")],
            "doc",
            "label",
            False,
        )
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().view(np.int64)
        )

    n_registers = similarity.n_bands * similarity.band_size
    for batch in arrays.split_batches(batches):
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        register_hashes = arrays.mix64(
            prob_min_hash(bags, n_registers)
            + np.arange(n_registers, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        )
        weighted_hashes = arrays.mix64(
            bags.shingles + bags.weights.view(np.uint64) * arrays.GOLDEN_RATIO_64
        )
        digest_parts = [
            np.add.reduceat(hashes, bags.offsets[:-1])
            for hashes in (weighted_hashes, arrays.mix64(weighted_hashes))
        ]
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "digest": to_list_array(np.column_stack(digest_parts)),
                "load": np.maximum(
                    pc.binary_length(batch["text"]).to_numpy(),
                    _MIN_LOAD,
                    dtype=np.int64,
                ),
                "buckets": to_list_array(
                    register_hashes.reshape(len(batch), similarity.n_bands, -1).sum(
                        axis=2
                    )
                ),
            }
        )


def _list_shingles(
    batches: Iterable[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        text_idx, _ = arrays.expand_counts(np.diff(bags.offsets))
        relative_weights = (
            bags.weights / np.add.reduceat(bags.weights, bags.offsets[:-1])[text_idx]
        )
        columns = [
            *batch["doc"].take(text_idx).flatten(),
            bags.shingles.view(np.int64),
            relative_weights,
        ]
        yield pa.record_batch(columns, ["id", "hash", "shingle", "share"])


def _verify_cells(
    batches: Iterable[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Verify the candidates in each cell and yield an edge from each merged class to its smallest connected label."""
    for unsorted_batch in arrays.rebatch_by_key(batches, "cell"):
        batch = unsorted_batch.take(
            np.lexsort(
                [*unsorted_batch["label"].flatten()[::-1], unsorted_batch["cell"]]
            )
        )
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        cells = batch["cell"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        class_offsets = arrays.run_offsets(
            np.rec.fromarrays([cells, *batch["label"].flatten()])
        )
        class_starts = class_offsets[:-1]
        labels = np.repeat(class_starts, np.diff(class_offsets))
        for start, end in pairwise(arrays.run_offsets(cells)):
            cell_slice = slice(bags.offsets[start], bags.offsets[end])
            cell_bags = ShingleBags(
                bags.shingles[cell_slice],
                bags.weights[cell_slice],
                bags.offsets[start : end + 1] - cell_slice.start,
            )
            _merge_linked_classes(
                cell_bags,
                labels[start:end],
                is_probe[start:end],
                similarity.threshold - _ROUNDING_MARGIN,
            )
        merged_idx = class_starts[labels[class_starts] != class_starts]
        yield pa.record_batch(
            {
                "high": batch["label"].take(merged_idx),
                "low": batch["label"].take(labels[merged_idx]),
            }
        )


def _merge_linked_classes(
    bags: ShingleBags, labels: np.ndarray, is_probe: np.ndarray, threshold: float
) -> None:
    """Compare each probe with all non-probe rows and merge matching classes in place under the smaller label.

    If ``p`` and ``q`` are the fractions of two bags' weights on shared shingles, their similarity is at most
    ``pq / (p + q - pq)``. Exact similarity is only computed for pairs that pass this bound and are not yet connected.
    """
    _, shingle_ids = np.unique(bags.shingles, return_inverse=True)
    starts = bags.offsets[:-1]
    totals = np.add.reduceat(bags.weights, starts)
    for probe in np.flatnonzero(is_probe):
        probe_slice = slice(*bags.offsets[probe : probe + 2])
        probe_weights = np.bincount(
            shingle_ids[probe_slice], bags.weights[probe_slice], len(shingle_ids)
        )[shingle_ids]
        p = np.add.reduceat(probe_weights, starts) / totals[probe]
        q = np.add.reduceat(bags.weights * (probe_weights > 0), starts) / totals
        for candidate in np.flatnonzero(
            ~is_probe & (p * q >= threshold * (p + q - p * q)) & (p > 0)
        ):
            low, high = sorted((labels[probe], labels[candidate]))
            if low == high:
                continue
            shared_idx = starts[candidate] + np.flatnonzero(
                probe_weights[slice(*bags.offsets[candidate : candidate + 2])]
            )
            if (
                probability_jaccard(
                    probe_weights[shared_idx],
                    bags.weights[shared_idx],
                    totals[probe],
                    totals[candidate],
                )
                >= threshold
            ):
                labels[labels == high] = low
