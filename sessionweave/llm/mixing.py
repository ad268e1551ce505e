"""Mix sources to target weights and shard the result as a global shuffle would.

Each source's documents are sorted in a seeded order and repeated over epochs until the source reaches its target. That
sequence is split into equal-length blocks, and the block count is the source's exact quota. A binary tree over the
shards splits the quota vector: each node samples its left child's share from the multivariate hypergeometric
distribution, seeded by the node (following Sanders et al., "Efficient Parallel Random Sampling", 2018). Each shard can
therefore compute its disjoint range of every source in one root-to-leaf traversal, without coordinating with other
shards. A permutation maps those ranges to blocks, and the shard shuffles their documents locally.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.llm import arrays
from sessionweave.llm.frames import (
    WORD_PATTERN,
    doc_key,
    id_from_key,
    pack,
    text_or_empty,
    unpack,
)
from sessionweave.llm.runtime import prepare_workers
from sessionweave.operators.copies import collapse_duplicates, expand_duplicates
from sessionweave.operators.joins import lookup_join
from sessionweave.operators.scans import with_running_total
from sessionweave.scratch import materialize
from sessionweave.spark import get_shuffle_partitions

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000
"""One row per source is collected to the driver and broadcast, so exceeding this limit raises an error."""

# NumPy's hypergeometric sampler needs a population under one billion, so the block size grows to respect this limit.
_MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a mix.

    Attributes:
        share: Word count of the mix as a multiple of the total input word count.
        max_epochs: Maximum number of times a document can be sampled.
        block_words: Approximate number of words from one source that are assigned to a shard as a unit.
        shard_words: Approximate maximum number of words per shard.
        min_shards: Minimum number of shards.
        seed: Random seed for document sampling, shard assignment and ordering.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_words: int = 20_000_000
    min_shards: int = 256
    seed: int = 0


DEFAULT_MIX_SETTINGS = MixSettings()


class Mix:
    """A deterministic sampling plan for documents with ``doc_id``, ``text`` and ``source`` columns.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the list of all sources in code
    point order, nulls last. Sources without a weight are excluded. Documents are never split, so a source deviates from
    its target by at most half a document.

    Null is treated as a distinct source. Null text has zero words, and documents with zero words are never sampled.
    Duplicate rows (same id, text and source) are all counted and are sampled together.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights | Callable[[Sequence[Source]], Weights],
        settings: MixSettings = DEFAULT_MIX_SETTINGS,
    ):
        prepare_workers(docs.sparkSession)
        self._docs, self._settings = docs, settings
        word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
        doc_sizes = materialize(
            collapse_duplicates(
                docs.select(
                    doc_key().alias("doc"), _source_column(), word_count.alias("size")
                )
            ),
            "sizes",
        )
        source_plan = _plan_sources(doc_sizes, weights, settings)
        broadcast_plan = F.broadcast(docs.sparkSession.createDataFrame(source_plan))
        self._sized = doc_sizes.join(
            broadcast_plan, F.col("source").eqNullSafe(F.col("name"))
        )
        self._quotas = source_plan["n_blocks"].to_numpy()
        self.n_shards = max(
            settings.min_shards,
            math.ceil(sum(source_plan["target"].to_pylist()) / settings.shard_words),
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target``, sampled word count (``taken``),
        ``source`` and the ``shards`` its copies are assigned to."""
        doc_shards = (
            self._draws()
            .groupBy("doc", "source")
            .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
        )
        shards = F.coalesce("shards", F.array().cast("array<int>"))
        return expand_duplicates(
            lookup_join(self._sized, doc_shards, ["doc", "source"], "left"),
            spread_by=["doc"],
        ).select(
            id_from_key(F.col("doc")).alias("doc_id"),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shards)).alias("taken"),
            "source",
            shards.alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy with its ``shard`` and ``epoch``, overwriting input columns with those names.

        Each partition contains complete, contiguous shards, and rows are shuffled within each shard.
        """
        sampled = lookup_join(
            pack(self._docs, doc=doc_key(), source=_source_column()),
            self._draws(),
            ["doc", "source"],
        )
        n_partitions = min(self.n_shards, get_shuffle_partitions(sampled.sparkSession))
        shuffled = sampled.repartitionById(
            n_partitions, F.col("shard") % n_partitions
        ).sortWithinPartitions(
            "shard", F.xxhash64(F.lit(self._settings.seed), "epoch", "doc", "source")
        )
        return unpack(shuffled, shard=F.col("shard"), epoch=F.col("epoch"))

    def _draws(self) -> DataFrame:
        """Return ``doc``, ``source``, ``epoch`` and ``shard`` for each copy whose midpoint is below the target."""
        spark = self._docs.sparkSession
        settings = self._settings
        sort_hash = F.xxhash64(F.lit(settings.seed), "doc")
        keyed_docs = self._sized.filter(F.col("size") > 0).withColumns(
            {
                "place": F.struct(sort_hash, "doc"),
                "words": F.col("size") * F.col("n_copies"),
            }
        )
        slice_id = F.floor(sort_hash / 2.0**64 * F.col("n_slices"))
        midpoint = (
            F.col("epoch") * F.col("source_size")
            + F.col("running_total")
            - F.col("words") / 2
        )
        copies = (
            with_running_total(keyed_docs, ["number"], slice_id, "place", "words")
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(settings.max_epochs - 1)))
            )
            .filter(midpoint < F.col("target"))
            .withColumn(
                "block",
                F.floor(F.try_divide(midpoint, F.col("target")) * F.col("n_blocks")),
            )
        )
        assign_blocks = partial(
            _assign_blocks_to_shards,
            quotas=self._quotas,
            n_shards=self.n_shards,
            seed=settings.seed,
        )
        blocks = spark.range(self.n_shards).mapInArrow(
            assign_blocks, "number bigint, block bigint, shard int"
        )
        return lookup_join(copies, blocks.hint("merge"), ["number", "block"]).select(
            "doc", "source", "epoch", "shard"
        )


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    exact_weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(exact_weights)
    for source_idx in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: sizes[i] / exact_weights[i],
    ):
        targets[source_idx] = min(
            total * exact_weights[source_idx] / remaining_weight,
            Fraction(max_epochs * sizes[source_idx]),
        )
        total = total - targets[source_idx]
        remaining_weight = remaining_weight - exact_weights[source_idx]
    return targets


def shard_ranges(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's first sample index and sample count per source. Shard sizes differ by at most one block."""
    total_blocks = int(quotas.sum())
    low = 0
    high = n_shards
    starts = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1 and counts.any():
        mid = (low + high) // 2
        n_left = total_blocks * mid // n_shards - total_blocks * low // n_shards
        left_counts = np.random.default_rng(
            [seed % 2**64, low, high]
        ).multivariate_hypergeometric(counts, n_left)
        if shard < mid:
            high, counts = mid, left_counts
        else:
            low = mid
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def _source_column() -> Column:
    return F.make_valid_utf8(F.col("source").cast("string")).alias("source")


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    settings: MixSettings,
) -> pa.Table:
    """Compute each source's word target, block quota and slice count (the square root of its document count)."""
    word_count = F.sum(F.col("size") * F.col("n_copies"))
    source_totals = doc_sizes.groupBy("source").agg(
        word_count.alias("words"), F.count("*").alias("n_docs")
    )
    sources = sorted(
        source_totals.take(MAX_SOURCES + 1),
        key=lambda row: (row.source is None, row.source),
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    names = [row.source for row in sources]
    sizes = [row.words for row in sources]
    source_weights = weights(names) if callable(weights) else weights
    total_words = Fraction(settings.share) * sum(sizes)
    targets = allocate_capped_targets(
        sizes,
        [source_weights.get(name, 0) for name in names],
        total_words,
        settings.max_epochs,
    )
    block_words = max(settings.block_words, total_words / _MAX_BLOCKS)
    int_columns = {
        "number": range(len(names)),
        "source_size": sizes,
        "n_blocks": [math.ceil(target / block_words) for target in targets],
        "n_slices": [math.isqrt(row.n_docs) for row in sources],
    }
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "target": pa.array(map(float, targets), pa.float64()),
        }
        | {name: pa.array(values, pa.int64()) for name, values in int_columns.items()}
    )


def _assign_blocks_to_shards(
    batches: Iterable[pa.RecordBatch], quotas: np.ndarray, n_shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each input shard's blocks. Sample ``i`` of a source maps to block ``(stride * i + shift) mod quota``."""
    moduli = np.maximum(quotas, 1)
    stride, shift = (
        np.random.default_rng(seed % 2**64).integers(2**62, size=(2, len(quotas)))
        % moduli
    )
    while (has_common_factor := np.gcd(stride, moduli) > 1).any():
        stride += has_common_factor
    for batch in batches:
        for shard in batch["id"].to_pylist():
            starts, counts = shard_ranges(quotas, n_shards, shard, seed)
            source_idx, sample_offset = arrays.expand_counts(counts)
            blocks = (
                stride[source_idx] * (starts[source_idx] + sample_offset)
                + shift[source_idx]
            ) % moduli[source_idx]
            yield pa.record_batch(
                {
                    "number": source_idx,
                    "block": blocks,
                    "shard": np.full(len(source_idx), shard, np.int32),
                }
            )
