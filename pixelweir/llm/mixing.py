"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

If a source's target is 1.3 times its size, each of its documents has an expected copy count of 1.3. The fractional
mass, measured in words, is transferred between pairs of documents until one has an integer count. Each transfer
preserves the total and every expectation, so a source deviates from its target by less than one document. Rounding
runs as a tree reduction per source: each node rounds all but one of its documents and passes that one to its parent.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelweir.llm.batches import unpack_rows
from pixelweir.llm.staging import join_lookup, materialize
from pixelweir.llm.words import WORD_PATTERN
from pixelweir.operators.ordering import with_running_totals


class SourceMix:
    """Compute how many copies of each row in ``docs`` (``doc_id``, ``text``, ``source``) to sample.

    The word budget, ``volume`` times the total word count, is allocated in proportion to the ``weight`` of each
    ``source`` in ``weights``. Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed to the other sources. The result depends only on the input rows and ``seed``. No task holds more
    than about ``fan_in`` documents, regardless of source size.

    Null is treated as a regular source. Sources with no positive weight or no words are excluded. A null or empty
    text has size 0 and is rounded independently. Duplicate rows (null-safe equal on all three columns) are rounded
    together and get the same copy count. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        volume: float = 1.0,
        max_copies: int = 2,
        seed: int = 0,
        fan_in: int = 256,
    ):
        if fan_in < 2 or volume < 0 or max_copies < 1:
            raise ValueError(
                "fan_in must be at least 2, volume at least 0 and max_copies at least 1"
            )
        word_count = F.regexp_count(
            F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
        ).cast("long")
        self._docs = docs
        self._sizes = materialize(
            docs.select("doc_id", *_document_join_keys(), word_count.alias("size")),
            "mix-sizes",
        )
        self._targets = materialize(
            _targets(self._sizes, weights, volume, max_copies), "mix-targets"
        )
        self._copies = _round_copy_counts(self._sizes, self._targets, seed, fan_in)

    def plan(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each input row."""
        sizes_with_copies = self._sizes.join(self._copies, ["group", "unit"])
        return join_lookup(
            sizes_with_copies, self._targets, "group", spread_by="unit"
        ).select("doc_id", "group.source", "size", "source_size", "target", "copies")

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row repeated by its copy count, with all columns unchanged."""
        rows = self._docs.select(F.struct("*").alias("row"), *_document_join_keys())
        sampled = rows.join(self._copies.filter("copies > 0"), ["group", "unit"])
        return unpack_rows(
            sampled.select("row", F.explode(F.sequence(F.lit(1), "copies")))
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last.

    Sources are numbered per range partition, so this scales to high cardinalities such as one source per web host.
    """
    partitioned = (
        docs.select("source").distinct().repartitionByRange(F.asc_nulls_last("source"))
    )
    # Range boundaries are sampled, so materialize the partitions before two branches of the plan depend on them.
    partitioned = materialize(
        partitioned.selectExpr(
            "source", "0 as corpus", "spark_partition_id() as block"
        ),
        "mix-ranges",
    )
    numbered = with_running_totals(
        partitioned, ["corpus"], ["source nulls last"], place="1"
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") - 1) % len(cycle)
    ]
    return numbered.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("group")


def _document_join_keys() -> list[Column]:
    return [_source_join_key(), F.xxhash64("doc_id", "text").alias("unit")]


def _targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute target word counts by water-filling, redistributing the excess from capped sources to uncapped ones."""
    totals = sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        totals.join(source_weights, "group", "left").fillna(0.0, "weight"),
        "mix-sources",
    )
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= size * max_copies
        remaining_budget = F.sum(size) * volume - F.sum(
            F.when(is_capped, size * max_copies).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, size * float(max_copies))
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _round_copy_counts(
    sizes: DataFrame, targets: DataFrame, seed: int, fan_in: int
) -> DataFrame:
    """Return ``group``, ``unit`` and integer ``copies``, making one pass per tree level over the unrounded rows."""
    units = sizes.groupBy("group", "unit").agg(F.sum("size").alias("size"))
    pending = join_lookup(units, targets, "group", spread_by="unit").select(
        "group",
        "unit",
        "size",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("copies"),
        F.pmod("unit", F.ceil(F.col("n_docs") / fan_in)).alias("node"),
    )
    is_integer = F.col("copies") == F.floor("copies")
    max_source_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    rounded_levels = []
    while fan_in ** len(rounded_levels) < max_source_docs:
        with_draws = pending.withColumn(
            "coin", _deterministic_uniform(seed, len(rounded_levels))
        )
        level_df = materialize(
            with_draws.groupBy("group", "node").applyInArrow(
                _round_node, with_draws.schema
            ),
            "mix-level",
        )
        rounded_levels.append(level_df.filter(is_integer))
        pending = level_df.filter(~is_integer).withColumn(
            "node", F.expr(f"node div {fan_in}")
        )
    rounded_levels.append(
        pending.withColumn(
            "copies",
            F.floor(
                F.col("copies") + _deterministic_uniform(seed, len(rounded_levels))
            ),
        )
    )
    return reduce(
        DataFrame.union,
        (
            df.selectExpr("group", "unit", "int(copies) as copies")
            for df in rounded_levels
        ),
    )


def _deterministic_uniform(seed: int, level: int) -> Column:
    """Return a hash-based uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.lit(level), "unit"), 24
    ) / float(1 << 40)


def _round_node(node: pa.Table) -> pa.Table:
    """Round a node's documents largest first, so the unrounded one, and thus the source's error, tends to be small."""
    node = node.sort_by([("size", "descending"), ("unit", "ascending")])
    fractional_parts, integer_parts = np.modf(node["copies"].to_numpy())
    rounded = pivotal_round(
        fractional_parts.tolist(), node["size"].to_pylist(), node["coin"].to_pylist()
    )
    return node.set_column(
        node.schema.get_field_index("copies"),
        "copies",
        pa.array(integer_parts + rounded),
    )


def pivotal_round(
    probs: Sequence[float], sizes: Sequence[int], random_draws: Sequence[float]
) -> list[float]:
    """Round all but at most one of ``probs`` to 0 or 1, preserving each expectation and the size-weighted sum."""
    probs, pivot = list(probs), None
    for current, (size, draw) in enumerate(zip(sizes, random_draws)):
        if size == 0:
            probs[current] = float(draw < probs[current])
        if not 0 < probs[current] < 1:
            continue
        if pivot is None:
            pivot = current
            continue
        max_increase = min((1 - probs[pivot]) * sizes[pivot], probs[current] * size)
        max_decrease = min(probs[pivot] * sizes[pivot], (1 - probs[current]) * size)
        recipient, donor = (
            (pivot, current)
            if draw * (max_increase + max_decrease) < max_decrease
            else (current, pivot)
        )
        mass = probs[pivot] * sizes[pivot] + probs[current] * size
        probs[recipient] = min(1.0, mass / sizes[recipient])
        probs[donor] = min(1.0, max(0.0, (mass - sizes[recipient]) / sizes[donor]))
        pivot = next(
            (index for index in (recipient, donor) if 0 < probs[index] < 1), None
        )
    return probs
