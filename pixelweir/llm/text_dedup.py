"""Near-duplicate detection using min-max hash LSH, with every match verified on the full shingle sets.

1. Documents with identical shingle sets are deduplicated, and the rest are assigned to one bucket per band.
2. Each bucket member is compared with the bucket's pivot (its smallest id). This connects a cluster of
   near-duplicates of any size with a linear number of comparisons.
3. If a bucket still spans several components, all cross-component pairs are prefiltered in bounded tiles, using a
   bound with no false negatives, and the remaining candidates are verified. Bucket sizes are therefore never capped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelweir.llm.batches import as_numpy, unpack_rows, with_text_fields
from pixelweir.llm.components import connected_components
from pixelweir.llm.minhash import MinMaxHasher, fold_parities, shingle_set
from pixelweir.llm.staging import Store, join_lookup, scratch_tables, materialize
from pixelweir.llm.tiles import group_by_tile, count_chunks


@dataclass(frozen=True)
class TextDedup:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` is the approximate LSH false negative rate for a pair exactly at the threshold; more similar pairs
    are missed far less often. Each task prefilters about 2 * ``chunk_rows`` documents at a time.

    A text with fewer than ``width`` words is a single shingle. Rows with null or blank text, or a null ``doc_id``,
    never match. Rows that share a ``doc_id`` are treated as one document, with the matches of all their texts.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    seed: int = 0
    chunk_rows: int = 256

    def __post_init__(self):
        if (
            self.width < 1
            or self.chunk_rows < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "width and chunk_rows must be positive, threshold in (0, 1] and miss_rate in (0, 1)"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

        ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is the one kept.
        Rows with a null ``doc_id`` have no component and are kept.
        """
        hasher = MinMaxHasher(self.width, self.threshold, self.miss_rate, self.seed)
        texts = docs.select(
            F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")
        )
        with scratch_tables(docs.sparkSession, "text-dedup") as store:
            signature_schema = "n_shingles long, digest binary, buckets array<long>"
            signatures = store(
                with_text_fields(texts, "text", hasher.sign, signature_schema).drop(
                    "text"
                )
            )
            valid_signatures = signatures.filter(
                "id is not null and digest is not null"
            )
            exact_dups = store(_link_exact_duplicates(valid_signatures))
            members = store(
                _get_bucket_members(
                    valid_signatures.join(exact_dups, ["id", "digest"], "left_anti")
                )
            )

            candidates = (
                texts.join(members.select("id").distinct(), "id", "left_semi")
                .dropna()
                .distinct()
            )
            candidates = store(
                with_text_fields(
                    candidates, "text", hasher.sketch, "n_shingles long, parity binary"
                )
            )
            pivot_pairs = members.filter("id != pivot").selectExpr(
                "pivot as low", "id as high"
            )
            edges = store(self._confirmed(pivot_pairs, candidates, store))
            cross_pairs = self._screened(
                members, candidates, connected_components(edges, store), store
            )
            edges = edges.union(self._confirmed(cross_pairs, candidates, store)).union(
                exact_dups.select("first", "id")
            )

            component_id = F.coalesce("component_id", "id")
            labelled = signatures.join(
                connected_components(edges, store), "id", "left"
            ).select(
                F.col("id").alias("doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
            return materialize(labelled, "text-components")

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return one document per component with all its columns, also deduplicating rows by id and text."""
        duplicate_ids = self.components(docs).filter("not kept").select("doc_id")
        packed = docs.select(
            F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("content")
        )
        window = Window.partitionBy("doc_id", "content").orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
        ranked = packed.join(duplicate_ids, "doc_id", "left_anti").withColumn(
            "repeat", F.row_number().over(window)
        )
        return unpack_rows(ranked.filter("repeat = 1"))

    def _ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def _confirmed(
        self, pairs: DataFrame, candidates: DataFrame, store: Store
    ) -> DataFrame:
        """Return the (``low``, ``high``) pairs whose Jaccard similarity on unhashed shingles meets the threshold."""
        width, (numerator, denominator) = self.width, self._ratio()

        @F.arrow_udf("boolean")
        def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            results = []
            for left_text, right_text in zip(left_texts, right_texts):
                left = shingle_set(left_text.as_py(), width)
                right = shingle_set(right_text.as_py(), width)
                overlap = len(left & right)
                results.append(
                    overlap > 0
                    and denominator * overlap
                    >= numerator * (len(left) + len(right) - overlap)
                )
            return pa.array(results, pa.bool_())

        def select_texts(side: str) -> DataFrame:
            return candidates.selectExpr(
                f"id as {side}", f"binary(text) as {side}_text"
            )

        with_low = join_lookup(
            store(pairs.distinct()), select_texts("low"), "low", spread_by="high"
        )
        return (
            with_low.join(select_texts("high"), "high")
            .filter(are_similar("low_text", "high_text"))
            .select("low", "high")
        )

    def _screened(
        self,
        members: DataFrame,
        candidates: DataFrame,
        components: DataFrame,
        store: Store,
    ) -> DataFrame:
        """Return the candidate pairs within each bucket that could still merge two components."""
        labelled = members.filter("size > 2 and id != pivot").join(
            components, "id", "left"
        )
        labelled = store(
            labelled.select(
                "bucket", "id", F.coalesce("component_id", "id").alias("group")
            )
        )
        chunk_counts = store(
            count_chunks(labelled, self.chunk_rows).filter("n_outside > 0")
        )
        with_counts = join_lookup(labelled, chunk_counts, "bucket", spread_by="id")
        tiles = group_by_tile(
            with_counts.join(candidates.drop("text"), "id"), spread_by="id"
        )
        ratio = self._ratio()
        return tiles.applyInArrow(
            lambda tile: _find_candidate_pairs(tile, *ratio), "low long, high long"
        )


def _link_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each exact duplicate to ``first``, the smallest id with the same shingle set."""
    groups = signatures.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicate_groups = groups.filter("first < last").drop("last")
    return (
        signatures.select("id", "digest")
        .join(duplicate_groups.hint("rebalance"), "digest")
        .filter("id != first")
    )


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's ``size`` and ``pivot`` (smallest id)."""
    members = signatures.select("id", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.count("*").alias("size")
    )
    # AQE only splits a skewed join key if both sides are shuffled solely for that join.
    return members.join(bucket_stats.filter("size > 1").hint("rebalance"), "bucket")


def _find_candidate_pairs(tile: pa.Table, numerator: int, denominator: int) -> pa.Table:
    """Return cross-component pairs whose sizes and parity sketches allow a similarity of numerator / denominator."""
    is_diagonal = tile["low_chunk"][0] == tile["high_chunk"][0]
    tile = tile.sort_by("n_shingles")
    ids, sizes, components, chunks = (
        as_numpy(tile[name]) for name in ("id", "n_shingles", "group", "chunk")
    )
    parities = tile["parity"].to_pylist()
    sketch_lengths = np.array([len(parity) for parity in parities])
    window_ends = np.searchsorted(sizes * numerator, sizes * denominator, side="right")
    pairs = [np.empty((2, 0), np.int64)]
    for length in np.unique(sketch_lengths).tolist():
        rows = np.flatnonzero(sketch_lengths == length)
        offset = rows[0]
        bits = fold_parities(parities[offset : window_ends[rows[-1]]], length)
        for row in rows[window_ends[rows] > rows + 1]:
            others = np.arange(row + 1, window_ends[row])
            others = others[
                (components[others] != components[row])
                & (is_diagonal | (chunks[others] != chunks[row]))
            ]
            hamming = np.bitwise_count(bits[others - offset] ^ bits[row - offset]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = hamming * (denominator + numerator) <= (
                denominator - numerator
            ) * (sizes[others] + sizes[row])
            if is_candidate.any():
                candidate_ids = ids[others[is_candidate]]
                pairs.append(
                    np.stack(
                        [
                            np.minimum(candidate_ids, ids[row]),
                            np.maximum(candidate_ids, ids[row]),
                        ]
                    )
                )
    low, high = np.concatenate(pairs, axis=1)
    return pa.table({"low": low, "high": high})
