"""Embedding deduplication, using compact binary codes to select candidate pairs for exact cosine similarity.

1. Deduplicate identical vectors and count matches within large cliques without pairwise comparisons. Encode all
   vectors and shuffle only the codes into one locality-sensitive hashing (LSH) bucket per band.
2. Split buckets into size-limited tiles. Keep a candidate pair if the upper confidence bound of its estimated
   similarity meets the threshold and it is not already covered by a clique or an earlier band.
3. Fetch the candidate vectors once per tile and compare them exactly. Each tile returns a match count and one edge
   per vector, so the pairs in a large cluster are never materialized as rows.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.arrays import to_matrix
from pixelweir.llm.batches import ddl_to_arrow_schema, as_numpy, map_groups, with_fields
from pixelweir.llm.cliques import assign_clique_ids, find_dense_centroids
from pixelweir.llm.components import connected_components, find_local_components
from pixelweir.llm.rotation_codes import (
    LshBands,
    RotationCoder,
    rescale_rows,
    iter_unit_vectors_by_dim,
)
from pixelweir.llm.staging import Store, join_lookup, scratch_tables, materialize
from pixelweir.llm.tiles import TILE_COLUMNS, group_by_tile, count_chunks

_CODE_FIELDS = "code binary, factors array<float>, band_keys array<long>, group long"
_KEY_FIELD = "key struct<first: long, second: long>"
_BUCKET_FIELD = "bucket struct<dims: int, band: int, bits: long>"
_CANDIDATE_FIELDS = f"{_BUCKET_FIELD}, low_chunk long, high_chunk long, {_KEY_FIELD}, place long, partners binary"
_LINKED_FIELDS = f"{_KEY_FIELD}, id long, root long, n_links long"


@dataclass(frozen=True)
class EmbeddingDedup:
    """Match vectors whose double-precision cosine similarity is at least ``threshold``, with no false positives.

    A pair exactly at the threshold is missed with a probability of about ``miss_rate``, regardless of table size.
    Band width grows with the table to keep about ``bucket_rows`` vectors per bucket, and the number of bands grows
    to maintain recall. Each task compares about twice ``chunk_rows`` vectors at a time.

    A vector never matches if it is null, empty or zero, contains a null or non-finite element, or has no ``vec_id``.
    Vectors of different dimensions never match. Duplicate rows count as matches of each other, and rows that
    share a ``vec_id`` belong to the same component.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-6
    seed: int = 0
    bucket_rows: int = 128
    chunk_rows: int = 512

    def __post_init__(self):
        if (
            min(self.bucket_rows, self.chunk_rows) < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "row counts must be positive, threshold in (0, 1] and miss_rate in (0, 1)"
            )

    def components(self, vectors_df: DataFrame) -> DataFrame:
        """Return only ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

        ``n_links`` is the number of matches. ``component_id`` is the smallest ``vec_id`` in the connected component,
        and that vector is the one kept. A row with a null ``vec_id`` has no component and is kept.
        """
        keyed_df = _with_vector_key(vectors_df)
        with scratch_tables(vectors_df.sparkSession, "embedding-dedup") as checkpoint:
            records_df = checkpoint(keyed_df.select("id", "key"))
            groups = keyed_df.filter("key is not null").groupBy("key", "vector")
            distinct_df = checkpoint(
                groups.agg(F.min("id").alias("id"), F.count("*").alias("weight"))
            )
            matches_df = checkpoint(self._linked(distinct_df, checkpoint))

            exact_matches_df = distinct_df.filter("weight > 1").selectExpr(
                "key", "id", "weight - 1 as n_links"
            )
            match_counts = exact_matches_df.unionByName(
                matches_df.drop("root")
            ).groupBy("key")
            match_counts = checkpoint(
                match_counts.agg(
                    F.min("id").alias("first"), F.sum("n_links").alias("n_links")
                )
            )
            records_df = checkpoint(
                join_lookup(
                    records_df, match_counts, "key", spread_by="id", how="left"
                ).drop("key")
            )
            edges_df = matches_df.select("id", "root").union(
                records_df.select("id", "first")
            )

            component_id = F.coalesce("component_id", "id")
            components_df = records_df.join(
                connected_components(edges_df, checkpoint), "id", "left"
            ).select(
                F.col("id").alias("vec_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
            return materialize(components_df, "embedding-components")

    def _linked(self, distinct_df: DataFrame, checkpoint: Store) -> DataFrame:
        """Return each vector's match count and smallest connected ID for every tile or clique where it has matches."""
        band_width = math.ceil(
            math.log2(max(2, distinct_df.count() / self.bucket_rows))
        )
        search = _SimilaritySearch(
            self.threshold,
            self.miss_rate,
            self.seed,
            band_width,
            find_dense_centroids(distinct_df, self.seed),
        )
        encode_udf = F.arrow_udf(lambda vectors: search.encode(vectors), _CODE_FIELDS)
        encoded_df = with_fields(
            distinct_df, encode_udf("vector"), search.code_schema.names
        )
        encoded_df = checkpoint(
            encoded_df.withColumn("dims", F.size("vector")).drop("vector")
        )

        bands_df = encoded_df.select(
            "*", F.posexplode("band_keys").alias("band", "bits")
        )
        bands_df = bands_df.select(
            F.struct("dims", "band", "bits").alias("bucket"),
            "key",
            "group",
            "code",
            "factors",
        )
        chunk_counts_df = checkpoint(
            count_chunks(bands_df, self.chunk_rows).filter(
                "n_inside > 0 or n_outside > 1"
            )
        )
        joined_df = join_lookup(
            bands_df, chunk_counts_df, "bucket", spread_by="key", how="left"
        )
        tiles = group_by_tile(
            joined_df.fillna({"n_inside": 0, "n_outside": 1}), spread_by="key"
        )
        candidates_df = map_groups(tiles, search.screen, _CANDIDATE_FIELDS)
        verified_df = map_groups(
            candidates_df.join(distinct_df, "key").groupBy(*TILE_COLUMNS),
            search.confirm,
            _LINKED_FIELDS,
        )

        clique_members_df = encoded_df.filter("group is not null")
        clique_totals_df = checkpoint(
            clique_members_df.groupBy("group").agg(
                F.min("id").alias("root"), F.sum("weight").alias("total")
            )
        )
        clique_matches_df = join_lookup(
            clique_members_df, clique_totals_df, "group", spread_by="key"
        )
        return verified_df.union(
            clique_matches_df.selectExpr(
                "key", "id", "root", "total - weight as n_links"
            )
        )


def _with_vector_key(vectors_df: DataFrame) -> DataFrame:
    """Return ``id``, ``vector`` and ``key``, a 128-bit hash of the vector that is null for rows that cannot match."""
    vector_type = (
        "array<float>"
        if vectors_df.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    is_valid_expr = """id is not null and size(array_compact(vector)) = size(vector)
        and greatest(abs(array_max(vector)), abs(array_min(vector))) between 4.9e-324d and 1.7976931348623157e308d"""
    key_expr = "named_struct('first', xxhash64(vector), 'second', xxhash64(1, vector))"
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) as id", f"cast(embedding as {vector_type}) as vector"
    )
    return typed_df.withColumn("key", F.expr(f"if({is_valid_expr}, {key_expr}, null)"))


class _SimilaritySearch:
    """Executor-side search steps. The miss rate is split evenly between LSH banding and the confidence bound."""

    def __init__(
        self,
        threshold: float,
        miss_rate: float,
        seed: int,
        band_width: int,
        centroids: dict[int, np.ndarray],
    ):
        self.code_schema = ddl_to_arrow_schema(_CODE_FIELDS)
        self._threshold = threshold
        self._seed = seed
        self._centres = centroids
        self._bands = LshBands(band_width, threshold, miss_rate / 2, seed)
        self._n_deviations = -NormalDist().inv_cdf(miss_rate / 2)
        self._coders: dict[int, RotationCoder] = {}

    def encode(self, vectors: pa.Array) -> pa.Array:
        encoded_rows = [None] * len(vectors)
        for row_indices, unit_vectors in iter_unit_vectors_by_dim(vectors):
            codes, factors = self._coder(unit_vectors.shape[1]).encode(unit_vectors)
            band_keys = self._bands.keys(np.unpackbits(codes, axis=1))
            clique_ids = assign_clique_ids(unit_vectors, self._centres, self._threshold)
            for row_idx, *values in zip(
                row_indices,
                map(bytes, codes),
                factors.astype(np.float32),
                band_keys,
                clique_ids,
            ):
                encoded_rows[row_idx] = tuple(values)
        return pa.array(encoded_rows, pa.struct(self.code_schema))

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows that need an exact comparison, each with its position and a bitmap of candidate positions."""
        # Sort by key so that positions are deterministic across task retries, regardless of input order.
        tile = tile.take(
            np.lexsort([as_numpy(key_field) for key_field in tile["key"].flatten()])
        )
        bucket = tile["bucket"][0].as_py()
        chunk_ids = as_numpy(tile["chunk"])
        coder = self._coder(bucket["dims"])
        codes = np.frombuffer(b"".join(as_numpy(tile["code"])), np.uint8).reshape(
            len(tile), -1
        )
        bits = np.unpackbits(codes, axis=1)
        factors = to_matrix(tile["factors"])
        low_idx, high_idx = (
            np.flatnonzero(chunk_ids == tile[chunk_col][0].as_py())
            for chunk_col in ("low_chunk", "high_chunk")
        )
        low_vectors, low_variances = coder.decode(bits[low_idx], factors[low_idx], 0)
        high_vectors, high_variances = coder.decode(
            bits[high_idx], factors[high_idx], 1
        )
        margins = self._n_deviations * coder.deviations(
            low_variances, high_variances, self._threshold
        )
        left, right = np.nonzero(
            low_vectors @ high_vectors.T + margins >= self._threshold
        )
        left, right = low_idx[left], high_idx[right]

        clique_ids = as_numpy(tile["group"].fill_null(-1))
        keep_mask = (chunk_ids[left] != chunk_ids[right]) | (left < right)
        keep_mask &= (clique_ids[left] != clique_ids[right]) | (clique_ids[left] < 0)
        left, right = left[keep_mask], right[keep_mask]
        for band_keys in (
            self._bands.keys(bits).T[: bucket["band"]] if len(left) else ()
        ):
            is_new_pair = band_keys[left] != band_keys[right]
            left = left[is_new_pair]
            right = right[is_new_pair]

        candidate_idx, positions = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        adjacency = np.zeros((len(candidate_idx), len(candidate_idx)), bool)
        adjacency[positions[: len(left)], positions[len(left) :]] = True
        bitmaps = pa.array(map(bytes, np.packbits(adjacency, axis=1)), pa.binary())
        candidates = tile.select([*TILE_COLUMNS, "key"]).take(candidate_idx)
        return candidates.append_column(
            "place", pa.array(np.arange(len(candidate_idx)))
        ).append_column("partners", bitmaps)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidates by exact cosine similarity and return each matched row's match count and tile-local root."""
        tile = tile.sort_by("id")
        bitmaps = np.frombuffer(b"".join(as_numpy(tile["partners"])), np.uint8).reshape(
            len(tile), -1
        )
        adjacency = np.unpackbits(bitmaps, axis=1)[:, as_numpy(tile["place"])].astype(
            bool
        )
        vectors = rescale_rows(to_matrix(tile["vector"]))
        squared_norms = (vectors * vectors).sum(axis=1)
        for row_idx in np.flatnonzero(adjacency.any(axis=1)):
            candidate_idx = np.flatnonzero(adjacency[row_idx])
            cosines = (vectors[candidate_idx] * vectors[row_idx]).sum(axis=1) / np.sqrt(
                squared_norms[candidate_idx] * squared_norms[row_idx]
            )
            adjacency[row_idx, candidate_idx] = cosines >= self._threshold
        n_links = (adjacency | adjacency.T) @ as_numpy(tile["weight"])
        roots = tile["id"].take(
            find_local_components(len(tile), *np.nonzero(adjacency))
        )
        return pa.table(
            {"key": tile["key"], "id": tile["id"], "root": roots, "n_links": n_links}
        ).filter(n_links > 0)

    def _coder(self, dims: int) -> RotationCoder:
        if dims not in self._coders:
            self._coders[dims] = RotationCoder(dims, self._seed)
        return self._coders[dims]
