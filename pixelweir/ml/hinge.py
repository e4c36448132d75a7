"""One-vs-one linear support vector machines, fitted for all class pairs together.

For each pair this minimizes ``|w|^2 / 2 + C * sum(max(0, 1 - y * (w.x + b)))``, with y = +1 for the first
class. Spark ML's ``LinearSVC`` solves the same problem, but one pair at a time and in hundreds of passes over
the data. This solver needs about ten passes, shared by all pairs.

Each pair is first solved in a task on a bounded sample of its rows. Adding rows can only raise the objective, so the
sample's optimum is a lower bound, and one full pass measures each solution's gap to it. Further passes refine the
solutions whose gap is too large. Each refinement step computes the loss and gradient from all rows, and estimates
the curvature from a bounded sample of rows near the margin. This lets a single task run the dozens of Newton steps
that would otherwise cost two passes each.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.functions.arrays import iter_chunks, to_lists, to_matrix
from pixelweir.ml import newton
from pixelweir.ml.classes import encode_class_index
from pixelweir.ml.hashing import splitmix64
from pixelweir.options import SEED
from pixelweir.session import cached

INITIAL_ROWS_PER_CLASS = 16_384

# A step shuffles at most about this many rows per pair, so with many classes the pairs are processed in batches.
_ROWS_PER_STEP = 16_384
_PAIRS_AT_ONCE = 64
_TASKS_PER_PARTIAL_SUM = 128
# Feature mapping allocates intermediate arrays several times the input size, so rows are mapped in chunks.
_ROWS_PER_CHUNK = 2048
_PAIR_VALUES_SCHEMA = "pair_no int, values array<double>"
_SERIALIZED_SUM_SCHEMA = "pair_no int, sum binary"
_BLOCK_COLUMNS = ["label", "width", "block", "places"]

Pair = tuple[int, int]
FeatureMap = Callable[[np.ndarray], np.ndarray]
# A label, a matrix of rows (x, 1) with that label, and the hash of each row.
Block = tuple[int, np.ndarray, np.ndarray]
# Maps row hashes to the number of rows with each hash.
DuplicateCounter = Callable[[np.ndarray], np.ndarray]


def get_class_pairs(labels: list[int]) -> list[Pair]:
    return list(combinations(labels, 2))


def fit_pairs(
    rows: DataFrame,
    label_counts: dict[int, int],
    c: float,
    feature_map: FeatureMap = np.asarray,
    start_rows: int = INITIAL_ROWS_PER_CLASS,
    seed: int = SEED,
) -> np.ndarray:
    """Fit an SVM for each pair in ``get_class_pairs`` and return its weights followed by its intercept.

    ``rows`` must have a ``label`` column and a ``features`` array. ``feature_map`` maps a feature matrix to the inputs x.
    """
    pairs = get_class_pairs(list(label_counts))
    solutions = _solve_in_tasks(
        _sample_per_class(rows, label_counts, start_rows, seed),
        list(label_counts),
        c,
        feature_map,
    )
    if len(solutions) < len(pairs):
        # Sampling can miss classes made of a few heavily duplicated vectors. Initialize the missing pairs to zero.
        n_features = feature_map(np.array([rows.first().features])).shape[1]
        solutions = (
            dict.fromkeys(range(len(pairs)), np.zeros(n_features + 2)) | solutions
        )
    initial_solutions = np.array([solutions[pair_no] for pair_no in range(len(pairs))])
    weights = initial_solutions[:, :-1]
    lower_bounds = initial_solutions[:, -1]

    def compute_loss(pair_no: int, signed: np.ndarray) -> np.ndarray:
        return np.array([newton.compute_final_loss(signed, weights[pair_no])])

    objectives = (
        newton.compute_l2_penalty(weights)
        + c
        * _collect_per_pair(_sum_per_pair(rows, pairs, compute_loss, feature_map))[:, 0]
    )
    unconverged = np.flatnonzero(objectives > (1 + newton.TOLERANCE) * lower_bounds)
    if len(unconverged):
        count_duplicates = _build_duplicate_counter(rows)
        with cached(
            _serialize_blocks(rows, feature_map), StorageLevel.DISK_ONLY
        ) as blocks_df:
            # Every task emits partial sums for each pair on every pass, so use at most one partition per core.
            coalesced_df = blocks_df.coalesce(
                rows.sparkSession.sparkContext.defaultParallelism
            )
            for pair_batch in np.split(
                unconverged, range(_PAIRS_AT_ONCE, len(unconverged), _PAIRS_AT_ONCE)
            ):
                weights[pair_batch] = _refine(
                    coalesced_df,
                    [pairs[pair_no] for pair_no in pair_batch],
                    weights[pair_batch],
                    c,
                    count_duplicates,
                    seed,
                )
    return weights


def compute_pair_objectives(
    rows: DataFrame, labels: list[int], weights: np.ndarray, c: float
) -> DataFrame:
    """Return the row count, weights, intercept and unsmoothed objective for each pair of labels."""
    pairs = get_class_pairs(labels)

    def compute_count_and_loss(pair_no: int, signed: np.ndarray) -> np.ndarray:
        return np.array(
            [len(signed), np.maximum(1 - signed @ weights[pair_no], 0).sum()]
        )

    label_a, label_b = np.int32(pairs).T
    solutions = pa.table(
        {
            "pair_no": np.arange(len(pairs), dtype=np.int32),
            "label_a": label_a,
            "label_b": label_b,
            "weights": to_lists(weights[:, :-1]),
            "intercept": weights[:, -1],
            "penalty": newton.compute_l2_penalty(weights),
        }
    )
    sums_df = _sum_per_pair(rows, pairs, compute_count_and_loss)
    return sums_df.join(
        rows.sparkSession.createDataFrame(solutions), "pair_no"
    ).selectExpr(
        "label_a",
        "label_b",
        "bigint(rint(values[0])) as n_rows",
        "weights",
        "intercept",
        f"penalty + double({c}) * values[1] as objective",
    )


def _sample_per_class(
    rows: DataFrame, label_counts: dict[int, int], start_rows: int, seed: int
) -> DataFrame:
    """Sample about ``start_rows`` rows per class by content hash, collapsing duplicates into a ``copies`` count."""
    fractions = F.lit([start_rows / n_rows for n_rows in label_counts.values()])
    row_hash = F.xxhash64(F.lit(seed), "label", "features").alias("place")
    return (
        rows.select(
            "label",
            "features",
            row_hash,
            encode_class_index(list(label_counts)).cast("int").alias("class_no"),
        )
        .filter(F.col("place") / 2.0**64 + 0.5 <= F.get(fractions, "class_no"))
        .groupBy("label", "features", "place", "class_no")
        .agg(F.least(F.count("*"), F.lit(start_rows)).alias("copies"))
    )


def _solve_in_tasks(
    sample_df: DataFrame, labels: list[int], c: float, feature_map: FeatureMap
) -> dict[int, np.ndarray]:
    """Solve each pair that has sampled rows, returning its solution followed by its objective on the sample."""
    pairs = get_class_pairs(labels)

    def solve_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_no, signed, copies = _build_signed_sample(batches, feature_map, pairs)

        def compute_step(weights: np.ndarray, width: float) -> np.ndarray:
            derivatives = newton.compute_gradient_and_hessian(
                signed, weights[0], width, copies
            )
            return newton.compute_newton_step(weights[0], derivatives, c)[None]

        def evaluate_step(
            weights: np.ndarray, steps: np.ndarray, width: float
        ) -> np.ndarray:
            return newton.losses_along(signed, weights[0], steps[0], width, copies)[
                None
            ]

        solution = newton.minimize_locally(
            np.zeros((1, signed.shape[1])),
            c,
            newton.BAND_WIDTHS,
            compute_step,
            evaluate_step,
        )
        objective = newton.compute_l2_penalty(
            solution[0]
        ) + c * newton.compute_final_loss(signed, solution[0], copies)
        yield _build_pair_batch(pair_no, np.append(solution[0], objective))

    n_partitions = min(
        len(pairs), sample_df.sparkSession.sparkContext.defaultParallelism
    )
    solutions = (
        sample_df.selectExpr(
            "*",
            f"explode(array_remove(sequence(0, {len(labels) - 1}), class_no)) as other",
        )
        .selectExpr(
            "*",
            "bigint(least(class_no, other)) as low",
            "greatest(class_no, other) as high",
        )
        .selectExpr(
            "*", f"int(low * ({2 * len(labels) - 3} - low) div 2 + high - 1) as pair_no"
        )
        .repartitionById(n_partitions, "pair_no")
        .sortWithinPartitions("pair_no", "place")
        .groupBy("pair_no")
        .applyInArrow(solve_pair, _PAIR_VALUES_SCHEMA)
        .toArrow()
    )
    return dict(zip(solutions["pair_no"].to_pylist(), solutions["values"].to_numpy()))


def _build_duplicate_counter(rows: DataFrame) -> DuplicateCounter:
    """Build a lookup of duplicate counts for the most frequent row hashes; all other hashes count as 1.

    Duplicates are sampled together, so the most frequent rows get a higher sampling probability.
    """
    duplicates_df = _with_row_hash(rows).groupBy("place").count().filter("count > 1")
    top_duplicates = (
        duplicates_df.orderBy(F.desc("count"), "place")
        .limit(_ROWS_PER_STEP)
        .toArrow()
        .sort_by("place")
    )
    sorted_hashes = np.append(top_duplicates["place"], np.iinfo(np.int64).max)
    counts = np.append(top_duplicates["count"], 1)

    def count_duplicates(row_hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(sorted_hashes, row_hashes)
        return np.where(sorted_hashes[indices] == row_hashes, counts[indices], 1)

    return count_duplicates


def _refine(
    rows: DataFrame,
    pairs: list[Pair],
    weights: np.ndarray,
    c: float,
    count_duplicates: DuplicateCounter,
    seed: int,
) -> np.ndarray:
    seeds = count(seed)

    def compute_steps(weights: np.ndarray, width: float) -> np.ndarray:
        return _compute_newton_steps(
            rows, pairs, c, weights, width, count_duplicates, next(seeds)
        )

    return newton.minimize(
        weights,
        c,
        newton.BAND_WIDTHS[-1:],
        compute_steps,
        partial(_compute_line_search_losses, rows, pairs),
    )


def _compute_newton_steps(
    rows: DataFrame,
    pairs: list[Pair],
    c: float,
    weights: np.ndarray,
    width: float,
    count_duplicates: DuplicateCounter,
    seed: int,
) -> np.ndarray:
    """Compute each pair's Newton step in two passes.

    Each step is solved in the task that receives the pair's sums and sampled rows, so those never reach the driver.
    """
    rates = _compute_sampling_rates(rows, pairs, weights)
    salt = splitmix64(np.array([seed]).view(np.uint64))
    sample_dtype = np.dtype(
        [
            ("place", np.int64),
            ("copies", float),
            ("signed", np.float32, weights.shape[1:]),
        ]
    )

    def sum_and_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair_no, signed, row_hashes in _iter_pair_blocks(
            _deserialize_blocks(batches), pairs
        ):
            margins = signed @ weights[pair_no]
            probabilities = np.minimum(
                rates[pair_no]
                * newton.compute_sampling_importance(margins)
                * count_duplicates(row_hashes),
                1,
            )
            indices = np.flatnonzero(
                splitmix64(row_hashes.view(np.uint64) ^ salt) / 2.0**64 <= probabilities
            )
            _, unique_indices, copies = np.unique(
                row_hashes[indices], return_index=True, return_counts=True
            )
            indices = indices[unique_indices]
            sample = np.empty(len(unique_indices), sample_dtype)
            sample["place"], sample["copies"], sample["signed"] = (
                row_hashes[indices],
                copies / probabilities[indices],
                signed[indices],
            )
            sums = _serialize_sum(
                pair_no, newton.compute_gradient_and_loss(signed, margins, width)
            )
            yield sums.append_column("drawn", pa.array([sample.tobytes()]))

    def solve_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        vectors = {}
        sample_weights = defaultdict(float)
        for batch in batches:
            pair_no, batch_sums = _merge_partial_sums([batch])
            sums += batch_sums
            for serialized_sample in batch["drawn"]:
                sample = np.frombuffer(serialized_sample.as_py(), sample_dtype)
                for row_hash, sample_weight, vector in zip(
                    sample["place"].tolist(), sample["copies"], sample["signed"]
                ):
                    vectors[row_hash] = vector.copy()
                    sample_weights[row_hash] += sample_weight
        row_hashes = sorted(vectors)
        signed = np.array(
            [vectors.pop(row_hash) for row_hash in row_hashes], float
        ).reshape(-1, weights.shape[1])
        step = newton.compute_subsampled_newton_step(
            signed,
            np.array([sample_weights[row_hash] for row_hash in row_hashes]),
            sums,
            weights[pair_no],
            c,
        )
        yield _build_pair_batch(pair_no, step)

    n_partitions = min(len(pairs), rows.sparkSession.sparkContext.defaultParallelism)
    partials_df = rows.mapInArrow(
        sum_and_sample, f"{_SERIALIZED_SUM_SCHEMA}, drawn binary"
    ).repartitionById(n_partitions, "pair_no")
    return _collect_per_pair(
        partials_df.groupBy("pair_no").applyInArrow(solve_step, _PAIR_VALUES_SCHEMA)
    )


def _compute_sampling_rates(
    rows: DataFrame, pairs: list[Pair], weights: np.ndarray
) -> np.ndarray:
    """Compute, in one pass, the factor per pair that scales a row's importance to its sampling probability.

    Pairs with few rows get an infinite rate, so all their rows are sampled.
    """

    def compute_count_and_importance(pair_no: int, signed: np.ndarray) -> np.ndarray:
        return np.array(
            [
                len(signed),
                newton.compute_sampling_importance(signed @ weights[pair_no]).sum(),
            ]
        )

    n_rows, total_importance = _collect_per_pair(
        _sum_per_pair(rows, pairs, compute_count_and_importance)
    ).T
    return np.where(n_rows > _ROWS_PER_STEP, _ROWS_PER_STEP / total_importance, np.inf)


def _compute_line_search_losses(
    rows: DataFrame,
    pairs: list[Pair],
    weights: np.ndarray,
    steps: np.ndarray,
    width: float,
) -> np.ndarray:
    """Evaluate the loss at every step size for every pair in one pass."""

    def compute_losses(pair_no: int, signed: np.ndarray) -> np.ndarray:
        return newton.losses_along(signed, weights[pair_no], steps[pair_no], width)

    return _collect_per_pair(_sum_per_pair(rows, pairs, compute_losses))


def _sum_per_pair(
    rows: DataFrame,
    pairs: list[Pair],
    compute_stats: Callable[[int, np.ndarray], np.ndarray],
    feature_map: FeatureMap = np.asarray,
    finalize: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Sum ``compute_stats`` per pair: within each partition, then in two levels so no task gets all partial sums.

    ``rows`` either has unmapped ``features`` or is the output of ``_serialize_blocks``. ``finalize`` is applied to
    each pair's total in the task that computes it.
    """
    is_serialized = rows.columns == _BLOCK_COLUMNS

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        blocks = (
            _deserialize_blocks(batches)
            if is_serialized
            else _iter_mapped_blocks(batches, feature_map)
        )
        for pair_no, signed, _ in _iter_pair_blocks(blocks, pairs):
            sums[pair_no] += compute_stats(pair_no, signed)
        return (_serialize_sum(pair_no, values) for pair_no, values in sums.items())

    def combine_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_sum(*_merge_partial_sums(batches))

    def compute_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_no, total = _merge_partial_sums(batches)
        yield _build_pair_batch(
            pair_no, finalize(pair_no, total) if finalize else total
        )

    return (
        (rows if is_serialized else _with_row_hash(rows))
        .mapInArrow(sum_partition, _SERIALIZED_SUM_SCHEMA)
        .selectExpr("*", f"spark_partition_id() div {_TASKS_PER_PARTIAL_SUM} as part")
        .groupBy("pair_no", "part")
        .applyInArrow(combine_partials, _SERIALIZED_SUM_SCHEMA)
        .groupBy("pair_no")
        .applyInArrow(compute_total, _PAIR_VALUES_SCHEMA)
    )


def _iter_pair_blocks(
    blocks: Iterator[Block], pairs: list[Pair]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (pair index, signed block, row hashes) for every pair that includes a block's label."""
    for label, block, row_hashes in blocks:
        signed = block, -block
        for pair_no, pair in enumerate(pairs):
            if label in pair:
                yield pair_no, signed[pair.index(label)], row_hashes


def _with_row_hash(rows: DataFrame) -> DataFrame:
    return rows.select(
        "label", "features", F.xxhash64("label", "features").alias("place")
    )


def _iter_mapped_blocks(
    batches: Iterator[pa.RecordBatch], feature_map: FeatureMap
) -> Iterator[Block]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        features = to_matrix(batch["features"])
        row_hashes = batch["place"].to_numpy()
        for label in np.unique(labels).tolist():
            label_indices = np.flatnonzero(labels == label)
            for indices in np.array_split(
                label_indices, -(-len(label_indices) // _ROWS_PER_CHUNK)
            ):
                yield label, np.hstack(
                    [feature_map(features[indices]), np.ones((len(indices), 1))]
                ), row_hashes[indices]


def _serialize_blocks(rows: DataFrame, feature_map: FeatureMap) -> DataFrame:
    """Serialize ``_iter_mapped_blocks`` to bytes, so each pass copies whole blocks instead of converting each value."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for label, block, row_hashes in _iter_mapped_blocks(batches, feature_map):
            yield pa.record_batch(
                [[label], [block.shape[1]], [block.tobytes()], [row_hashes.tobytes()]],
                _BLOCK_COLUMNS,
            )

    return _with_row_hash(rows).mapInArrow(
        serialize_partition, "label long, width long, block binary, places binary"
    )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for label, width, block, row_hashes in zip(*batch.columns):
            matrix = np.frombuffer(block.as_buffer()).reshape(-1, width.as_py())
            yield label.as_py(), matrix, np.frombuffer(row_hashes.as_buffer(), np.int64)


def _serialize_sum(pair_no: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"pair_no": np.int32([pair_no]), "sum": [values.tobytes()]})


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray]:
    total = 0
    for batch in batches:
        pair_no = batch["pair_no"][0].as_py()
        total = sum(
            (np.frombuffer(partial_sum.as_buffer()) for partial_sum in batch["sum"]),
            total,
        )
    return pair_no, total


def _build_signed_sample(
    batches: Iterator[pa.RecordBatch], feature_map: FeatureMap, pairs: list[Pair]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return a pair's index, mapped and signed sample rows, and duplicate counts. Each batch is freed once mapped."""
    buffer, copies = bytearray(), []
    for chunk in iter_chunks(batches, _ROWS_PER_CHUNK):
        pair_no = chunk["pair_no"][0].as_py()
        labels = chunk["label"].to_numpy()
        buffer += _build_signed_rows(
            labels, feature_map(to_matrix(chunk["features"])), pairs[pair_no]
        ).data
        copies += chunk["copies"].to_pylist()
    return (
        pair_no,
        np.frombuffer(buffer).reshape(len(copies), -1),
        np.array(copies, float),
    )


def _build_signed_rows(
    labels: np.ndarray, features: np.ndarray, pair: Pair
) -> np.ndarray:
    """Return the rows y * (x, 1). Every label must belong to ``pair``."""
    signed = np.hstack([features, np.ones((len(features), 1))])
    signed *= np.where(labels == pair[0], 1.0, -1.0)[:, None]
    return np.ascontiguousarray(signed)


def _build_pair_batch(pair_no: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"pair_no": np.int32([pair_no]), "values": to_lists([values])}
    )


def _collect_per_pair(pair_values_df: DataFrame) -> np.ndarray:
    return to_matrix(pair_values_df.toArrow().sort_by("pair_no")["values"])
