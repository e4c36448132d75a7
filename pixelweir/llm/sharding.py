"""Uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix (Gustedt, 2003).

The matrix holds the number of rows each input partition sends to each shard, sampled from the distribution induced by
a uniform permutation of all rows. Each partition is permuted and split according to its row of the matrix, a single
exchange moves the data, and each shard is permuted again. All steps, including sampling, use Spark built-in functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelweir.llm.batches import unpack_rows
from pixelweir.llm.staging import get_salt_count, materialize
from pixelweir.session import overriding
from pixelweir.storage import literal

# Broadcast the matrix up to this many cells (128 MB) to avoid shuffling the input for the join.
_MAX_BROADCAST_CELLS = 1 << 24
# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1
_HALVINGS_PER_STAGE = 6
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    stable_partitions: bool = False,
) -> DataFrame:
    """Shuffle ``df`` uniformly at random, write it to Parquet partitions ``shard=N`` and return the written data.

    Each row gets a ``slot``, a contiguous zero-based index within its shard, and each file is sorted by slot. Shard
    sizes differ by at most one, with larger shards first. The data is exchanged once, and no task holds a whole shard.
    The result is deterministic for the same input partitions and ``seed``. Fails if ``path`` already exists.

    Partitions are counted before rows are assigned to shards, so they must not change between the two passes. The
    input is therefore materialized first, unless ``stable_partitions`` declares it stable, as a plain file scan is.
    The job fails if a partition has more rows than were counted.

    Null and duplicate rows are preserved, each with its own slot. Existing ``shard`` and ``slot`` columns are
    replaced. Empty input gives empty output, and the trailing shards are empty if there are fewer rows than shards.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    spark = df.sparkSession
    # Spark would otherwise split files by the core count, which changes as executors are added or removed.
    with overriding(
        spark, {_MIN_PARTITIONS_KEY: spark.conf.get(_MIN_PARTITIONS_KEY, "16")}
    ):
        sharded = _shuffle_into_shards(
            df if stable_partitions else materialize(df, "shard-input"), n_shards, seed
        )
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
    return spark.read.schema(sharded.schema).parquet(literal(path))


def _shuffle_into_shards(df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    partition_sizes = materialize(
        df.select(F.spark_partition_id().alias("part")).groupBy("part").count(),
        "shard-sizes",
    )
    matrix = sample_communication_matrix(partition_sizes, n_shards, seed)
    prefix_sums_sql = "aggregate(counts, array(0L), (ends, n) -> array_append(ends, element_at(ends, -1) + n))"
    boundaries = materialize(
        matrix.selectExpr("part", f"{prefix_sums_sql} as cuts"), "shard-matrix"
    )
    if boundaries.count() * n_shards <= _MAX_BROADCAST_CELLS:
        boundaries = F.broadcast(boundaries)

    # Assignment depends on row position, not content, so block sizes can be counted without reading any columns.
    shard_window = Window.partitionBy("shard").orderBy("block")
    block_sizes = (
        _assign_shards(df.select(), boundaries, n_shards, seed)
        .groupBy("shard", "block")
        .count()
    )
    offsets = block_sizes.select(
        "shard",
        "block",
        (F.sum("count").over(shard_window) - F.col("count")).alias("start"),
    )

    packed = df.select(F.struct("*").alias("row"))
    permuted = (
        packed.withColumn("draw", _row_hash(packed, seed))
        .sortWithinPartitions("draw")
        .drop("draw")
    )
    block_window = Window.partitionBy("shard", "block").orderBy(
        "rank", "part", "position"
    )
    ranked = _assign_shards(permuted, boundaries, n_shards, seed).withColumn(
        "place", F.row_number().over(block_window) - 1
    )
    with_slots = ranked.join(offsets, ["shard", "block"]).withColumn(
        "slot", F.col("start") + F.col("place")
    )
    return unpack_rows(with_slots, "shard", "slot")


def sample_communication_matrix(
    partition_sizes: DataFrame, n_shards: int, seed: int = 0
) -> DataFrame:
    """Sample the per-shard row ``counts`` for each partition, given its id ``part`` and row ``count``.

    The root node covers all partitions, with the target shard sizes as its quotas. Nodes are bisected recursively,
    and a multivariate hypergeometric sample determines how much of each quota goes to the first half.
    """
    n_partitions, n_rows = partition_sizes.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    base_size, remainder = divmod(n_rows, n_shards)
    nodes = partition_sizes.agg(
        F.expr("sort_array(collect_list(struct(part, count))) as parts")
    ).filter("size(parts) > 0")
    nodes = nodes.selectExpr(
        "parts",
        f"transform(sequence(0, {n_shards - 1}), shard -> {base_size}L + int(shard < {remainder})) as owed",
    )
    for depth in range(max(n_partitions - 1, 0).bit_length()):
        if depth and depth % _HALVINGS_PER_STAGE == 0:
            nodes = nodes.repartition(
                partition_sizes.sparkSession.sparkContext.defaultParallelism,
                F.col("parts")[0],
            )
        nodes = _split_nodes(nodes, f"{seed}L, {depth}, parts[0].part")
    return nodes.selectExpr("parts[0].part as part", "owed as counts")


def _split_nodes(nodes: DataFrame, seed_sql: str) -> DataFrame:
    """Bisect each node, sampling the first half's per-shard counts from the node's quotas without replacement."""
    sample_sql = _build_hypergeometric_sql(
        "good", "(urn.balls - good)", "urn.draws", f"{seed_sql}, size(urn.taken)"
    )
    left_counts_sql = f"""aggregate(
        owed,
        named_struct(
            'balls', aggregate(owed, 0L, (total, n) -> total + n),
            'draws', aggregate(slice(parts, 1, half), 0L, (total, part) -> total + part.count),
            'taken', cast(array() as array<bigint>)),
        (urn, good) -> transform(array({sample_sql}), n -> named_struct(
            'balls', urn.balls - good, 'draws', urn.draws - n, 'taken', array_append(urn.taken, n)))[0],
        urn -> urn.taken)"""
    children_sql = """inline(array(
        named_struct('parts', slice(parts, 1, half), 'owed', taken),
        named_struct('parts', slice(parts, half + 1, size(parts)), 'owed', zip_with(owed, taken, (a, b) -> a - b))))"""
    return (
        nodes.withColumn("half", F.expr("int(size(parts) div 2)"))
        .withColumn("taken", F.expr(f"explode(array({left_counts_sql}))"))
        .selectExpr(children_sql)
        .filter("size(parts) > 0")
    )


def _build_hypergeometric_sql(
    n_good: str, n_bad: str, n_draws: str, seed_sql: str
) -> str:
    """Build SQL that samples the number of successes in ``n_draws`` draws without replacement (Gumbel-max trick).

    The expression scans a range around the mean, deriving each log-probability from the previous one. By Bernstein's
    inequality, the total probability outside that range is below 1e-17.
    """
    p_success = f"(double({n_good}) / greatest({n_good} + {n_bad}, 1))"
    radius = f"(27 + 9 * sqrt({n_draws} * {p_success} * (1 - {p_success})))"
    lower_bound = (
        f"greatest(0L, {n_draws} - {n_bad}, floor({n_draws} * {p_success} - {radius}))"
    )
    upper_bound = (
        f"least({n_good}, {n_draws}, ceil({n_draws} * {p_success} + {radius}))"
    )
    uniform = f"(shiftrightunsigned(xxhash64({seed_sql}, k), 12) + 0.5d) / {1 << 52}d"
    pmf_ratio = f"double({n_good} - k) * ({n_draws} - k) / (k + 1) / ({n_bad} - {n_draws} + k + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('weight', 0d, 'best', named_struct('score', double('-inf'), 'k', 0L)),
        (walk, k) -> named_struct(
            'weight', walk.weight + ln({pmf_ratio}),
            'best', greatest(walk.best, named_struct('score', walk.weight - ln(-ln({uniform})), 'k', k))),
        walk -> walk.best.k)"""


def _assign_shards(
    df: DataFrame, boundaries: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Assign each row position a ``shard``, a random ``rank`` within it, and a ``block`` from the rank's high bits."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(n_shards.bit_length())))
    search_sql = f"aggregate(array({steps}), 0, (low, step) -> if(get(cuts, low + step) <= position, low + step, low))"
    shard_sql = f"if(position < cuts[{n_shards}], {search_sql}, raise_error('a partition changed after it was counted'))"
    block_bits = max(1, (get_salt_count(df.sparkSession) // n_shards).bit_length())
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return (
        df.withColumns({"part": F.spark_partition_id(), "position": position})
        .join(boundaries, "part", "left")
        .withColumns(
            {
                "shard": F.expr(shard_sql),
                "rank": F.xxhash64(F.lit(seed), "part", "position"),
            }
        )
        .withColumn("block", F.shiftright("rank", 64 - block_bits))
        .drop("cuts")
    )


def _row_hash(packed: DataFrame, seed: int) -> Column:
    """Hash the entire row so that only identical rows tie and task retries produce the same row order."""
    hash_inputs = []
    for field in packed.schema["row"].dataType:
        value = F.col("row")[field.name]
        hash_inputs += [value.isNull(), value.cast("string")]
    return F.xxhash64(F.lit(seed), *hash_inputs)
