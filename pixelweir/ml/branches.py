"""A random forest built as a table of branches, so no machine has to hold its trees in memory (Panda et al., 2009).

Nodes with too many rows for one task are split in distributed passes that shuffle only histograms. The rows of each
smaller node are then shuffled to a single task, which grows the entire subtree (branch) and writes it to the table.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelweir.functions.arrays import iter_chunks, to_lists
from pixelweir.ml.binning import to_bins
from pixelweir.ml.splits import (
    Node,
    Rows,
    Splitter,
    build_branch,
    predict_by_majority_vote,
)
from pixelweir.storage import (
    literal,
    read_text_file,
    get_task_file_system,
    create_workspace,
    write_text_file,
)

# Per-task memory budget for binned rows. Each row needs some working memory in addition to its bins.
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_ROW = 64
# Rows are scored in chunks of this size, and the branches are read once per chunk.
_BYTES_PER_VOTING_CHUNK = 8 << 20
_BRANCHES_PER_FILE = 16
_BRANCH_FIELDS = ("path", "features", "cuts", "votes")
_BRANCH_SCHEMA = ", ".join(f"{name} array<int>" for name in _BRANCH_FIELDS)


class StoredTrees(Transformer):
    """Adds ``predicted_no``, the class with the highest mean probability over the leaves that ``varying`` reaches.

    Tasks stream the branches from ``folder``, a few at a time. It is a workspace directory, even after loading, so the
    model stays usable if its save path is overwritten. If ``n_trees`` is given, voting stops early for decided rows.
    """

    def __init__(
        self, folder: str, cuts: np.ndarray, n_classes: int, n_trees: int | None = None
    ):
        super().__init__()
        self.folder = folder
        self._cuts = np.array(cuts)
        self._n_classes = n_classes
        self._n_trees = n_trees

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        _write(_read_branches(spark, self.folder), f"{path}/branches")
        settings = {
            "cuts": self._cuts.tolist(),
            "n_classes": self._n_classes,
            "n_trees": self._n_trees,
        }
        write_text_file(spark, f"{path}/settings.json", json.dumps(settings))

    @classmethod
    def load(cls, path: str) -> "StoredTrees":
        spark = SparkSession.active()
        folder = _write(
            _read_branches(spark, f"{path}/branches"),
            create_workspace(spark, "branches"),
        )
        return cls(folder, **json.loads(read_text_file(spark, f"{path}/settings.json")))

    def _transform(self, df: DataFrame) -> DataFrame:
        folder = self.folder
        edges = self._cuts
        n_classes = self._n_classes
        n_trees = self._n_trees

        @F.arrow_udf("long")
        def forest_vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for binned_chunk in _coalesce_chunks(
                to_bins(chunk, edges) for chunk in iter_chunks(batches)
            ):
                yield pa.array(
                    predict_by_majority_vote(
                        Rows.of(binned_chunk, len(edges) + 1),
                        _iter_stored_branches(folder),
                        n_classes,
                        n_trees,
                    )
                )

        return df.withColumn("predicted_no", forest_vote(F.unwrap_udt("varying")))


def grow_branches(binned_df: DataFrame, splitter: Splitter, n_trees: int) -> str:
    """Train trees on rows with a random ``key``, a ``class_no`` and ``bins``; return the path of the branch table."""
    spark = binned_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    roots = [Node(tree) for tree in range(n_trees)]
    n_bytes = binned_df.agg(F.sum(F.length("bins") + _BYTES_PER_ROW)).first()[0]
    if n_bytes <= _BYTES_PER_TASK:
        # All roots use the same rows, so roots in the same task share a single copy.
        n_tasks = min(n_trees, parallelism)
        branch_dfs = [
            _grow_subtrees(
                binned_df,
                splitter,
                [roots[task::n_tasks] for task in range(n_tasks)],
                n_tasks,
                n_bytes,
            )
        ]
    else:
        small_node_sizes, leaves = _split_large_nodes(binned_df, splitter, roots)
        branch_dfs = (
            [spark.createDataFrame(_branches_to_arrow(leaves), _BRANCH_SCHEMA)]
            if leaves
            else []
        )
        if small_node_sizes:
            n_tasks = max(
                parallelism, math.ceil(sum(small_node_sizes.values()) / _BYTES_PER_TASK)
            )
            bundles = [
                [node] for node in sorted(small_node_sizes, key=small_node_sizes.get)
            ]
            branch_dfs.append(
                _grow_subtrees(
                    binned_df,
                    splitter,
                    bundles,
                    n_tasks,
                    max(small_node_sizes.values()),
                )
            )
    return _write(
        branch_dfs[0].union(branch_dfs[1]) if len(branch_dfs) > 1 else branch_dfs[0],
        create_workspace(spark, "branches"),
    )


def _split_large_nodes(
    binned_df: DataFrame, splitter: Splitter, large_nodes: list[Node]
) -> tuple[dict[Node, int], list[dict]]:
    """Split nodes until each fits in one task. Return the size in bytes of each unfinished node, and the leaves."""
    small_node_sizes, leaves = {}, []
    histogram_bytes = (
        8
        * math.ceil(math.sqrt(splitter.n_features))
        * splitter.n_bins
        * (splitter.n_classes + 1)
    )
    nodes_per_pass = max(64, _BYTES_PER_TASK // histogram_bytes)
    while large_nodes:
        nodes = large_nodes[:nodes_per_pass]
        large_nodes = large_nodes[nodes_per_pass:]
        for node_index, step, counts, n_bytes in _compute_child_nodes(
            binned_df, splitter, nodes
        ).collect():
            node = nodes[node_index]
            if step:
                node = Node(node.tree, (*node.path, tuple(step)))
            if not step or not splitter.may_split(np.array(counts), len(node.path)):
                leaves.append(build_branch(node, [-1], [-1], np.array([counts])))
            elif n_bytes > _BYTES_PER_TASK:
                large_nodes.append(node)
            else:
                small_node_sizes[node] = n_bytes
    return small_node_sizes, leaves


def _compute_child_nodes(
    binned_df: DataFrame, splitter: Splitter, nodes: list[Node]
) -> DataFrame:
    """Split nodes in one pass. Return a row per child with its ``step``, or one empty-step row if no split has gain."""
    candidate_features = [
        splitter.candidates(node.tree, np.array([node.number])) for node in nodes
    ]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = defaultdict(float)
        for batch in batches:
            all_rows, keys, classes = _extract_columns(batch, splitter)
            for node_index, node in enumerate(nodes):
                rows, weights = splitter.drawn(node, all_rows, keys)
                row_sizes = (
                    rows.ends - rows.starts + 1.0
                ) * rows.bins.itemsize + _BYTES_PER_ROW
                batch_histogram = splitter.sums_by_bin(
                    candidate_features[node_index],
                    rows,
                    classes[rows.places],
                    weights,
                    row_sizes,
                )
                histograms[node_index] += batch_histogram.ravel()
        for node_index, histogram in histograms.items():
            yield pa.record_batch(
                {"node_no": np.int32([node_index]), "sums": to_lists([histogram])}
            )

    def choose_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = 0
        for batch in batches:
            node_index = batch["node_no"][0].as_py()
            histogram = histogram + batch["sums"].to_numpy(zero_copy_only=False).sum()
        histogram = histogram.reshape(splitter.n_bins, splitter.n_classes + 1, -1, 1)
        gains, thresholds = splitter.best_cuts(histogram[:, :-1])
        best_index = gains.argmax()
        feature = candidate_features[node_index][best_index, 0]
        threshold = thresholds[best_index, 0]
        bin_sums = histogram[:, :, best_index, 0]
        child_histograms = {
            (feature, threshold, 0): bin_sums[: threshold + 1],
            (feature, threshold, 1): bin_sums[threshold + 1 :],
        }
        for step, child_histogram in (
            child_histograms if gains.max() > 0 else {(): bin_sums}
        ).items():
            totals = child_histogram.sum(axis=0).astype(np.int64)
            child = {
                "step": to_lists([np.array(step, np.int32)]),
                "counts": [totals[:-1]],
                "n_bytes": totals[-1:],
            }
            yield pa.record_batch({"node_no": [node_index]} | child)

    return (
        binned_df.mapInArrow(build_histograms, "node_no int, sums array<double>")
        .groupBy("node_no")
        .applyInArrow(
            choose_split,
            "node_no long, step array<int>, counts array<long>, n_bytes long",
        )
    )


def _grow_subtrees(
    binned_df: DataFrame,
    splitter: Splitter,
    bundles: list[list[Node]],
    n_tasks: int,
    max_bytes: int,
) -> DataFrame:
    """Grow the subtree under each bundled node. A bundle is one node or several roots, with up to ``max_bytes`` of rows."""

    def route_rows_to_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, _ = _extract_columns(batch, splitter)
            shared_block = (
                _compress_batch(batch) if max(map(len, bundles)) > 1 else None
            )
            for bundle_index, (node, *other_nodes) in enumerate(bundles):
                bundle_batch = (
                    batch
                    if other_nodes
                    else batch.take(splitter.drawn(node, rows, keys)[0].places)
                )
                if len(bundle_batch):
                    block = (
                        shared_block if other_nodes else _compress_batch(bundle_batch)
                    )
                    yield pa.record_batch(
                        {"bundle_no": np.int32([bundle_index]), "block": [block]}
                    )

    def grow_bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, options = [], pa.ipc.IpcReadOptions(use_threads=False)

        def decompress_blocks() -> Iterator[pa.RecordBatch]:
            nonlocal bundle
            for batch in batches:
                bundle = bundles[batch["bundle_no"][0].as_py()]
                for block in batch["block"]:
                    yield from pa.ipc.open_stream(block.as_buffer(), options=options)

        columns = _concat_block_columns(decompress_blocks(), splitter, max_bytes)
        pa.default_memory_pool().release_unused()
        for node in bundle:
            yield from _branches_to_arrow([splitter.grow(node, *columns)]).to_batches()

    return (
        binned_df.mapInArrow(route_rows_to_bundles, "bundle_no int, block binary")
        .repartitionById(n_tasks, "bundle_no")
        .groupBy("bundle_no")
        .applyInArrow(grow_bundle, _BRANCH_SCHEMA)
    )


def _extract_columns(
    batch: pa.RecordBatch, splitter: Splitter
) -> tuple[Rows, np.ndarray, np.ndarray]:
    return (
        Rows.of(batch["bins"], splitter.n_bins),
        batch["key"].to_numpy(),
        batch["class_no"].to_numpy(),
    )


def _concat_block_columns(
    blocks: Iterator[pa.RecordBatch], splitter: Splitter, max_bytes: int
) -> tuple[Rows, np.ndarray, np.ndarray]:
    """Concatenate ``_extract_columns`` output (up to ``max_bytes`` of bins in total), freeing each block once copied."""
    bin_dtype = np.min_scalar_type(splitter.n_bins - 1)
    bins = np.empty(max_bytes // bin_dtype.itemsize, bin_dtype)
    offset = 0
    parts = []
    for block in blocks:
        rows, keys, classes = _extract_columns(block, splitter)
        parts.append(
            (rows.starts + offset, rows.ends + offset, keys.copy(), classes.copy())
        )
        bins[offset : offset + len(rows.bins)] = rows.bins
        offset += len(rows.bins)
    starts, ends, keys, classes = map(np.concatenate, zip(*parts))
    return Rows(bins[:offset], np.arange(len(keys)), starts, ends), keys, classes


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch with zstd. Bins use few of their bits, which Spark's shuffle compression cannot exploit."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _coalesce_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    buffer, n_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_bytes += chunk.nbytes + _BYTES_PER_ROW * len(chunk)
        if n_bytes >= _BYTES_PER_VOTING_CHUNK:
            yield pa.concat_arrays(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _iter_stored_branches(folder: str) -> Iterator[tuple[np.ndarray, ...]]:
    file_system, path = get_task_file_system(folder)
    for file in file_system.get_file_info(pyarrow.fs.FileSelector(path)):
        if file.extension == "parquet":
            with file_system.open_input_file(file.path) as stream:
                table = pq.ParquetFile(stream).read(use_threads=False)
            yield from zip(*(table[name].to_numpy() for name in _BRANCH_FIELDS))


def _branches_to_arrow(branches: list[dict[str, np.ndarray]]) -> pa.Table:
    return pa.table(
        {
            name: to_lists([branch[name] for branch in branches])
            for name in _BRANCH_FIELDS
        }
    )


def _read_branches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BRANCH_SCHEMA).parquet(literal(folder))


def _write(branches_df: DataFrame, folder: str) -> str:
    branches_df.write.option("maxRecordsPerFile", _BRANCHES_PER_FILE).parquet(
        folder, compression="zstd"
    )
    return folder
