"""Train an n-gram language model on a corpus and score documents with it.

No n-grams are pruned, so the model is far too large to broadcast. It is sharded into tries by the last two tokens of
each n-gram (Brants et al., 2007). Each block of documents sends its n-grams to the shards in packed messages. For
training, counts are pre-aggregated within the block. For scoring, each shard returns one partial sum per document.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelweir.llm.batches import as_numpy, map_groups, get_chunk_bounds
from pixelweir.llm.integer_codes import decode_varints, encode_varints
from pixelweir.llm.ngram_trie import (
    NgramTrie,
    Smoothing,
    merge_counts,
    build_ngram_paths,
    write_trie,
)
from pixelweir.llm.staging import Store, join_lookup, scratch_tables, materialize
from pixelweir.llm.token_blocks import (
    Unigrams,
    count_vocabulary,
    encode_blocks,
    tokenize_into_blocks,
)
from pixelweir.llm.words import combine_hashes
from pixelweir.storage import create_workspace

_MIN_SHARDS = 128
_MESSAGE_BATCH_BYTES = 3 << 20
# Blocks are encoded and scored in this many parts, so that only one part's shuffle files exist at a time.
_N_PARTS = 2


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram model: a ``vocabulary`` (word, id) and ``tries`` (shard, file, n_tokens).

    The trie files are stored in ``folder``.
    """

    order: int
    smoothing: Smoothing
    vocabulary: DataFrame
    n_shards: int
    tries: DataFrame
    folder: str

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one scored row per input row (``doc_id``, ``text``), regardless of its ID. Other columns are dropped.

        ``score`` is the log10 probability of the whole text, and ``unigram_score`` is the same under a unigram model
        with add-one smoothing. ``n_tokens`` counts the words plus the end token, ``n_known`` counts the tokens seen
        in training, and ``learned`` is always false. Null text is scored as empty text, i.e. only the end token.
        """
        with scratch_tables(docs.sparkSession, "scored-tokens") as store:
            tokenized = store(
                tokenize_into_blocks(
                    docs.select("doc_id", "text", F.lit(False).alias("learned"))
                )
            )
            return self.score_blocks(
                _encode_and_store_blocks(
                    tokenized, self.vocabulary, self.smoothing.unigrams, store
                )
            )

    def score_blocks(self, blocks: DataFrame) -> DataFrame:
        """Score the materialized output of ``encode_blocks``. See ``score`` for the output columns."""
        return _process_in_parts(
            blocks, lambda part: materialize(self._scores(part), "text-scores")
        )

    def _scores(self, blocks: DataFrame) -> DataFrame:
        """Score each document. Lookups in a shard with a very frequent bigram are salted across tasks to limit skew."""
        order = self.order
        n_shards = self.n_shards
        smoothing = self.smoothing
        folder = self.folder

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, lengths, paths in _iter_block_paths(
                batches, order, smoothing.unigrams.end_id
            ):
                yield _build_score_requests(
                    block["block"][0].as_py(), lengths, paths, n_shards
                )

        def score_requests(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            trie = NgramTrie(
                f"{folder}/{key[0].as_py()}" if key[0].is_valid else None, smoothing
            )
            for requests, paths in _unpack_messages(batches, order):
                yield _build_score_responses(requests, trie.log10_shares(paths))

        skew_ratio = F.col("n_tokens") * n_shards / max(smoothing.unigrams.n_tokens, 1)
        tries = self.tries.select(
            "shard", "file", F.ceil(skew_ratio / 2).alias("n_tasks")
        )
        request_schema = (
            "shard long, paths binary, block long, docs array<int>, n_paths array<int>"
        )
        requests = blocks.select("block", "n_tokens", "tokens").mapInArrow(
            build_requests, request_schema
        )
        responses = (
            join_lookup(requests, tries, "shard", spread_by="block", how="left")
            .withColumn("task", F.pmod(F.xxhash64("block"), "n_tasks"))
            .groupBy("file", "shard", "task")
            .applyInArrow(
                score_requests,
                "block long, shard long, docs array<int>, sums array<float>",
            )
        )
        scores = map_groups(
            responses.groupBy("block"), _sum_answers, "block long, score array<double>"
        )
        per_document = F.arrays_zip(
            "doc_id", "learned", "n_tokens", "n_known", "unigram_score", "score"
        )
        return blocks.join(scores, "block").select(F.inline(per_document))


def train_and_score(
    docs: DataFrame,
    learn: Column,
    order: int = 3,
    strength: float = 50.0,
    shard_tokens: int = 1_000_000,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``learn`` is true and return the model and all rows' scores, reading the text once.

    Each trie is built from about ``shard_tokens`` tokens. Training rows are not deduplicated, and a null ``learn``
    counts as false. With no training data, the model has only the unknown token class, so every score is 0.
    """
    if order < 2 or strength <= 0 or shard_tokens < 1:
        raise ValueError(
            "order must be at least 2, and strength and shard_tokens positive"
        )
    spark = docs.sparkSession
    flagged_docs = docs.select(
        "doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learned")
    )
    with scratch_tables(spark, "numbered-tokens") as store_encoded:
        with scratch_tables(spark, "spelled-tokens") as store_tokenized:
            tokenized = store_tokenized(tokenize_into_blocks(flagged_docs))
            vocabulary, unigrams = count_vocabulary(tokenized, store_tokenized)
            blocks = _encode_and_store_blocks(
                tokenized, vocabulary, unigrams, store_encoded
            )
        smoothing = Smoothing(unigrams, strength)
        folder = create_workspace(spark, "ngram-tries")
        n_shards = max(_MIN_SHARDS, math.ceil(unigrams.n_tokens / shard_tokens))
        tries = materialize(
            _build_tries(blocks, order, smoothing, n_shards, folder), "ngram-shards"
        )
        model = LanguageModel(order, smoothing, vocabulary, n_shards, tries, folder)
        return model, model.score_blocks(blocks)


def _encode_and_store_blocks(
    blocks: DataFrame, vocabulary: DataFrame, unigrams: Unigrams, store: Store
) -> DataFrame:
    return _process_in_parts(
        blocks, lambda part: store(encode_blocks(part, vocabulary, unigrams))
    )


def _process_in_parts(
    blocks: DataFrame, compute_and_store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    parts = (
        blocks.filter(f"pmod(block + shiftright(block, 32), {_N_PARTS}) = {part}")
        for part in range(_N_PARTS)
    )
    return reduce(DataFrame.union, map(compute_and_store, parts))


def _build_tries(
    blocks: DataFrame, order: int, smoothing: Smoothing, n_shards: int, folder: str
) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, lengths, paths in _iter_block_paths(
            batches, order, smoothing.unigrams.end_id
        ):
            paths = paths[np.repeat(as_numpy(block["learned"][0].values), lengths)]
            if len(paths):
                ngram_counts = np.column_stack(
                    merge_counts(paths, np.ones(len(paths), np.uint32))
                )
                yield pa.record_batch(_pack_messages(ngram_counts, n_shards)[0])

    def build_trie(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for _, ngram_counts in _unpack_messages(batches, order + 1):
            partial_counts.append(
                (ngram_counts[:, :order], ngram_counts[:, order].astype(np.int64))
            )
            # Merge whenever the row count triples to keep memory proportional to the number of distinct n-grams.
            if sum(len(paths) for paths, _ in partial_counts) > 3 * len(
                partial_counts[0][0]
            ):
                partial_counts = [
                    merge_counts(*map(np.concatenate, zip(*partial_counts)))
                ]
        paths, counts = merge_counts(*map(np.concatenate, zip(*partial_counts)))
        partial_counts.clear()
        filename = write_trie(folder, paths, counts, smoothing)
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "file": [filename], "n_tokens": [counts.sum()]}
        )

    ngram_counts = blocks.select("learned", "n_tokens", "tokens").mapInArrow(
        count_ngrams, "shard long, paths binary"
    )
    return ngram_counts.groupBy("shard").applyInArrow(
        build_trie, "shard long, file string, n_tokens long"
    )


def _iter_block_paths(
    batches: Iterator[pa.RecordBatch], order: int, end_id: int
) -> Iterator[tuple]:
    """Yield each block as a single-row batch, along with its document lengths and n-gram paths."""
    for batch in batches:
        for row in range(len(batch)):
            lengths = as_numpy(batch["n_tokens"][row].values)
            tokens = decode_varints(batch["tokens"][row].as_buffer())
            yield batch.slice(row, 1), lengths, build_ngram_paths(
                tokens, lengths, order, end_id
            )


def _pack_messages(
    records: np.ndarray, n_shards: int
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Pack records into one message per shard.

    Return the messages, the indices that sort the records by shard, and each message's start index in that order.
    """
    shards = combine_hashes(records[:, 0].astype(np.uint64) << 32, records[:, 1]) >> 32
    shards = (shards * n_shards >> 32).astype(np.min_scalar_type(n_shards))
    sort_indices = np.argsort(shards, kind="stable")
    shards = shards[sort_indices].astype(np.int64)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    data, sizes = encode_varints(records.take(sort_indices, axis=0).ravel())
    offsets = np.append(
        0, np.add.reduceat(sizes, starts * records.shape[1], dtype=np.int32).cumsum()
    ).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return {"shard": shards[starts], "paths": packed}, sort_indices, starts


def _unpack_messages(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-limited batches of messages along with their decoded records."""
    for batch in batches:
        for start, end in get_chunk_bounds(batch["paths"], _MESSAGE_BATCH_BYTES):
            messages = batch[start:end]
            yield messages, decode_varints(
                b"".join(as_numpy(messages["paths"]))
            ).reshape(-1, width)


def _build_score_requests(
    block_id: int, lengths: np.ndarray, paths: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one request per shard: packed paths, their document indices in the block, and path counts per document."""
    messages, sort_indices, starts = _pack_messages(paths, n_shards)
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[
        sort_indices
    ]
    is_run_start = np.diff(doc_indices, prepend=-1) != 0
    is_run_start[starts] = True
    run_starts = np.flatnonzero(is_run_start)
    offsets = np.append(np.searchsorted(run_starts, starts), len(run_starts)).astype(
        np.int32
    )
    metadata = {
        "block": np.full(len(starts), block_id),
        "docs": pa.ListArray.from_arrays(offsets, doc_indices[run_starts]),
        "n_paths": pa.ListArray.from_arrays(
            offsets, np.diff(run_starts, append=len(doc_indices)).astype(np.int32)
        ),
    }
    return pa.record_batch(messages | metadata)


def _build_score_responses(
    requests: pa.RecordBatch, path_scores: np.ndarray
) -> pa.RecordBatch:
    n_paths = as_numpy(requests["n_paths"].flatten())
    offsets = as_numpy(requests["n_paths"].offsets)
    sums = np.add.reduceat(path_scores, n_paths.cumsum() - n_paths).astype(np.float32)
    responses = requests.select(["block", "shard", "docs"])
    return responses.append_column(
        "sums", pa.ListArray.from_arrays(offsets - offsets[0], sums)
    )


def _sum_answers(responses: pa.Table) -> pa.Table:
    """Sum a block's partial scores by document, in shard order so that floating-point rounding is deterministic."""
    responses = responses.sort_by("shard")
    doc_indices, sums = (
        as_numpy(responses[name].combine_chunks().flatten())
        for name in ("docs", "sums")
    )
    return pa.table(
        {"block": responses["block"][:1], "score": [np.bincount(doc_indices, sums)]}
    )
