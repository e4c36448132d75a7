"""Encode a corpus as blocks of token IDs. A document's tokens are its ASCII-lowercased words plus an end token.

IDs start at 1 in descending frequency order; 0 is reserved for out-of-vocabulary tokens. This keeps encoded IDs
short and lets a token's count be looked up by ID in a table that stays tiny even for a huge vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelweir.llm.batches import ddl_to_arrow_schema, as_numpy, get_chunk_bounds
from pixelweir.llm.integer_codes import decode_varints, encode_varints
from pixelweir.llm.staging import Store, join_lookup, materialize
from pixelweir.llm.words import Words, segment_sums
from pixelweir.operators.ordering import with_running_totals, with_hash_blocks

UNKNOWN = 0
# Words are never empty, so this cannot collide with a real token.
_END_TOKEN = ""
_BLOCK_BYTES = 6 << 20
_DOCUMENT_FIELDS = (
    "block long, doc_id array<long>, learned array<boolean>, n_tokens array<long>"
)
_TOKENIZED_SCHEMA = (
    f"{_DOCUMENT_FIELDS}, words array<string>, counts array<int>, tokens binary"
)
_ENCODED_SCHEMA = f"{_DOCUMENT_FIELDS}, n_known array<long>, unigram_score array<double>, tokens binary"


@dataclass(frozen=True)
class Unigrams:
    """Unigram counts, stored as each distinct count and its first token ID. N tokens have at most sqrt(2N) of these."""

    first_ids: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_distinct: int
    end_id: int

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities over the vocabulary plus one out-of-vocabulary class."""
        return (self.count(ids) + 1) / (self.n_tokens + self.n_distinct + 1)


def tokenize_into_blocks(docs_df: DataFrame) -> DataFrame:
    """Tokenize (``doc_id``, ``text``, ``learned``) rows into blocks of whole documents, each with a local vocabulary.

    ``counts`` holds the frequency of each of the block's ``words`` in its training (``learned``) documents.
    """
    return docs_df.selectExpr(
        "bigint(doc_id) as doc_id", "string(text) as text", "learned"
    ).mapInArrow(_tokenize_batches, _TOKENIZED_SCHEMA)


def count_vocabulary(
    tokenized_df: DataFrame, store: Store
) -> tuple[DataFrame, Unigrams]:
    """Return a materialized table mapping each training ``word`` to its ``id``, and the unigram counts by ID."""
    block_counts_df = tokenized_df.select(
        F.inline(F.arrays_zip("words", "counts"))
    ).filter("counts > 0")
    word_counts_df = store(
        block_counts_df.groupBy(F.col("words").alias("word")).agg(
            F.sum("counts").alias("total")
        )
    )
    ids_before = F.sum("count").over(Window.orderBy(F.desc("total"))) - F.col("count")
    freq_groups_df = store(
        word_counts_df.groupBy("total").count().withColumn("ids_before", ids_before)
    )
    hashed_df = with_hash_blocks(
        word_counts_df.withColumn("word_hash", F.xxhash64("word")), "word_hash"
    )
    ranked_df = with_running_totals(
        hashed_df, ["total"], ["word_hash", "word"], rank="1"
    )
    word_ids_df = join_lookup(
        ranked_df, freq_groups_df, "total", spread_by="word"
    ).selectExpr("word", "ids_before + rank as id")
    vocabulary_df = materialize(word_ids_df, "vocabulary")

    counts, group_sizes, id_offsets = (
        np.array(sorted(freq_groups_df.collect(), reverse=True), np.int64)
        .reshape(-1, 3)
        .T
    )
    if group_sizes.sum() >= 1 << 32:
        raise ValueError(
            "token numbers have 32 bits, and the corpus has more distinct words than that allows"
        )
    end_id = (
        vocabulary_df.filter(F.col("word") == _END_TOKEN).agg(F.max("id")).first()[0]
        or UNKNOWN
    )
    first_ids = np.append(UNKNOWN, id_offsets + 1).astype(np.uint32)
    return vocabulary_df, Unigrams(
        first_ids,
        np.append(0, counts),
        int(counts @ group_sizes),
        int(group_sizes.sum()),
        end_id,
    )


def encode_blocks(
    tokenized_df: DataFrame, vocabulary_df: DataFrame, unigrams: Unigrams
) -> DataFrame:
    """Encode blocks with global token IDs, adding each document's known-token count and log10 unigram probability.

    Each word is looked up once per block, which limits join skew: no word has more rows than there are blocks.
    """
    schema = ddl_to_arrow_schema(_ENCODED_SCHEMA)

    def encode_block(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
        global_ids = np.full(block["n_words"][0].as_py(), UNKNOWN, np.uint32)
        global_ids[as_numpy(id_mapping["place"])] = as_numpy(id_mapping["id"])
        local_ids = decode_varints(block["tokens"][0].as_buffer())
        offsets = np.append(0, as_numpy(block["n_tokens"][0].values).cumsum())
        encoded_columns = {
            "n_known": [segment_sums(global_ids[local_ids] != UNKNOWN, offsets)],
            "unigram_score": [
                np.add.reduceat(
                    np.log10(unigrams.probability(global_ids))[local_ids], offsets[:-1]
                )
            ],
            "tokens": [encode_varints(global_ids[local_ids])[0].tobytes()],
        }
        return pa.table(
            dict(zip(block.column_names, block.columns)) | encoded_columns, schema
        )

    block_words_df = tokenized_df.select(
        F.col("block").alias("asker"), F.posexplode("words").alias("place", "word")
    )
    id_mapping_df = block_words_df.join(vocabulary_df, "word").drop("word")
    blocks_df = tokenized_df.withColumn("n_words", F.size("counts")).drop(
        "words", "counts"
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(id_mapping_df.groupBy("asker"))
        .applyInArrow(encode_block, _ENCODED_SCHEMA)
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for start, end in get_chunk_bounds(batch["text"], _BLOCK_BYTES):
            docs = batch[start:end]
            words = Words(pc.ascii_lower(docs["text"]))
            local_ids = np.insert(words.ids + 1, words.offsets[1:], 0).astype(np.uint32)
            train_mask = np.repeat(as_numpy(docs["learned"]), words.counts + 1)
            list_values = {
                "doc_id": docs["doc_id"],
                "learned": docs["learned"],
                "n_tokens": words.counts + 1,
                "words": pa.concat_arrays(
                    [pa.array([_END_TOKEN], words.vocabulary.type), words.vocabulary]
                ),
                "counts": np.bincount(
                    local_ids[train_mask], minlength=len(words.vocabulary) + 1
                ).astype(np.int32),
            }
            columns = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_values.items()
            }
            yield pa.record_batch(
                {
                    "block": [next(block_ids)],
                    **columns,
                    "tokens": [encode_varints(local_ids)[0].tobytes()],
                }
            )
