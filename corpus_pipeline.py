"""Build a mixed and tokenized training corpus from raw documents.

Each stage reads the previous stage's output from Parquet, so losing an executor recomputes at most one stage.
All stages except the last preserve their input columns. See the docstring of each stage's operator for how it
handles nulls, empty tables and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from pixelweir.llm.piece_codec import PieceCodec
from pixelweir.llm.quality_classifier import fit_quality_model, with_statistics
from pixelweir.llm.queries import MIN_QUALITY, read_corpus_table, build_standard_mix
from pixelweir.llm.secret_scan import SecretScanner
from pixelweir.llm.staging import materialize
from pixelweir.llm.text_dedup import TextDedup
from pixelweir.sources.tables import get_table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the ``labels`` table and drop low-scoring documents. Without labels, keep all rows."""
    labels_df = spark.read.parquet(get_table_path(sf_dir, "labels"))
    return fit_quality_model(with_statistics(docs), labels_df).keep(docs, MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles. Documents with no words are always kept."""
    return TextDedup(width=5, threshold=0.8).drop_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    return SecretScanner().redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that every source, including null, approximates its target word share."""
    return build_standard_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with verified SentencePiece token IDs. Null text produces null IDs."""
    return PieceCodec(threads=2).encode(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output to the session's shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
