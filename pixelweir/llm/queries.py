"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables, and scans its full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelweir.llm.embedding_dedup import EmbeddingDedup
from pixelweir.llm.html_extraction import extract_main_text
from pixelweir.llm.language_model import train_and_score
from pixelweir.llm.mixing import SourceMix, assign_cyclic_weights
from pixelweir.llm.piece_codec import PieceCodec
from pixelweir.llm.quality_classifier import fit_quality_model, with_statistics
from pixelweir.llm.quality_rules import RULES, LineRules
from pixelweir.llm.secret_scan import FIXED_KINDS, SecretScanner
from pixelweir.llm.sharding import write_shards
from pixelweir.llm.staging import materialize
from pixelweir.llm.text_dedup import TextDedup
from pixelweir.sources.tables import (
    list_input_files,
    repartition_if_needed,
    get_table_path,
)
from pixelweir.storage import create_workspace

# Minimum score for a document to be classified as high quality.
MIN_QUALITY = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it if needed to use all cores."""
    df = spark.read.parquet(get_table_path(data_dir, table_name))
    return repartition_if_needed(df, list_input_files(df))


def build_standard_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with cyclic source weights 3, 1, 2, a 150% word budget and at most two copies per document."""
    return SourceMix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), volume=1.5, max_copies=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words sampled by the standard mix."""
    plan = build_standard_mix(read_corpus_table(spark, data_dir, "documents")).plan()
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shuffled shards of equal row counts and return each written document's position, size and checksum."""
    docs = spark.read.parquet(get_table_path(data_dir, "documents")).select(
        "doc_id", "text"
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(
        docs, create_workspace(spark, "shards"), 16, stable_partitions=True
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.95, connected component and keep flag."""
    return EmbeddingDedup(threshold=0.95).components(
        spark.read.parquet(get_table_path(data_dir, "embeddings"))
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and keep flag at Jaccard similarity >= 0.85 on 3-word shingles."""
    return TextDedup(width=3, threshold=0.85).components(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality with a discriminant model, holding out 20% of the labels."""
    features = with_statistics(read_corpus_table(spark, data_dir, "documents"))
    features = materialize(features.select("doc_id", "statistics"), "text-statistics")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        features,
        spark.read.parquet(get_table_path(data_dir, "labels")).filter(~held_out),
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return model.score(features).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the line rules and return each document's metrics, removal counts and keep flag.

    A document is also rejected if it has fewer than ten words or more than 20% of its words are in repeated n-grams.
    """
    cleaned = LineRules().clean(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    ).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        "kept and not base_failed as kept",
        *(f"n_{rule}_lines" for rule in RULES),
        "lost_chars",
        "crc32(binary(clean_text)) as clean_crc32",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, one block per line, along with its length."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) as n_chars"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as kind:start:end, with counts and a digest of the fixed-pattern matches.

    A fixed-pattern span covers the full match, so the span of an assignment includes the key name.
    """
    kinds = ", ".join(map(repr, [*FIXED_KINDS, "password"]))

    def build_spans_sql(secrets_sql: str) -> str:
        span = f"struct(s.match_start as start, array_position(array({kinds}), s.kind), s.end as end, s.kind as kind)"
        sorted_spans = f"sort_array(transform({secrets_sql}, s -> {span}))"
        return f"array_join(transform({sorted_spans}, s -> concat_ws(':', s.kind, string(s.start), string(s.end))), ',')"

    scanned = SecretScanner().scan(read_corpus_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) as n_{kind}"
            for kind in FIXED_KINDS
        ),
        f"sha2({build_spans_sql(f'filter(secrets, s -> s.kind in {FIXED_KINDS})')}, 256) as base_sha256",
        f"{build_spans_sql('secrets')} as spans",
        "array_min(secrets.log10_guesses) as least_log10_guesses",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under add-one unigram and trigram models, holding out one fold of 7."""
    model, scores = train_and_score(
        read_corpus_table(spark, data_dir, "documents"), learn=~_in_fold(2, of=7)
    )
    return scores.selectExpr(
        "doc_id",
        "not learned as held_out",
        "n_tokens",
        "n_known",
        f"{model.smoothing.unigrams.n_tokens}L as train_tokens",
        "unigram_score as base_score",
        "score",
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, with ``sentencepiece`` parity and round-trip checks."""
    encoded = PieceCodec(model_path, threads=2).encode(
        read_corpus_table(spark, data_dir, "documents")
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
