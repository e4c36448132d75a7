from collections import Counter

import pytest

import corpus_pipeline
from pixelweir.llm.piece_codec import PieceCodec
from pixelweir.llm.staging import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_corrupted_text,
    generate_prose,
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write clean documents (IDs from 100), corrupted ones (from 200), two duplicates and one with a fake secret."""
    texts = {n: generate_prose(n) for n in range(100, 160)} | {
        n: generate_corrupted_text(n) for n in range(200, 232)
    }
    texts |= {
        300: generate_prose(100),
        301: generate_prose(101) + " More.",
        302: generate_prose(302) + ' token = "s3cr3tV4lue" here.',
    }
    out_dir = tmp_path_factory.mktemp("corpus")
    docs_df = spark.createDataFrame(
        [(n, text, "only") for n, text in texts.items()], DOCUMENT_SCHEMA
    )
    docs_df.write.parquet(f"{out_dir}/documents.parquet")
    labels = [(n, int(n < 200)) for n in texts if n < 300 and n % 3]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{out_dir}/labels.parquet"
    )
    return str(out_dir)


def test_pipeline_applies_all_stages(spark, corpus_dir):
    rows = PieceCodec().decode(corpus_pipeline.run(spark, corpus_dir)).collect()
    expected = {n: generate_prose(n) for n in range(100, 160)} | {
        302: generate_prose(302) + ' token = "[SECRET]" here.'
    }
    assert {row.doc_id: row.text for row in rows} == expected
    assert (
        max(Counter(row.doc_id for row in rows).values()) == 2
        and abs(len(rows) - 1.5 * len(expected)) <= 1
    )


def test_every_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, awkward, no_docs
):
    for docs_df, n_deduplicated in (
        (awkward, len(make_edge_case_rows()) - 2),
        (no_docs, 0),
    ):
        row_counts, input_dtypes = [], docs_df.dtypes
        for name, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_dtypes
            docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
            row_counts.append(docs_df.count())
        assert (
            row_counts[1] == row_counts[2] == n_deduplicated
            and row_counts[3] == row_counts[4]
        )
