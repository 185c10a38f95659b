import pytest

import corpus_pipeline
from filingtone.workspace import materialize_table
from tests.compare import assert_rows_equal
from tests.llm.prose import random_text


def test_each_stage_drops_only_its_target_rows(spark, corpus_dir, documents):
    benchmark_text = spark.read.parquet(f"{corpus_dir}/benchmark.parquet").first().text
    long_text = random_text(60_000, 1)
    clean_rows = [
        (2, "copied"),
        (3, long_text),
        (7, ""),
        (8, "twice"),
        (None, "nameless"),
    ]
    # The toxic text is synthetic test data.
    bad_rows_by_stage = {
        "toxicity": [(9, "you stupid worthless idiot")],
        "exact_dedup": [(1, "copied"), (6, None), (8, "twice")],
        "simhash_near_dedup": [(4, long_text + " more")],
        "benchmark_decontamination": [(5, f"{random_text(50, 2)} {benchmark_text}")],
    }
    docs_df = documents(*clean_rows, *sum(bad_rows_by_stage.values(), []))
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs_df = materialize_table(stage(spark, docs_df, corpus_dir))
        del bad_rows_by_stage[name]
        assert docs_df.dtypes == documents().dtypes
        assert_rows_equal(
            docs_df, documents(*clean_rows, *sum(bad_rows_by_stage.values(), []))
        )
    digests_df = encode(spark, docs_df, corpus_dir).select("doc_id", "decoded_sha256")
    assert_rows_equal(digests_df, docs_df.selectExpr("doc_id", "sha2(text, 256)"))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_table(spark, samples, documents, stage):
    assert stage(spark, documents(), f"{samples}/sf0.001").isEmpty()


def test_run_encodes_most_documents_without_duplicates(spark, corpus_dir, corpus_rows):
    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    assert 0.7 < len(encoded) / len(corpus_rows) < 0.9
    assert len({row.decoded_sha256 for row in encoded}) == len(encoded)
    assert all(len(row.ids) == 4 * row.n_tokens for row in encoded)


def test_run_handles_empty_corpus(spark, samples, tmp_path):
    for name, predicate in (
        ("documents", "false"),
        ("labels", "true"),
        ("benchmark", "true"),
    ):
        spark.read.parquet(f"{samples}/sf0.001/{name}.parquet").filter(
            predicate
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
