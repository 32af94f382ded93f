from collections import Counter

import pytest

import corpus_pipeline
from boardtape.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    count_shuffles_with_column,
)
from tests.support import read_input, to_records, values


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, data_dir))
    return results


def test_each_stage_produces_expected_output(spark, sample):
    documents = spark.read.parquet(f"{sample}/documents.parquet")
    *filtered, packed = run_stages(spark, documents, sample).values()
    assert all(df.dtypes == documents.dtypes for df in filtered)
    high_quality, non_toxic, deduplicated, mixed = (
        values(df, "doc_id", "text") for df in filtered
    )
    labels = {row["doc_id"]: row for row in read_input(sample, "labels")}

    def count_labelled(rows, column, value):
        return sum(
            labels[doc_id][column] == value for doc_id, _ in rows if doc_id in labels
        )

    assert count_labelled(high_quality, "quality", 0) <= 0.01 * count_labelled(
        high_quality, "quality", 1
    )
    assert count_labelled(non_toxic, "toxic", 1) <= 0.2 * count_labelled(
        high_quality, "toxic", 1
    )
    assert count_labelled(non_toxic, "toxic", 0) >= 0.97 * count_labelled(
        high_quality, "toxic", 0
    )
    assert set(deduplicated) < set(non_toxic) < set(high_quality) and len(
        {text for _, text in deduplicated}
    ) == len(deduplicated)

    copy_counts = Counter(doc_id for doc_id, _ in mixed)
    assert (
        copy_counts.keys() < dict(deduplicated).keys()
        and 1 < max(copy_counts.values()) <= 3
    )
    words_before, words_after = (
        sum(len(text.split()) for _, text in rows) for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(words_before, abs=10)
    assert (
        Counter(chunk["doc_id"] for chunk in to_records(packed) if chunk["start"] == 0)
        == copy_counts
    )
    assert values(corpus_pipeline.run(spark, sample)) == values(packed)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tiny, rows, name, stage):
    documents = make_documents_df(spark, rows, clashing=True)
    result = materialize(stage(spark, documents, tiny))
    assert result.isEmpty() == (not rows)
    assert name == "packing" or result.dtypes == documents.dtypes


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_one_of_each_group, corpus_pipeline.mix_to_weights]
)
def test_text_column_is_shuffled_once(spark, tiny, as_if_large, stage):
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    assert count_shuffles_with_column(stage(spark, documents, tiny), "text") == 1
