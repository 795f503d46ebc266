from collections import Counter

import pytest

import corpus_pipeline
from spokemart.llm.corpus import store
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.llm.test_packing import count_gapless_sequences

CLEAN_DOCUMENTS = [
    (n, generate_text(n, 120, line_words=20), "en", f"source {n % 3}")
    for n in range(100, 190)
]
FOOTER = "\nAll of this was written by one of our {} editors"
DIRTY_DOCUMENTS = [
    (1, "buy now " * 100, "en", "source 0"),
    (2, generate_text(2, 120).replace(" ", "$$$ "), "en", "source 0"),
    (3, generate_text(3, 120) + FOOTER.format(7), "en", "source 0"),
    (4, generate_text(4, 120) + FOOTER.format(8), "en", "source 0"),
    (200, CLEAN_DOCUMENTS[0][1], "en", "source 0"),
    (201, CLEAN_DOCUMENTS[1][1].replace("\n", " "), "en", "source 0"),
]


@pytest.fixture(scope="module")
def after(spark):
    """Return each stage's output keyed by stage name, plus the source DataFrame under "input"."""
    docs_df = add_conflicting_columns(
        table(
            spark,
            "documents",
            [*CLEAN_DOCUMENTS, *DIRTY_DOCUMENTS, *make_edge_case_documents()],
        )
    )
    stage_outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = store(stage(spark, docs_df, ""))
    return stage_outputs


def lost(before_df, after_df) -> Counter:
    return Counter(
        doc_id
        for (doc_id,) in (
            collect_multiset(before_df, "doc_id") - collect_multiset(after_df, "doc_id")
        ).elements()
    )


def test_all_stages_except_last_preserve_schema(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert after[name].dtypes == after["input"].dtypes
        assert_conflicting_columns_preserved(after[name])


def test_quality_rules_drop_low_quality_and_short_documents(after):
    short_doc_ids = [9001, 9002, 9003, None, -(2**63), 2**63 - 1]
    assert lost(after["input"], after["quality_rules"]) == Counter(
        [1, 2, *short_doc_ids]
    )


def test_line_dedup_removes_repeated_footer_and_exact_duplicate(after):
    filtered_df = after["quality_rules"]
    deduped_df = after["line_dedup"]
    assert lost(filtered_df, deduped_df) == Counter([200])
    assert collect_multiset(deduped_df, "doc_id", "text") - collect_multiset(
        filtered_df, "doc_id", "text"
    ) == {(4, generate_text(4, 120)): 1}
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_multiset(deduped_df, "text", "n_chars")
    )


def test_near_dedup_removes_whitespace_variant_and_duplicate_row(after):
    assert lost(after["line_dedup"], after["simhash_near_dedup"]) == Counter(
        [201, 9008]
    )


def test_small_sources_are_upsampled_and_all_copies_are_packed(after):
    copy_counts = collect_multiset(after["source_mixing"], "doc_id")
    assert {copy_counts[(row[0],)] for row in CLEAN_DOCUMENTS} <= {2, 3}
    packed_df = after["best_fit_packing"]
    assert collect_multiset(packed_df.filter("piece = 0"), "doc_id") == copy_counts
    total_tokens = packed_df.selectExpr("sum(length)").first()[0]
    assert count_gapless_sequences(packed_df, 2048) < 1.1 * total_tokens / 2048


def test_empty_corpus(spark, tmp_path):
    table(spark, "documents", []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
