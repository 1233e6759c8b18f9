from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.segmentation import decode_segmentations
from tests.llm.support import (
    by_id,
    make_toxic_text,
    make_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_pipeline_removes_injected_defects_and_preserves_clean_documents(
    spark, frame, tmp_path
):
    toxic_ids = set(range(0, 300, 5))
    texts = {
        doc_id: (
            make_toxic_text(doc_id)
            if doc_id in toxic_ids
            else make_text(doc_id, 60, per_line=15)
        )
        for doc_id in range(300)
    }
    long_text = make_text(1000, 50_000, per_line=50_000)
    texts |= {
        300: texts[1],
        301: f"{make_text(301)}\n{texts[2]}",
        302: long_text,
        303: f"{long_text} w1",
        304: None,
        305: "",
    }
    rows = [
        (
            doc_id,
            text,
            None,
            "hot" if doc_id < 220 else ("a", None)[doc_id % 2],
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    documents_df = frame(
        DOCUMENT_SCHEMA, [*rows, rows[3], (None, "no id", "en", "a", 5)]
    )
    with_conflicting_columns(
        documents_df, "score", "kept", "slot", "n_lines"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    frame(
        LABEL_SCHEMA, [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(250)]
    ).write.parquet(f"{tmp_path}/labels.parquet")

    encoded_df = corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "out").iterdir())[:4]
    ]
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs)
    non_toxic, line_deduped, near_deduped, mixed = map(by_id, stage_dfs)

    assert set(texts) - set(non_toxic) == toxic_ids
    assert set(non_toxic) - set(line_deduped) == {300}
    assert {
        doc_id for doc_id in line_deduped if line_deduped[doc_id] != non_toxic[doc_id]
    } == {301}
    assert (line_deduped[301].text, line_deduped[301].n_chars) == (
        make_text(301),
        len(make_text(301)),
    )
    assert set(line_deduped) - set(near_deduped) == {303, 305}
    dropped_by_source = Counter(
        near_deduped[doc_id].source for doc_id in set(near_deduped) - set(mixed)
    )
    assert set(dropped_by_source) == {"hot"} and dropped_by_source["hot"] > 30
    assert len({row.source for row in list(mixed.values())[:48]}) == 3
    decoded = {
        (row.doc_id, row.text)
        for row in decode_segmentations(encoded_df).drop("ids").collect()
    }
    assert decoded == {(doc_id, row.text or "") for doc_id, row in mixed.items()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, frame, tmp_path, name, stage
):
    frame(LABEL_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    rows = [
        (1, "a\nb\nc", "en", "s", 5),
        (1, "a\nb\nc", "en", "s", 5),
        (2, None, None, None, None),
        (None,) * 5,
    ]
    edge_case_df = with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, rows),
        "predicted",
        "n_removed",
        "kept",
        "slot",
        "place",
        "ids",
    )
    result_df = stage(spark, edge_case_df, str(tmp_path))
    if name == "sentencepiece":
        assert Counter(row.doc_id for row in result_df.collect()) == {
            1: 4,
            2: 1,
            None: 1,
        }
    else:
        assert by_id(result_df) == {1: rows[0], 2: rows[2]}
    assert stage(spark, frame(DOCUMENT_SCHEMA, []), str(tmp_path)).collect() == []
