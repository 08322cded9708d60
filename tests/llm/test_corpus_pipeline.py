import random
from pathlib import Path

import pytest

import corpus_pipeline
from jobloom.workspace import materialize
from tests.llm.corpora import CLASHING_NAMES, documents, make_edge_case_rows
from tests.support import get_sample_data_dir, read_table_rows


@pytest.fixture(scope="module")
def tables():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def clean_texts(tables):
    """Generate texts by sampling words from the English documents labelled as high quality."""
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(tables, "labels") if row["quality"]
    }
    rng = random.Random(1)
    texts = (
        row["text"]
        for row in read_table_rows(tables, "documents")
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    )
    words = " ".join(texts).split()
    return [" ".join(rng.choices(words, k=300)) for _ in range(60)]


def test_each_stage_drops_only_its_target_documents(spark, tables, clean_texts):
    clean_rows = [*enumerate(clean_texts[1:]), (None, clean_texts[0])]
    rejects_by_stage = {
        "quality_classifier": (101, clean_texts[1].replace(" ", " | ")),
        "quality_rules": (102, f"{clean_texts[2]} {clean_texts[2]}"),
        "exact_dedup": (103, clean_texts[3].replace(" ", "\n", 5)),
        "near_dedup": (104, f"{clean_texts[4]} and the"),
    }
    docs = documents(spark, [*clean_rows, clean_rows[7], *rejects_by_stage.values()])
    pending_rejects = dict(rejects_by_stage)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, tables), name)
        assert (
            filtered.dtypes == docs.dtypes
            and filtered.select(CLASHING_NAMES).distinct().count() == 1
        )
        del pending_rejects[name]
        assert {(row.doc_id, row.text) for row in filtered.collect()} == {
            *clean_rows,
            *pending_rejects.values(),
        }, name
        docs = filtered
    assert docs.count() == len(clean_rows)
    assert corpus_pipeline.pack_sequences(spark, docs, tables).filter(
        "piece = 0"
    ).count() == len(clean_rows)


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows(long_words=20_000)], ids=["no rows", "odd rows"]
)
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_returns_subset_of_input(spark, stage, rows):
    docs = documents(spark, rows)
    assert set(stage(spark, docs, get_sample_data_dir("sf0.001")).collect()) <= set(
        docs.collect()
    )


def test_run_packs_high_quality_documents_and_materializes_output(spark):
    tables = get_sample_data_dir("sf0.001")
    pieces = corpus_pipeline.run(spark, tables)
    packed_ids = {piece.doc_id for piece in pieces.collect()}
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(tables, "labels")
    }
    assert all(quality_by_id.get(doc_id, 1) for doc_id in packed_ids) and len(
        packed_ids & set(quality_by_id)
    ) > 0.8 * sum(quality_by_id.values())
    assert all(
        Path(file).parent.name.startswith("packing-") for file in pieces.inputFiles()
    )
