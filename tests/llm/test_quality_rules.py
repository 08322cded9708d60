import random
import statistics

import pytest

from jobloom.llm.quality_rules import (
    QualitySignal,
    apply_quality_rules,
    apply_thresholds,
    compute_text_metrics,
    merge_sketches,
    build_sketches,
    thresholds,
)
from tests.llm.by_hand import COUNT_COLUMNS, reference_text_metrics
from tests.llm.corpora import (
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def make_symbol_heavy_text(rng: random.Random) -> str:
    return " ".join(f"{word}|" for word in generate_words(rng, 200))


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n", "é#\n"], k=n % 60))
        for n in range(400)
    ]
    text_at_repeat_limit = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*random_texts, "a b c d e", "a b c d e", text_at_repeat_limit], 100
        ),
    ]
    result = apply_quality_rules(documents(spark, rows))
    expected = [(doc_id, *reference_text_metrics(text)) for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert result.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_thresholds_are_learned_per_source(spark, as_if_large):
    rng = random.Random(2)
    rows = [(n, generate_text(rng, 200), "en", "web") for n in range(300)]
    rows += [(n, make_symbol_heavy_text(rng), "en", None) for n in range(300, 360)]
    rows += [
        (-1, make_symbol_heavy_text(rng), "en", "web"),
        (-2, generate_text(rng, 200).upper(), "en", None),
    ]
    rows += [
        (-3, make_symbol_heavy_text(rng), "en", "too small"),
        (-4, make_symbol_heavy_text(rng), None, "too small"),
    ]
    rejected = (
        apply_quality_rules(documents(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "failed_signals")
    )
    assert_same_rows(
        rejected,
        [(-1, ["symbols"]), (-2, ["capitals"]), (-3, ["symbols"]), (-4, ["symbols"])],
    )


def test_merged_sketches_match_full_sketch_and_estimate_quartiles(spark):
    rng = random.Random(3)
    signals = [QualitySignal("length", "double(n_words)", 0.0, two_sided=True)]
    lengths = [rng.randrange(20, 400) for _ in range(401)]
    metrics_df = compute_text_metrics(
        documents(spark, enumerate(" ".join(map(str, range(n))) for n in lengths))
    ).cache()
    merged = merge_sketches(
        *(
            build_sketches(metrics_df.filter(f"doc_id % 3 = {shard}"), signals)
            for shard in range(3)
        )
    )
    assert_same_rows(merged, build_sketches(metrics_df, signals))

    thresholds_df = thresholds(merged, signals, reach=0)
    q1, _, q3 = statistics.quantiles(lengths, method="inclusive")
    assert tuple(thresholds_df.first().limits["length"]) == pytest.approx(
        (q1, q3), rel=0.01
    )
    assert apply_thresholds(metrics_df, thresholds_df, signals).filter(
        "kept"
    ).count() == pytest.approx(200, abs=8)
    metrics_df.unpersist()


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_only_input(spark, rows):
    assert_same_rows(
        apply_quality_rules(documents(spark, rows)).select("doc_id", "kept"),
        [(1, False)] * len(rows),
    )
