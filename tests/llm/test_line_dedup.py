import random
from collections import defaultdict

import numpy as np
import pytest

from jobloom.llm.cuckoo import CuckooFilter
from jobloom.llm.line_dedup import LineIndex, LineRule, deduplicate_lines, restore_lines
from tests.llm.corpora import documents, lower, make_edge_case_rows
from tests.support import assert_same_rows

FOOTER = "All Rights Reserved, 20"


def corpus(seed: int, doc_ids: range, n_lines: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    lines = [f"line number {i} of this corpus" for i in range(n_lines)]
    lines += [
        FOOTER,
        f" {FOOTER.upper()}\r",
        "",
        "short",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "\xa0" + FOOTER,
    ]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(n_lines // 6))))
        for doc_id in doc_ids
    ]


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }

    def clean_document(doc_id: int | None, text: str | None) -> tuple:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or keep_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        return (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    return [clean_document(*row) for row in rows]


def summarize_cleaned(cleaned):
    return cleaned.selectExpr("doc_id", "text", "n_lines", "size(dropped)")


def test_line_dedup_matches_reference_and_is_reversible(spark, as_if_large):
    rows = [
        *make_edge_case_rows(),
        *corpus(1, range(100, 160)),
        (None, FOOTER),
        (7, FOOTER),
        (7, f"x\n{FOOTER}\n"),
        (7, FOOTER),
    ]
    rows.append((99, f"{FOOTER}\nkept\n" * 50_000))
    cleaned = deduplicate_lines(documents(spark, rows))
    assert_same_rows(summarize_cleaned(cleaned), reference_line_dedup(rows))
    assert_same_rows(
        restore_lines(cleaned), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_incremental_index_updates_match_full_rebuild(spark, tmp_path):
    initial_rows = corpus(2, range(12))
    new_rows = corpus(3, range(12, 70), n_lines=600)
    LineIndex.build(documents(spark, initial_rows), n_shards=2).save(
        str(tmp_path / "index")
    )
    index = LineIndex.load(spark, str(tmp_path / "index"))
    after_insert = index.insert(documents(spark, new_rows + initial_rows[:3]))
    assert_same_rows(
        summarize_cleaned(
            after_insert.clean(documents(spark, initial_rows + new_rows))
        ),
        reference_line_dedup(initial_rows + new_rows),
    )

    remaining_rows = initial_rows[2:] + new_rows[:20]
    after_delete = after_insert.delete(
        documents(spark, [*initial_rows[:2], *new_rows[20:], (None, ""), (999, "")])
    )
    assert_same_rows(
        summarize_cleaned(after_delete.clean(documents(spark, remaining_rows))),
        reference_line_dedup(remaining_rows),
    )
    assert_same_rows(
        after_delete.counts, LineIndex.build(documents(spark, remaining_rows)).counts
    )
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.fingerprints, "<u2"))
        for row in after_delete.filters.collect()
    )
    assert n_fingerprints == after_delete.counts.filter("n_docs >= 3").count()


def test_filter_false_positives_do_not_drop_lines(spark):
    rows = corpus(4, range(20))
    full_index = LineIndex.build(documents(spark, rows), LineRule(min_docs=1))
    index = LineIndex(
        LineRule(),
        full_index.n_shards,
        full_index.references,
        full_index.counts,
        full_index.filters,
    )
    assert_same_rows(
        summarize_cleaned(index.clean(documents(spark, rows))),
        reference_line_dedup(rows),
    )


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(1).integers(
        -(2**63), 2**63, (2, 20_000)
    )
    cuckoo = CuckooFilter(CuckooFilter.holding(members).to_bytes())
    assert (
        cuckoo.contains(members).all() and cuckoo.contains(non_members).mean() < 0.001
    )
    cuckoo.remove(members[::2])
    assert (
        cuckoo.contains(members[1::2]).all()
        and cuckoo.contains(members[::2]).mean() < 0.001
    )
    with pytest.raises(KeyError):
        cuckoo.remove(non_members)


def test_cuckoo_filter_reaches_90_percent_load_before_overflow():
    hashes = np.random.default_rng(2).integers(-(2**63), 2**63, 5000)
    cuckoo = CuckooFilter(bytes(2 * 4096))
    assert cuckoo.add(hashes[:3700]) and cuckoo.contains(hashes[:3700]).all()
    assert not cuckoo.add(hashes[3700:])
