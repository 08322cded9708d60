"""Quality rules with adaptive thresholds per language and source.

Metrics are computed once per text. Each signal's distribution is then summarised per group in a quantile sketch, and
thresholds are derived from the sketches and joined back to the metrics. Thresholds are outlier bounds based on the
interquartile range (IQR) rather than fixed percentiles, so no documents are dropped from a clean source.

The sketch is a histogram with geometrically growing buckets (Masson, Rim and Lee, "DDSketch", 2019), stored as rows.
Sketches merge by summing counts, so the thresholds do not depend on how the data was partitioned or batched.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    to_json,
    when,
)

from jobloom.llm.arrays import (
    mixed,
    dictionary_encode,
    offsets_to_segment_ids,
    get_string_buffers,
    segment_sums,
    split_words,
    slice_text_batches,
)
from jobloom.llm.corpus import (
    Columns,
    batch_to_columns,
    map_batches,
    text_hash,
    select_texts,
)
from jobloom.operators.spread import skew_lookup_join
from jobloom.workspace import materialize

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
# Quantiles have a relative error of at most 1%. Values below _LEAST_VALUE are clamped to the first bucket.
_GROWTH, _LEAST_VALUE = 1.02, 1e-4


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of text metrics, as a SQL expression. High outliers fail, as do low outliers if ``two_sided``.

    ``least_spread`` is a lower bound on the IQR, for groups where nearly all texts have the same value.
    """

    name: str
    ratio: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 0.6, two_sided=True
    ),
    QualitySignal("symbols", "try_divide(n_symbols, n_words)", 0.04),
    QualitySignal("capitals", "try_divide(n_capitals, word_chars)", 0.06),
    QualitySignal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.1),
    QualitySignal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.045),
)


def apply_quality_rules(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    *,
    reach: float = 4.0,
    min_group_docs: int = 50,
) -> DataFrame:
    """Check each row against thresholds derived from ``docs`` itself.

    Returns the columns of :func:`compute_text_metrics` and :func:`apply_thresholds`.

    Rows are evaluated individually, so null and duplicate ids pass through. A null language or source forms its own
    group. Null and empty texts fail the base rule, and a value equal to a threshold passes.
    """
    metrics = materialize(compute_text_metrics(docs), "measurements")
    sketches = materialize(build_sketches(metrics, signals), "sketches")
    limits = thresholds(sketches, signals, reach=reach, min_group_docs=min_group_docs)
    return apply_thresholds(metrics, materialize(limits, "thresholds"), signals)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``source`` and the following counts for each text:

    - ``n_words`` and ``word_chars``: words and their total length in code points;
    - ``n_symbols`` and ``n_capitals``: characters in ``SYMBOLS`` and uppercase ASCII letters;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any window of ``WINDOW_WORDS`` words that occurs more than once.
    """
    texts = select_texts(
        docs, text_hash(), col("lang").cast("string"), col("source").cast("string")
    )
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return map_batches(
        texts,
        _compute_batch_metrics,
        f"doc_id bigint, text_hash bigint, lang string, source string, {counts_ddl}",
    )


def build_sketches(
    metrics: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build sketches (``lang``, ``source``, ``signal``, ``bucket``, ``n``) from the texts that pass the base rule."""
    ratios = create_map(
        *(part for signal in signals for part in (lit(signal.name), expr(signal.ratio)))
    )
    values = metrics.where(f"NOT ({BASE_RULE})").select(
        "lang", "source", explode(ratios).alias("signal", "value")
    )
    bucket = F.round(
        log(greatest("value", lit(_LEAST_VALUE))) / math.log(_GROWTH)
    ).cast("int")
    return values.groupBy("lang", "source", "signal", bucket.alias("bucket")).agg(
        count("*").alias("n")
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches of several batches without rescanning the texts."""
    combined = functools.reduce(DataFrame.unionByName, sketches)
    return combined.groupBy("lang", "source", "signal", "bucket").agg(
        F.sum("n").alias("n")
    )


def thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    *,
    reach: float = 4.0,
    min_group_docs: int = 50,
) -> DataFrame:
    """Return ``lang``, ``source`` and ``limits``, a map from each signal to its ``low`` and ``high`` threshold.

    The thresholds are ``Q1 - reach * IQR`` and ``Q3 + reach * IQR``. A source with fewer than ``min_group_docs`` texts
    falls back to its language's merged sketch, or to the global sketch if the language is also too small.
    """
    source_stats = _compute_quartiles(
        sketches, _null_safe_join_key("lang", "source"), "own", "lang", "source"
    )
    lang_stats = _compute_quartiles(sketches, _null_safe_join_key("lang"), "language")
    global_stats = _compute_quartiles(sketches, lit(""), "overall").drop("group")
    stats = (
        source_stats.withColumn("group", _null_safe_join_key("lang"))
        .join(lang_stats, ["group", "signal"])
        .join(global_stats, "signal")
    )
    candidates = [
        when(col(f"{level}.n") >= min_group_docs, col(level))
        for level in ("own", "language")
    ]
    quartiles = coalesce(*candidates, "overall")
    min_iqr = create_map(
        *(
            lit(part)
            for signal in signals
            for part in (signal.name, float(signal.least_spread))
        )
    )
    margin = reach * greatest(
        quartiles["upper"] - quartiles["lower"], min_iqr[col("signal")]
    )
    bounds = struct(
        (quartiles["lower"] - margin).alias("low"),
        (quartiles["upper"] + margin).alias("high"),
    )
    limits = map_from_entries(collect_list(struct("signal", bounds)))
    return stats.groupBy("lang", "source").agg(limits.alias("limits"))


def apply_thresholds(
    metrics: DataFrame, limits: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Add ``base_failed``, ``failed_signals`` and ``kept``. Only the base rule applies to groups without thresholds."""

    def name_if_failed(signal: QualitySignal) -> Column:
        value = expr(signal.ratio)
        bounds = col("limits")[signal.name]
        return when(
            (value > bounds["high"])
            | (lit(signal.two_sided) & (value < bounds["low"])),
            signal.name,
        )

    join_key = _null_safe_join_key("lang", "source").alias("group")
    joined = skew_lookup_join(
        metrics.select("*", join_key),
        limits.select(join_key, "limits"),
        "group",
        "left",
    )
    failed = array_compact(array(*map(name_if_failed, signals)))
    flagged = joined.select(
        *metrics.columns,
        expr(BASE_RULE).alias("base_failed"),
        failed.alias("failed_signals"),
    )
    return flagged.withColumn(
        "kept", ~col("base_failed") & (size("failed_signals") == 0)
    )


def _null_safe_join_key(*columns: str) -> Column:
    """Combine the columns into a single join key in which nulls compare equal."""
    return to_json(array(*columns))


def _compute_quartiles(
    sketches: DataFrame, group_key: Column, output_col: str, *extra_cols: str
) -> DataFrame:
    """Merge the sketches by ``group_key`` and compute their lower and upper quartiles.

    Each window partition holds a single sketch, which has only a few hundred buckets.
    """
    merged = sketches.groupBy(
        group_key.alias("group"), *extra_cols, "signal", "bucket"
    ).agg(F.sum("n").alias("n"))
    window = Window.partitionBy("group", "signal")
    cumulative = merged.withColumn(
        "share", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    lower, upper = (
        F.pow(_GROWTH, F.min(when(col("share") >= q, col("bucket"))))
        for q in (0.25, 0.75)
    )
    summary = struct(F.sum("n").alias("n"), lower.alias("lower"), upper.alias("upper"))
    return cumulative.groupBy("group", *extra_cols, "signal").agg(
        summary.alias(output_col)
    )


def _compute_batch_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in slice_text_batches(batches):
        data, byte_offsets = get_string_buffers(batch["text"])
        words, offsets = split_words(batch["text"])
        yield {
            **batch_to_columns(batch),
            **_count_lines(batch["text"]),
            "n_words": np.diff(offsets),
            "word_chars": segment_sums(pc.utf8_length(words).to_numpy(), offsets),
            "n_symbols": _count_matches_per_text(is_symbol[data], byte_offsets),
            "n_capitals": _count_matches_per_text(
                (data >= ord("A")) & (data <= ord("Z")), byte_offsets
            ),
            "n_repeat_words": _count_matches_per_text(
                _flag_repeated_windows(
                    dictionary_encode(words)[0], offsets_to_segment_ids(offsets)
                ),
                offsets,
            ),
        }


def _count_matches_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_lines(texts: pa.Array) -> Columns:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate = pd.Index(
        offsets_to_segment_ids(offsets).astype(np.int64) << 32
        | dictionary_encode(lines)[0]
    ).duplicated()
    return {
        "n_lines": segment_sums(has_word, offsets),
        "n_dup_lines": segment_sums(has_word & is_duplicate, offsets),
    }


def _flag_repeated_windows(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within its text.

    Hashing narrows the windows down to a few candidates, which are then compared word by word.
    """
    n_windows = max(0, len(word_ids) - WINDOW_WORDS + 1)
    fields = [
        text_ids[:n_windows],
        *(word_ids[shift : shift + n_windows] for shift in range(WINDOW_WORDS)),
    ]
    within_text = text_ids[:n_windows] == text_ids[WINDOW_WORDS - 1 :]
    candidates = np.flatnonzero(
        pd.Index(functools.reduce(mixed, fields)).duplicated(keep=False) & within_text
    )
    is_repeated = pd.DataFrame(
        np.column_stack([field[candidates] for field in fields])
    ).duplicated(keep=False)
    mask = np.zeros(len(word_ids), bool)
    mask[candidates[is_repeated.to_numpy(bool), None] + np.arange(WINDOW_WORDS)] = True
    return mask
