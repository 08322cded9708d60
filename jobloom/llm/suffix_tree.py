"""A probabilistic suffix tree over words (Ron, Singer and Tishby, "The power of amnesia", 1996).

Tokens are the ASCII-lowercased words of a text, followed by an EOS token. The root is a unigram model with add-one
smoothing. Deeper nodes are contexts of one or more preceding tokens. Each depth is counted exactly in one pass over
the corpus. A context is retained if its next-token distribution diverges from that of its parent (its next shorter
suffix), and each token is scored in its longest retained context.

The tree grows with the corpus, so it is stored as an n-gram table and applied with joins. Every suffix of a retained
context is also retained, so a token's log probability is its root log probability plus one term per suffix. That term
is the context's backoff weight, corrected if the token is one of its successors. A text's score is therefore a sum over
its n-grams: each contributes its backoff weight as a context, and its correction as a (context, successor) pair.
"""

import functools
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, octet_length

from jobloom.llm.corpus import select_texts
from jobloom.llm.gram_sums import sum_ngram_weights
from jobloom.llm.ngrams import GramFilter, count_ngrams, count_words
from jobloom.operators.spread import skew_lookup_join
from jobloom.workspace import (
    materialize,
    materialize_counted,
    shuffles_released,
    temporary_folder,
)

_MAX_HOT_KEY_BYTES = 64


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing settings. Contexts and (context, successor) pairs must occur at least ``min_count`` times.

    A context is retained if its count times its Kullback-Leibler divergence from its parent exceeds a per-successor
    cost of ``penalty`` times half the log of the token count; a penalty of 1 gives the Bayesian information criterion.
    Each successor's count is reduced by ``discount``, and the remaining probability mass backs off to the parent.
    """

    max_depth: int = 3
    min_count: int = 5
    penalty: float = 0.5
    discount: float = 0.75


@dataclass(frozen=True)
class SuffixTreeModel:
    """A suffix tree language model fitted on ``n_tokens`` training tokens.

    ``vocabulary`` holds the ``word`` and count ``n`` of each of the ``n_distinct`` distinct tokens, and ``contexts``
    holds each retained ``context``. ``grams`` has ``n_grams`` rows: a ``gram``, its ``length`` and count ``n``, and
    each occurrence's contribution to a text's ``n_known`` words, their ``log_count`` and the ``gain`` over the root.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    contexts: DataFrame
    grams: DataFrame
    n_grams: int
    max_depth: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> "SuffixTreeModel":
        """Fit the model on all rows, including duplicates. If the input is empty, every token has probability 1."""
        texts = select_texts(docs).select("text")
        aggregates = {"tokens": F.sum("n"), "distinct": count("*")}
        with shuffles_released(docs.sparkSession):
            vocabulary, totals = materialize_counted(
                count_words(texts), "vocabulary", **aggregates
            )
        n_tokens = totals["tokens"] or 0
        n_distinct = totals["distinct"]
        unigrams = vocabulary.selectExpr("word AS gram", "n", "1 AS length")

        with shuffles_released(docs.sparkSession), temporary_folder(
            docs.sparkSession
        ) as temp_dir:
            counts = _count_frequent_ngrams(
                texts, unigrams, n_tokens, settings, temp_dir
            )
            edges = _build_edges(counts, n_tokens + n_distinct + 1, settings, temp_dir)
            contexts = materialize(
                _prune_contexts(edges, n_tokens, settings, temp_dir), "contexts"
            )
            ngrams, totals = materialize_counted(
                _compute_ngram_weights(unigrams, edges, contexts), "grams", n=count("*")
            )
        return cls(
            vocabulary,
            n_tokens,
            n_distinct,
            contexts,
            ngrams,
            totals["n"],
            settings.max_depth,
        )

    def score(self, docs: DataFrame, hot_grams: int = 500_000) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row's text.

        ``score`` uses the full tree and ``base_score`` only the root. A null or empty text is a single EOS token. Rows
        with null or duplicate ids are scored normally.

        The most frequent n-grams, at most ``hot_grams`` of each length, are held in memory by each task, and the rest
        are joined. This only affects performance: the scores are the same for any value.
        """
        is_hot = (col("n") * float(hot_grams) >= self.n_tokens) & (
            octet_length("gram") <= _MAX_HOT_KEY_BYTES
        )
        sums = sum_ngram_weights(
            docs, self.grams, self.n_grams, self.max_depth + 1, is_hot
        )
        base_score = col("log_count") - col("n_tokens") * math.log10(
            self.n_tokens + self.n_distinct + 1
        )
        scores = base_score.alias("base_score"), (base_score + col("gain")).alias(
            "score"
        )
        return sums.select("doc_id", "n_tokens", "n_known", *scores)


def _count_frequent_ngrams(
    texts: DataFrame,
    unigrams: DataFrame,
    n_tokens: int,
    settings: TreeSettings,
    temp_dir: str,
) -> DataFrame:
    """Return ``gram``, ``n`` and ``length`` for n-grams of up to ``max_depth + 1`` tokens that meet ``min_count``."""
    tables = [unigrams.filter(col("n") >= settings.min_count)]
    for length in range(2, settings.max_depth + 2):
        if not (n_shorter := tables[-1].count()):
            break
        counts = count_ngrams(
            texts,
            length,
            settings.min_count,
            GramFilter.of(tables[-1], n_shorter),
            n_tokens,
        )
        tables.append(
            materialize(counts, "counts", temp_dir).withColumn("length", lit(length))
        )
    return functools.reduce(DataFrame.unionByName, tables)


def _build_edges(
    counts: DataFrame, root_total: int, settings: TreeSettings, temp_dir: str
) -> DataFrame:
    """Build an edge from ``context`` to successor for each n-gram of two or more tokens.

    ``own`` is the successor's probability in that context, and ``inherited`` is its probability in the parent.
    Neither join drops rows, because an n-gram's prefix and suffix are at least as frequent as the n-gram itself.
    """
    within_depth = col("length") <= settings.max_depth
    edges = counts.filter("length > 1").selectExpr(
        "*", "substring_index(gram, ' ', length - 1) AS context"
    )
    edges = skew_lookup_join(
        edges,
        counts.filter(within_depth).selectExpr("gram AS context", "n AS n_context"),
        "context",
    )
    discounted_prob = ((col("n") - settings.discount) / col("n_context")).alias("own")
    edges = materialize(
        edges.select("gram", "length", "n", "n_context", discounted_prob),
        "edges",
        temp_dir,
    )

    root_probs = counts.filter("length = 1").select("gram", (col("n") + 1) / root_total)
    parent_probs = root_probs.union(
        edges.filter(within_depth).select("gram", "own")
    ).toDF("suffix", "inherited")
    edges = skew_lookup_join(
        edges.selectExpr("*", "substring_index(gram, ' ', 1 - length) AS suffix"),
        parent_probs,
        "suffix",
    )
    edges = materialize(edges.drop("suffix"), "edges", temp_dir)
    return edges.selectExpr("*", "substring_index(gram, ' ', length - 1) AS context")


def _prune_contexts(
    edges: DataFrame, n_tokens: int, settings: TreeSettings, temp_dir: str
) -> DataFrame:
    """Keep the contexts that diverge from their parent, along with all their suffixes.

    ``backoff`` is the log10 ratio of a non-successor token's probability in the context to that in the parent.
    """
    leftover_mass = 1 - F.sum("own")
    backoff = log(leftover_mass / (1 - F.sum("inherited")))
    divergence = (
        F.sum(col("own") * log(col("own") / col("inherited"))) + leftover_mass * backoff
    )
    cost = settings.penalty * count("*") * math.log(n_tokens + 1) / 2
    stats = edges.groupBy(
        "context", (col("length") - 1).alias("depth"), "n_context"
    ).agg(
        (backoff / math.log(10)).alias("backoff"),
        (col("n_context") * divergence > cost).alias("diverges"),
    )
    stats = materialize(stats, "tested", temp_dir)
    suffixes = "explode(transform(sequence(1, depth), n -> substring_index(context, ' ', -n))) AS context"
    return stats.join(
        stats.filter("diverges").selectExpr(suffixes).distinct(), "context", "semi"
    ).drop("diverges")


def _compute_ngram_weights(
    unigrams: DataFrame, edges: DataFrame, contexts: DataFrame
) -> DataFrame:
    successors = skew_lookup_join(
        edges, contexts.select("context", "backoff"), "context"
    )
    gains = (
        successors.selectExpr(
            "gram", "length", "n", "log10(own / inherited) - backoff AS gain"
        )
        .union(contexts.select("context", "depth", "n_context", "backoff"))
        .union(unigrams.select("gram", "length", "n", lit(0.0)))
    )
    ngrams = gains.groupBy("gram", "length", "n").agg(F.sum("gain").alias("gain"))
    return ngrams.selectExpr(
        "*",
        "if(length = 1, 1, 0) AS n_known",
        "if(length = 1, log10(n + 1), 0) AS log_count",
    )
