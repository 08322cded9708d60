"""Predefined jobs over the ``documents``, ``labels`` and ``pages`` tables, with one report per operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, crc32, lit, lower, sha2, size, to_json

from jobloom.jobs.tables import read_table
from jobloom.llm.byte_pairs import BytePairCodec
from jobloom.llm.classifier import SubwordClassifier
from jobloom.llm.corpus import repartition_if_small
from jobloom.llm.exact_dedup import find_exact_copies, without_whitespace
from jobloom.llm.examples import in_fold
from jobloom.llm.line_dedup import LineRule, deduplicate_lines
from jobloom.llm.near_dedup import find_near_duplicates
from jobloom.llm.packing import PackingConfig, pack_documents
from jobloom.llm.page_archive import archive_pages, list_archived_pages
from jobloom.llm.quality_rules import apply_quality_rules
from jobloom.llm.suffix_tree import SuffixTreeModel
from jobloom.llm.tokenizer_files import tokenizer_path
from jobloom.llm.toxicity import learn_lexicon, score_toxicity
from jobloom.workspace import unique_folder_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes the base rule and its language and source thresholds."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_signals"
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, and report dropped line counts and cleaned text digests."""
    cleaned = deduplicate_lines(
        read_table(spark, data_dir, "documents"), LineRule(min_chars=20, min_docs=3)
    )
    n_dropped = size("dropped").cast("bigint").alias("n_dropped")
    return cleaned.select(
        "doc_id", "n_lines", n_dropped, sha2("text", 256).alias("kept_sha256")
    )


SHARED_LINE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
repeated AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> owner) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (coalesce(doc_id = owner, true)), ''))
        AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents, append EOS token id 2 to each, and pack them into 1,024-token sequences."""
    packed = pack_documents(
        docs,
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        2,
        PackingConfig(tokens=1024),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a suffix tree and its unigram root, fit on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = SuffixTreeModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded bytes."""
    codec = BytePairCodec.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return codec.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.85 on three-word shingles), keeping the smallest id."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    ).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on three of four label folds."""
    score = quality_classifier(spark, data_dir).probability("text").alias("score")
    return _select_predictions(
        repartition_if_small(read_table(spark, data_dir, "documents")).select(
            "doc_id", score
        ),
        QUALITY_THRESHOLD,
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    return SubwordClassifier.fit(
        read_table(spark, data_dir, "documents"),
        _load_training_labels(spark, data_dir, "quality"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and contributing terms, training on three of four label folds."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, _load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(
        score_toxicity(docs, lexicon), TOXICITY_THRESHOLD, "terms"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace. Keep the longest document, breaking ties by smallest id."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_exact_copies(docs, normalize=without_whitespace, keep_longest=True)
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPY_GROUPS_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM bare"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the archives back and list their records."""
    archive_dir = unique_folder_path(spark, "archives")
    archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "is_intact",
    ]
    return list_archived_pages(spark, archive_dir).select(columns)


def _label_is_held_out() -> Column:
    return in_fold(2, 4)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_label_is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scores: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        predicted,
        *extra_cols
    )
