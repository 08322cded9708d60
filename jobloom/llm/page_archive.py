"""Store web pages in WARC archives, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    map_from_arrays,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from jobloom.llm.corpus import sanitize_text
from jobloom.llm.warc import CHUNK_BYTES, split_into_chunks, read_chunks, write_archives
from jobloom.operators.spread import skew_lookup_join
from jobloom.workspace import materialize, temporary_folder

# The WARC profile for revisit records, and the base32 alphabets used by Spark and by RFC 4648.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets a response
    record and the others get revisit records that refer to it. Smaller payloads are always written as responses.

    Null HTML is written as empty, and a null URL as ``about:blank``. A null ``page_id`` is omitted and ranks lowest.
    Rows that are identical in all three columns produce a single record. Other ties go to the larger record ID.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        sanitize_text(coalesce("url", lit("about:blank"))).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    captures = captures.withColumn("digest", sha1("payload")).withColumn(
        "record_id", _record_id()
    )
    with temporary_folder(pages.sparkSession) as scratch:
        metadata = captures.withColumn(
            "n_bytes", length("payload").cast("bigint")
        ).drop("payload")
        metadata = materialize(metadata, "captures", scratch)
        by_payload = metadata.filter(col("n_bytes") >= min_revisit_bytes).groupBy(
            "digest", "n_bytes"
        )
        payload_stats = by_payload.agg(
            F.max(struct("page_id", "record_id", "url")).alias("original"),
            count("*").alias("n"),
        )
        originals = materialize(
            payload_stats.filter("n > 1").drop("n"), "originals", scratch
        )
        headers = _build_record_headers(
            skew_lookup_join(metadata, originals, ["digest", "n_bytes"], "left"), date
        )
        return write_archives(
            headers,
            captures.select(
                "record_id", split_into_chunks(col("payload"), chunk_bytes)
            ),
            archive_dir,
        )


def list_archived_pages(
    spark: SparkSession, archive_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Scan the archives in full and return one row per response or revisit record.

    Returns ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to`` (the ``page_id`` of a revisit's
    response), the ``payload_bytes`` and ``payload_digest`` computed from the full payload, and ``is_intact`` (whether
    the computed digest matches the declared one). A revisit whose response is missing has nulls and is not intact.
    """
    records = (
        read_chunks(spark, archive_dir, chunk_bytes)
        .filter("is_last")
        .selectExpr(
            "try_cast(headers['page-id'] AS bigint) AS page_id",
            "headers['warc-target-uri'] AS url",
            "record_id",
            "headers['warc-type'] AS record_type",
            "headers['warc-refers-to'] AS original_id",
            "headers['warc-payload-digest'] AS declared",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
        )
    )
    records = materialize(records, "records")
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *payload_cols
    )
    revisits = skew_lookup_join(
        records.filter("record_type = 'revisit'").drop(*payload_cols),
        originals,
        "original_id",
        "left",
    )
    is_intact = coalesce(
        col("declared") == concat(lit("sha1:"), "payload_digest"), lit(False)
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "url",
        "record_id",
        "record_type",
        "refers_to",
        *payload_cols,
        is_intact.alias("is_intact"),
    )


def _build_record_headers(captures: DataFrame, date: str) -> DataFrame:
    is_revisit = col("original.record_id") != col("record_id")
    revisit_headers = {
        "WARC-Profile": lit(_IDENTICAL_PAYLOAD),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": lit(date),
    }
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("digest"))),
        **{name: when(is_revisit, value) for name, value in revisit_headers.items()},
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    return captures.select(
        "record_id",
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        format_string(_HTTP_HEADER_TEMPLATE, "n_bytes")
        .cast("binary")
        .alias("preamble"),
        when(is_revisit, 0).otherwise(col("n_bytes")).alias("payload_bytes"),
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that a capture keeps the same ID across task retries."""
    sha1_hex = sha1(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        sha1_hex, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-a$4-$5>"
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping each group of ten hex digits to eight base32 digits."""
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)
