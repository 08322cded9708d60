"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from pyspark.sql import SparkSession

# IANA time zones that Spark accepts but Java's available zone ids omit.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to seconds since the Unix epoch, truncating toward zero."""
    return f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT)"


def microseconds_between(start: str, end: str) -> str:
    """Compute elapsed microseconds. ``timestampdiff`` would use the session time zone, which can have DST gaps."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(19, 6)) * 1000000 AS BIGINT)"


def get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA time zones this session supports. ``convert_timezone`` fails the job on any other name."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return sorted(
        {
            *_UNLISTED_ZONES,
            *(name for name in zone_ids if not name.startswith("SystemV/")),
        }
    )
