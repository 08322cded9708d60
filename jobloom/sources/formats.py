"""Infer file formats from extensions and resolve paths under a storage root."""

import posixpath
from dataclasses import dataclass, field

from jobloom.errors import InvalidPath


@dataclass(frozen=True)
class FileFormat:
    """A Spark format and the options implied by a file extension."""

    name: str
    options: dict[str, str] = field(default_factory=dict)


# Escape quotes by doubling them. Without the second option, the reader drops a NUL adjacent to a quote.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Options that round-trip strings and timestamps through CSV when set on both the sink and the source. By default
# Spark trims values, truncates timestamps to milliseconds and ends a record at every line break.
LOSSLESS_CSV = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    **DOUBLED_QUOTES,
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_TABULAR_OPTIONS = {"header": "true", "inferSchema": "true"}

_FORMATS = {
    "csv": FileFormat("csv", _TABULAR_OPTIONS),
    "tsv": FileFormat("csv", {**_TABULAR_OPTIONS, "sep": "\t"}),
    "json": FileFormat("json"),
    "jsonl": FileFormat("json"),
    "ndjson": FileFormat("json"),
    "txt": FileFormat("text"),
    "text": FileFormat("text"),
    "parquet": FileFormat("parquet"),
    "orc": FileFormat("orc"),
    "avro": FileFormat("avro"),
}

_COMPRESSIONS = {"gz": "gzip", "bz2": "bzip2"}


def get_extension(path: str) -> str:
    """Return the file extension without its dot, or an empty string if there is none. Leading dots are ignored."""
    return posixpath.splitext(path)[1].removeprefix(".")


def infer_format(path: str) -> FileFormat:
    """Infer the format from the path's extension, ignoring case and allowing a ``.gz`` or ``.bz2`` suffix."""
    normalized_path = path.lower().rstrip("/")
    compression = _COMPRESSIONS.get(get_extension(normalized_path))
    file_format = _FORMATS.get(
        get_extension(
            posixpath.splitext(normalized_path)[0] if compression else normalized_path
        )
    )
    if file_format is None:
        raise InvalidPath(f"the extension of {path!r} is none of {', '.join(_FORMATS)}")
    return FileFormat(
        file_format.name,
        file_format.options | ({"compression": compression} if compression else {}),
    )


def resolve_under_root(root: str, path: str) -> str:
    """Resolve ``path`` relative to ``root``, even if it has a leading slash. Reject paths not below the root."""
    relative_path = posixpath.normpath(path.lstrip("/"))
    if relative_path.split("/")[0] in (".", ".."):
        raise InvalidPath(f"{path!r} is not inside the storage root")
    return f"{root.rstrip('/')}/{relative_path}"
