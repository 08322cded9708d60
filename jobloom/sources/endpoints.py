"""Source and sink definitions for a job."""

from dataclasses import dataclass, field

from jobloom.documents import Document


class Endpoint(Document):
    """Base class for sources and sinks."""

    format: str
    options: dict[str, str]

    def option(self, name: str, default: str | None = None) -> str | None:
        """Return an option's value. As in Spark, option names are case-insensitive."""
        return {key.lower(): value for key, value in self.options.items()}.get(
            name.lower(), default
        )

    def is_format(self, *formats: str) -> bool:
        return self.format.lower() in formats


@dataclass(frozen=True)
class Source(Endpoint):
    """A file, directory, glob pattern or database table, read as the dataset ``name``.

    ``options`` are passed to Spark's reader unchanged. ``schema`` is a DDL string such as ``"id bigint, name string"``;
    setting it skips the schema inference pass for CSV, JSON and XML.
    """

    name: str
    format: str
    path: str
    options: dict[str, str] = field(default_factory=dict)
    schema: str | None = None


@dataclass(frozen=True)
class Sink(Endpoint):
    """A destination for the dataset ``input`` that overwrites any previous output at ``path``.

    By default ``path`` is a directory of part files, with one level of ``column=value`` partition directories per
    column in ``partition_by``. With ``single_file`` it is exactly one file.
    """

    input: str
    format: str
    path: str
    options: dict[str, str] = field(default_factory=dict)
    single_file: bool = False
    partition_by: tuple[str, ...] = ()
