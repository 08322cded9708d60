"""Job definitions, and templates that become jobs once their sources and sinks are bound."""

import string
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import TypeVar

from jobloom.documents import Document
from jobloom.errors import InvalidDocument, MissingSink, MissingSource
from jobloom.plans.steps import Step, validate_dataset_references
from jobloom.sources.endpoints import Sink, Source

SourceBinding = TypeVar("SourceBinding")
SinkBinding = TypeVar("SinkBinding")


@dataclass(frozen=True)
class Job(Document):
    """Sources to read, steps to apply in order, and sinks to write."""

    sources: tuple[Source, ...]
    transformations: tuple[Step, ...]
    sinks: tuple[Sink, ...]

    def check(self) -> None:
        """Validate dataset references without reading any data. Column and expression validation is left to Spark."""
        validate_dataset_references(
            (source.name for source in self.sources),
            self.transformations,
            (sink.input for sink in self.sinks),
        )

    def with_paths(self, **substitutions: str) -> "Job":
        """Substitute the ``${name}`` placeholders in all source and sink paths."""

        def resolve_path(endpoint):
            try:
                return replace(
                    endpoint,
                    path=string.Template(endpoint.path).substitute(substitutions),
                )
            except (KeyError, ValueError) as error:
                raise InvalidDocument(
                    f"cannot fill in the path {endpoint.path!r}: {error}"
                ) from error

        return replace(
            self,
            sources=tuple(map(resolve_path, self.sources)),
            sinks=tuple(map(resolve_path, self.sinks)),
        )

    def with_single_files(self) -> "Job":
        return replace(
            self, sinks=tuple(replace(sink, single_file=True) for sink in self.sinks)
        )


@dataclass(frozen=True)
class Slot(Document):
    """A template input or output that is not yet bound to a file."""

    name: str


@dataclass(frozen=True)
class Template(Document):
    """A reusable sequence of steps with named inputs and outputs."""

    sources: tuple[Slot, ...]
    transformations: tuple[Step, ...]
    sinks: tuple[Slot, ...]
    name: str | None = None
    description: str | None = None

    def bind(self, sources: Iterable[Source], sinks: Iterable[Sink]) -> Job:
        """Create a job that runs this template with the given sources and sinks.

        If a name is bound more than once, the last binding is used. Bindings for undeclared names are ignored.
        """
        bound_sources, bound_sinks = self.choose(
            {source.name: source for source in sources},
            {sink.input: sink for sink in sinks},
        )
        return Job(bound_sources, self.transformations, bound_sinks)

    def choose(
        self, sources: Mapping[str, SourceBinding], sinks: Mapping[str, SinkBinding]
    ) -> tuple[tuple[SourceBinding, ...], tuple[SinkBinding, ...]]:
        """Return one binding per declared name, in declaration order. Unbound sources are reported before sinks."""
        return _bind_placeholders(
            self.sources, sources, MissingSource, "sources"
        ), _bind_placeholders(self.sinks, sinks, MissingSink, "sinks")


def _bind_placeholders(
    placeholders: Iterable[Slot],
    bindings: Mapping,
    error_cls: type[Exception],
    role: str,
) -> tuple:
    names = dict.fromkeys(placeholder.name for placeholder in placeholders)
    if unbound := [name for name in names if name not in bindings]:
        raise error_cls(f"nothing is bound to the {role} {unbound}")
    return tuple(bindings[name] for name in names)
