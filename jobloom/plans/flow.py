"""Fluent API for building steps in Python without naming every intermediate dataset."""

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from jobloom.errors import InvalidDocument
from jobloom.operators.window_functions import WindowFunction
from jobloom.plans.clauses import Latest, Lists, Percentiles, Sessions, Window, Within
from jobloom.plans.job import Slot, Template
from jobloom.plans.steps import (
    Filter,
    Join,
    Map,
    Merge,
    Reduce,
    Select,
    Step,
    apply_steps,
    find_external_inputs,
)

_COPIES = "_copies"


@dataclass(frozen=True)
class Flow:
    """A dataset name and the steps that produce it. ``Flow("people")`` refers to the input named ``people``.

    A flow contains only the six step types, so it can always be serialized as a JSON template.
    """

    name: str
    steps: tuple[Step, ...] = ()

    @property
    def inputs(self) -> list[str]:
        return find_external_inputs(self.steps, [self.name])

    def select(self, *columns: str) -> "Flow":
        return self._then(Select, input=self.name, columns=columns)

    def filter(self, condition: str) -> "Flow":
        return self._then(Filter, input=self.name, condition=condition)

    def map(self, /, **expressions: str) -> "Flow":
        """Add one Map step per argument, in order, so each expression can reference the columns added before it."""
        flow = self
        for column, sql in expressions.items():
            flow = flow._then(Map, input=flow.name, new_column=column, expression=sql)
        return flow

    def derive(self, /, *passthrough_cols: str, **expressions: str) -> "Flow":
        """Compute new columns, then select only ``passthrough_cols`` and the new columns."""
        return self.map(**expressions).select(*passthrough_cols, *expressions)

    def reduce(self, /, *keys: str, **aggregates: str) -> "Flow":
        return self._then(
            Reduce, input=self.name, group_by=keys, aggregation=aggregates
        )

    def window(
        self,
        per: Iterable[str],
        order_by: Iterable[str],
        /,
        *,
        distinct: bool = False,
        **columns: WindowFunction,
    ) -> "Flow":
        """Add window function columns, splitting hot groups across tasks."""
        return self._then(
            Map,
            input=self.name,
            window=Window(tuple(order_by), columns, tuple(per), distinct),
        )

    def summarise(
        self, per: Iterable[str], clause: Percentiles | Lists | Sessions
    ) -> "Flow":
        return self._then(
            Reduce,
            input=self.name,
            group_by=tuple(per),
            **{type(clause).__name__.lower(): clause},
        )

    def match(
        self,
        other: "Flow",
        clause: Within | Latest,
        on: str | None = None,
        how: str = "inner",
    ) -> "Flow":
        """Add a range join (``Within``) or an as-of join (``Latest``)."""
        fields = {"on": on, "how": how, type(clause).__name__.lower(): clause}
        return self._beside(other)._then(
            Join, left=self.name, right=other.name, **fields
        )

    def join(
        self, other: "Flow", on: str, how: str = "inner", *, skewed: bool = False
    ) -> "Flow":
        return self._beside(other)._then(
            Join, left=self.name, right=other.name, on=on, how=how, skewed=skewed
        )

    def merge(self, other: "Flow") -> "Flow":
        return self._beside(other)._then(Merge, left=self.name, right=other.name)

    def distinct(self, *columns: str) -> "Flow":
        """Return the distinct combinations of ``columns``. Each task deduplicates its rows before the shuffle."""
        return self.reduce(*columns, **{_COPIES: "count(*)"}).select(*columns)

    def intersect(self, other: "Flow", *columns: str) -> "Flow":
        """Return the distinct combinations of ``columns`` in both flows, using null-safe equality."""
        return self._compare(other, columns, "_in_left AND _in_right")

    def subtract(self, other: "Flow", *columns: str) -> "Flow":
        """Return the distinct combinations of ``columns`` in this flow but not ``other``, using null-safe equality."""
        return self._compare(other, columns, "NOT _in_right")

    def top(
        self,
        limit: int,
        order_by: str,
        *,
        per: Iterable[str] = (),
        position: str = "position",
    ) -> "Flow":
        """Return the top ``limit`` rows of each group, numbered from 1.

        For a ``limit`` of up to 1,000, Spark applies it within each task, so large groups do not cause skew.
        """
        keys = ", ".join(per)
        window = (
            f"PARTITION BY {keys} ORDER BY {order_by}"
            if keys
            else f"ORDER BY {order_by}"
        )
        return self.map(**{position: f"row_number() OVER ({window})"}).filter(
            f"{position} <= {limit}"
        )

    def named(self, name: str) -> "Flow":
        """Name the output dataset so that a sink or caller can reference it."""
        steps = self.steps or self.select("*").steps
        return Flow(name, (*steps[:-1], replace(steps[-1], output=name)))

    def apply(self, datasets: Mapping[str, DataFrame]) -> DataFrame:
        return apply_steps(self.steps, datasets)[self.name]

    def _compare(
        self, other: "Flow", columns: tuple[str, ...], condition: str
    ) -> "Flow":
        """Build a set operation as one aggregation over both inputs, which needs a single shuffle and no join."""
        unioned = self.derive(*columns, _is_left="true").merge(
            other.derive(*columns, _is_left="false")
        )
        membership = unioned.reduce(
            *columns, _in_left="bool_or(_is_left)", _in_right="bool_or(NOT _is_left)"
        )
        return membership.filter(condition).select(*columns)

    def _beside(self, other: "Flow") -> "Flow":
        return Flow(self.name, _merge_steps([self, other]))

    def _then(self, kind: type[Step], **fields) -> "Flow":
        # Name the output by content hash so that shared steps get the same name in every branch of a flow.
        name = f"{kind.__name__.lower()}_{hashlib.sha256(repr(fields).encode()).hexdigest()[:12]}"
        return Flow(name, (*self.steps, kind(output=name, **fields)))


def template_of(
    *outputs: Flow, name: str | None = None, description: str | None = None
) -> Template:
    """Build a template with one sink per flow."""
    steps = _merge_steps(outputs)
    sinks = [flow.name for flow in outputs]
    return Template(
        tuple(map(Slot, find_external_inputs(steps, sinks))),
        steps,
        tuple(map(Slot, sinks)),
        name,
        description,
    )


def _merge_steps(flows: Iterable[Flow]) -> tuple[Step, ...]:
    """Combine the steps of all flows, deduplicating shared steps."""
    producers: dict[str, Step | None] = {}
    for flow in flows:
        for name, producer in [
            *((name, None) for name in flow.inputs),
            *((step.output, step) for step in flow.steps),
        ]:
            if producers.setdefault(name, producer) != producer:
                raise InvalidDocument(
                    f"the name {name!r} stands for two different datasets"
                )
    return tuple(step for step in producers.values() if step)
