"""The six step types. Each lazily transforms one or two named datasets into a new one."""

import functools
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from jobloom.documents import Document
from jobloom.errors import InvalidDocument, UnknownDataset
from jobloom.operators.joins import normalize_join_type, equi_join
from jobloom.operators.keys import helper_prefix, look_up
from jobloom.plans.clauses import Latest, Lists, Percentiles, Sessions, Window, Within
from jobloom.workspace import materialize_if_expensive

# Fields that extend the basic step format. All of them spread the work for hot keys across tasks.
EXTENDED_FIELDS = frozenset(
    {"window", "percentiles", "lists", "sessions", "skewed", "within", "latest"}
)


@dataclass(frozen=True, kw_only=True)
class Step(Document, ABC):
    """A transformation that binds its result to the dataset name ``output``, replacing any earlier binding."""

    refuses_unknown_fields = True
    # Conditionally required fields: each may be omitted only if one of its listed alternatives is set.
    needed_unless: ClassVar[Mapping[str, tuple[str, ...]]] = {}

    output: str

    @property
    @abstractmethod
    def inputs(self) -> tuple[str, ...]:
        """The dataset names that the step reads."""

    @abstractmethod
    def apply(self, *dfs: DataFrame) -> DataFrame:
        """Apply the step, given one DataFrame for each name in ``inputs``."""

    @classmethod
    def from_dict(cls, content: Any, location: str | None = None) -> "Step":
        """Parse a step, taking its type from ``operation`` or, if that is absent, inferring it from the fields."""
        location = location or "step"
        if not isinstance(content, Mapping):
            raise InvalidDocument(f"{location}: expected an object")
        fields = {name: value for name, value in content.items() if name != "operation"}
        step_types = [
            step_type for step_type in STEP_TYPES if issubclass(step_type, cls)
        ]
        if "operation" in content:
            matching_types = [
                step_type
                for step_type in step_types
                if step_type.__name__ == content["operation"]
            ]
            error_message = f"unknown operation {content['operation']!r}"
        else:
            matching_types = [
                step_type
                for step_type in step_types
                if step_type.field_problem(fields) is None
            ]
            error_message = f"no kind of step has the fields {sorted(fields)}"
        if not matching_types:
            raise InvalidDocument(f"{location}: {error_message}")
        return super(Step, matching_types[0]).from_dict(fields, location)

    @classmethod
    def field_problem(cls, content: Mapping[str, Any]) -> str | None:
        provided = {name for name, value in content.items() if value is not None}
        missing = [
            name
            for name, alternatives in cls.needed_unless.items()
            if provided.isdisjoint([name, *alternatives])
        ]
        return (
            f"missing fields {missing}" if missing else super().field_problem(content)
        )

    def to_dict(self) -> dict[str, Any]:
        return {"operation": type(self).__name__, **super().to_dict()}


@dataclass(frozen=True, kw_only=True)
class OneInputStep(Step):
    """A single-input step. When not ``enabled``, it passes its input through and its expressions are never parsed."""

    input: str
    enabled: bool = True

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.input,)

    def apply(self, df: DataFrame) -> DataFrame:
        return self.transform(df) if self.enabled else df

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Transform the input. Called only when the step is enabled."""


@dataclass(frozen=True, kw_only=True)
class TwoInputStep(Step):
    left: str
    right: str

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.left, self.right)


@dataclass(frozen=True, kw_only=True)
class Select(OneInputStep):
    """Select the named columns in order. ``a.b`` and ``a.*`` select struct fields; expressions are not allowed."""

    columns: tuple[str, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(list(self.columns))


@dataclass(frozen=True, kw_only=True)
class Filter(OneInputStep):
    """Keep the rows for which a SQL condition is true."""

    condition: str

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition)


@dataclass(frozen=True, kw_only=True)
class Map(OneInputStep):
    """Append a computed column, or replace an existing column of the same name (case-insensitive) in place.

    If ``window`` is set instead of ``new_column`` and ``expression``, add that window's columns.
    """

    needed_unless = {"new_column": ("window",), "expression": ("window",)}

    new_column: str | None = None
    expression: str | None = None
    window: Window | None = None

    def __post_init__(self) -> None:
        if self.window and (self.new_column or self.expression):
            raise InvalidDocument(
                f"the Map step that gives {self.output!r} has both a window and an expression"
            )

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            self.window.apply(df)
            if self.window
            else df.withColumn(self.new_column, expr(self.expression))
        )


@dataclass(frozen=True, kw_only=True)
class Reduce(OneInputStep):
    """Aggregate to one row per group.

    The output has the grouping keys, a column for each ``name: SQL aggregate``, then ``percentiles`` and ``lists``.
    If ``sessions`` is set instead, the output has one row per session in each group.
    """

    needed_unless = {"aggregation": ("percentiles", "lists", "sessions")}

    group_by: tuple[str, ...]
    aggregation: dict[str, str] | None = None
    percentiles: Percentiles | None = None
    lists: Lists | None = None
    sessions: Sessions | None = None

    def __post_init__(self) -> None:
        if self.sessions and (self.aggregation or self.percentiles or self.lists):
            raise InvalidDocument(
                f"the Reduce step that gives {self.output!r} can have nothing beside its sessions"
            )

    def transform(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(sql).alias(name) for name, sql in (self.aggregation or {}).items()
        ]
        clauses = [
            clause for clause in (self.percentiles, self.lists, self.sessions) if clause
        ]
        if not agg_exprs and not clauses:
            raise InvalidDocument(
                f"the Reduce step that gives {self.output!r} has no aggregation"
            )
        if not clauses:
            return df.groupBy(list(self.group_by)).agg(*agg_exprs)

        keys = {
            f"{helper_prefix(df.columns)}key_{i}": col(key)
            for i, key in enumerate(self.group_by)
        }
        keyed_df = (
            materialize_if_expensive(df) if agg_exprs or len(clauses) > 1 else df
        ).withColumns(keys)
        agg_dfs = [keyed_df.groupBy(*keys).agg(*agg_exprs)] if agg_exprs else []
        agg_dfs += [clause.apply(keyed_df, list(keys)) for clause in clauses]
        result_df = functools.reduce(
            functools.partial(look_up, keys=list(keys)), agg_dfs
        )
        return result_df.toDF(
            *df.select(list(self.group_by)).columns, *result_df.columns[len(keys) :]
        )


@dataclass(frozen=True, kw_only=True)
class Join(TwoInputStep):
    """Join two datasets on a shared key column. See :func:`jobloom.operators.joins.equi_join`.

    ``within`` makes it a range join and ``latest`` an as-of join. With either, ``on`` is optional.
    """

    needed_unless = {"on": ("within", "latest")}

    on: str | None = None
    how: str
    skewed: bool = False
    within: Within | None = None
    latest: Latest | None = None

    def __post_init__(self) -> None:
        if self.within and self.latest:
            raise InvalidDocument(
                f"the Join step that gives {self.output!r} has both within and latest"
            )

    def apply(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        if clause := self.within or self.latest:
            return clause.apply(
                left_df,
                right_df,
                [self.on] if self.on else [],
                normalize_join_type(self.how),
            )
        return equi_join(left_df, right_df, self.on, self.how, skewed=self.skewed)


@dataclass(frozen=True, kw_only=True)
class Merge(TwoInputStep):
    """Union the left and right datasets by column name, widening types as needed."""

    def apply(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.unionByName(right_df)


STEP_TYPES = (Select, Filter, Map, Reduce, Join, Merge)


def find_external_inputs(
    steps: Iterable[Step], sink_inputs: Iterable[str] = ()
) -> list[str]:
    """Return the dataset names that are read before any step defines them and so must be supplied externally."""
    defined, external = set(), []
    for step in steps:
        external += [name for name in step.inputs if name not in defined]
        defined.add(step.output)
    external += [name for name in sink_inputs if name not in defined]
    return list(dict.fromkeys(external))


def validate_dataset_references(
    input_names: Iterable[str], steps: Iterable[Step], sink_inputs: Iterable[str] = ()
) -> None:
    """Raise ``UnknownDataset`` if a step or sink reads a dataset before it is defined. Names are case-sensitive."""
    input_names = set(input_names)
    if unknown := [
        name
        for name in find_external_inputs(steps, sink_inputs)
        if name not in input_names
    ]:
        raise UnknownDataset(
            f"datasets {unknown} are used before they exist; the inputs are {sorted(input_names)}"
        )


def apply_steps(
    steps: Iterable[Step], input_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Apply steps, in order, to the given batch or streaming DataFrames.

    Returns the inputs and all step outputs, keyed by name. ``input_dfs`` is not mutated.
    """
    steps, datasets = tuple(steps), dict(input_dfs)
    validate_dataset_references(datasets, steps)
    for step in steps:
        datasets[step.output] = step.apply(*(datasets[name] for name in step.inputs))
    return datasets
