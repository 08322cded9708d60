"""Optional clauses for Map, Reduce and Join steps, for operations that plain SQL would run in one task per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobloom.documents import Document
from jobloom.errors import InvalidDocument
from jobloom.functions.sql_text import identifier
from jobloom.operators.percentiles import order_statistics
from jobloom.operators.range_joins import asof_join, latest_range_join, range_join
from jobloom.operators.sessions import END, START, sessionize
from jobloom.operators.window_functions import WindowFunction
from jobloom.operators.windows import collect_ordered_lists, with_windows


class Clause(Document):
    refuses_unknown_fields = True


@dataclass(frozen=True)
class Window(Clause):
    """Map clause that adds one column per window function. See :func:`jobloom.operators.windows.with_windows`."""

    order_by: tuple[str, ...]
    columns: dict[str, WindowFunction]
    partition_by: tuple[str, ...] = ()
    distinct: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        return with_windows(
            df, self.partition_by, self.order_by, self.columns, distinct=self.distinct
        )


@dataclass(frozen=True)
class Percentiles(Clause):
    """Reduce clause that computes exact percentiles of the expression ``of``, and optionally its count and mode.

    ``at`` maps output column names to percentile fractions.
    """

    of: str
    at: dict[str, float]
    count: str | None = None
    mode: str | None = None

    def apply(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return order_statistics(df, keys, self.of, self.at, self.count, self.mode)


@dataclass(frozen=True)
class Lists(Clause):
    """Reduce clause that collects the non-null values of each ``name: SQL`` entry in ``of``, sorted by ``order_by``."""

    order_by: tuple[str, ...]
    of: dict[str, str]

    def apply(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return collect_ordered_lists(df, keys, self.order_by, self.of)


@dataclass(frozen=True)
class Sessions(Clause):
    """Reduce clause that sessionizes each group, returning one row per session with its start, end and ``sums``.

    A gap longer than ``gap_seconds`` starts a new session.
    """

    time: str
    gap_seconds: int
    sums: dict[str, str]

    def apply(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        key_aliases = [f"key_{n}" for n in range(len(keys))]
        sum_aliases = [f"term_{n}" for n in range(len(self.sums))]
        projected_df = df.selectExpr(
            *map(identifier, keys), self.time, *self.sums.values()
        ).toDF(*key_aliases, "at", *sum_aliases)
        sums = {alias: col(alias) for alias in sum_aliases}
        sessions_df = sessionize(
            projected_df, key_aliases, "at", timedelta(seconds=self.gap_seconds), sums
        )
        return sessions_df.toDF(*keys, START, END, *self.sums)


@dataclass(frozen=True)
class Within(Clause):
    """Range join clause matching the left column ``at`` between the right ``low`` and ``high``. Inner joins only."""

    at: str
    low: str
    high: str
    include_high: bool = False

    def apply(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        if how != "inner":
            raise InvalidDocument("a join within ranges must be an inner join")
        return range_join(left, right, keys=keys, **vars(self))


@dataclass(frozen=True)
class Latest(Clause):
    """As-of join clause matching the right row with the latest ``since`` at or before the left column ``at``.

    Inner and left joins only. ``until`` excludes right rows expired by ``at``. ``distinct`` deduplicates the left rows.
    """

    at: str
    since: str
    tie_breaker: str
    until: str | None = None
    distinct: bool = False

    def apply(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        if how not in ("inner", "left"):
            raise InvalidDocument(
                "a join with the latest row must be an inner or left join"
            )
        join_kwargs = {
            "keys": keys,
            "at": self.at,
            "since": self.since,
            "tie_breaker": self.tie_breaker,
        }
        if self.until is None:
            return asof_join(
                left,
                right,
                **join_kwargs,
                keep_unmatched=how == "left",
                distinct=self.distinct,
            )
        df = left.distinct() if self.distinct else left
        return latest_range_join(
            df, right, **join_kwargs, until=self.until, keep_unmatched=how == "left"
        )
