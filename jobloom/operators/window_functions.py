"""Declarative window function specs, so that jobs can configure them and hot groups can be split."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import call_function, expr, lit

from jobloom.documents import Document
from jobloom.errors import InvalidDocument

RANKS = ("row_number", "ntile", "rank", "dense_rank", "percent_rank", "cume_dist")
OFFSETS = ("lag", "lead", "first_value", "nth_value", "last_value")
AGGREGATES = ("count", "sum", "avg", "min", "max")

FIRST = Window.unboundedPreceding
LAST = Window.unboundedFollowing
CURRENT = Window.currentRow


@dataclass(frozen=True)
class WindowFunction(Document):
    """A function from ``RANKS``, ``OFFSETS`` or ``AGGREGATES``, applied with SQL semantics to the expression ``of``.

    ``n`` is the argument to ``ntile``, ``lag``, ``lead`` and ``nth_value``. First, nth and last values are computed
    over the entire group. Rows are tied if their first sort expression is equal; the others are only tie-breakers.

    An aggregate's frame runs from the start of the group ``through`` the current ``row``, its ``ties`` or the group's
    ``end``. Alternatively, use a sliding frame that ends at the current row: ``last_rows`` or, for counts and sums,
    ``last_seconds``. Both bounds are inclusive.
    """

    refuses_unknown_fields = True

    function: str
    of: str = "1"
    n: int = 1
    through: str = "row"
    last_rows: int | None = None
    last_seconds: int | None = None

    def __post_init__(self) -> None:
        n_frames = (
            (self.through != "row")
            + (self.last_rows is not None)
            + (self.last_seconds is not None)
        )
        numeric_args = [
            arg
            for arg in (self.n, self.last_rows, self.last_seconds)
            if arg is not None
        ]
        error_conditions = {
            "the function is unknown": self.function
            not in RANKS + OFFSETS + AGGREGATES,
            "through must be row, ties or end": self.through
            not in ("row", "ties", "end"),
            "numbers must be positive": min(numeric_args) < 1,
            "only an aggregate takes a frame, and only one": n_frames
            > (self.function in AGGREGATES),
            "only counts and sums take last_seconds": self.last_seconds
            and self.function not in ("count", "sum"),
        }
        if error := next(
            (error for error, failed in error_conditions.items() if failed), None
        ):
            raise InvalidDocument(f"window function {self.function!r}: {error}")

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Build the native Spark window expression, which processes each window partition in a single task."""
        value, n = expr(self.of), lit(self.n)
        args_by_function = {
            "ntile": [n],
            "lag": [value, n],
            "lead": [value, n],
            "nth_value": [value, n],
        }
        default_args = [] if self.function in RANKS else [value]
        return call_function(
            self.function, *args_by_function.get(self.function, default_args)
        ).over(self._window(partition_by, order_by))

    def _window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        base_window = Window.partitionBy(*map(expr, partition_by))
        range_window = base_window.orderBy(expr(order_by[0]))
        row_window = base_window.orderBy(*map(expr, order_by))
        if self.function in ("row_number", "ntile", "lag", "lead"):
            return row_window
        if self.function in RANKS or self.through == "ties":
            return range_window
        if self.function in OFFSETS or self.through == "end":
            return row_window.rowsBetween(FIRST, LAST)
        return row_window.rowsBetween(
            1 - self.last_rows if self.last_rows else FIRST, CURRENT
        )
