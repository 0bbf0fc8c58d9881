"""Numeric binning. The three rules in use are kept separate because they handle boundary values differently.

=========== ================ ======================== ==============
utilization `BUCKETS`        `BUCKETS`, left closed   `BANDS`
=========== ================ ======================== ==============
0           none             0-40                     0-10%
40          0-40             40-60                    30-40%
999 or null none             80-100                   none
=========== ================ ======================== ==============
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """Contiguous intervals between ascending `edges`, each identified by a 1-based ordinal.

    Queries group and sort by ordinal and add the label last, because labels may not sort correctly as strings.
    """

    edges: Sequence[float]
    labels: Sequence[str]
    include_lowest: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "edges", tuple(self.edges))
        object.__setattr__(self, "labels", tuple(self.labels))
        if len(self.edges) < 2 or not all(
            low < high for low, high in pairwise(self.edges)
        ):
            raise ValueError(
                f"need two or more strictly ascending edges, got {self.edges}"
            )
        if len(self.labels) != len(self.edges) - 1 or len(set(self.labels)) != len(
            self.labels
        ):
            raise ValueError(
                f"need {len(self.edges) - 1} distinct labels, got {self.labels}"
            )

    @classmethod
    def between(
        cls, edges: Sequence[float], suffix: str = "", include_lowest: bool = False
    ) -> Bins:
        """Create bins labelled by their edges, e.g. `40-60`."""
        return cls(
            tuple(edges),
            tuple(f"{low:g}-{high:g}{suffix}" for low, high in pairwise(edges)),
            include_lowest,
        )

    @classmethod
    def equal_width(cls, low: int = 0, high: int = 100, width: int = 10) -> Bins:
        """Create bins like `30-40%` covering [low, high]. The last is narrower if `width` does not divide the range."""
        return cls.between(
            [*range(low, high, width), high], suffix="%", include_lowest=True
        )

    def ordinal(self, column: str) -> Column:
        """Return the ordinal of the (low, high] bin containing the value, or null for NaN and out-of-range values."""
        below_range = f"`{column}` {'<' if self.include_lowest else '<='} double('{self.edges[0]}')"
        return F.expr(
            f"CASE WHEN {below_range} THEN NULL {self._upper_edge_cases(column, '<=')} END"
        )

    def left_closed_ordinal(self, column: str) -> Column:
        """Return the ordinal of the [low, high) bin. The outer bins are unbounded; null and NaN map to the last."""
        return F.expr(
            f"CASE {self._upper_edge_cases(column, '<')} ELSE {len(self.labels)} END"
        )

    def _upper_edge_cases(self, column: str, operator: str) -> str:
        upper_edges = enumerate(self.edges[1:], start=1)
        return " ".join(
            f"WHEN `{column}` {operator} double('{edge}') THEN {ordinal}"
            for ordinal, edge in upper_edges
        )

    def label(self, ordinal: Column) -> Column:
        return _element_at(self.labels, ordinal)

    def low(self, ordinal: Column) -> Column:
        return _element_at([float(edge) for edge in self.edges[:-1]], ordinal)

    def high(self, ordinal: Column) -> Column:
        return _element_at([float(edge) for edge in self.edges[1:]], ordinal)


def _element_at(values: Sequence, ordinal: Column) -> Column:
    # Avoid `element_at`: on a constant array in ANSI mode it returns the last element for a null index.
    return F.get(F.lit(list(values)), ordinal - 1)


# Technician utilization in percent: four reporting buckets, ten trend bands and the high-risk zone.
BUCKETS = Bins.between((0, 40, 60, 80, 100))
BANDS = Bins.equal_width(0, 100, 10)
RISK_ZONE = (80, 100)


def is_percentage(value: Column) -> Column:
    """Return whether `value` is in [0, 100]."""
    return value.between(0, 100)
