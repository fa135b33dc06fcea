"""Build balanced JDBC partition predicates on numeric, date, timestamp or string columns.

A fixed stride from the minimum to the maximum key would produce heavily skewed partitions when keys are
clustered. Instead, the largest range is repeatedly split and recounted in the database until none is
oversized. Rows sharing a hot key or a null key are split on the next column.

Column values are only ever compared by the database. An unknown collation can therefore make the partitions
less balanced, but they always cover every row exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, groupby

from lakeward.sources.jdbc import Statement

RANGES_PER_QUERY = 32
MAX_QUERIES = 128

# Takes a column's minimum and maximum as strings and returns split points between them as SQL literals.
RangeSplitter = Callable[[str, str], list[str]]


def _compute_split_points(low: int, high: int) -> range:
    stride = (high - low) // RANGES_PER_QUERY + 1
    return range(low + stride, high + 1, stride)


def _split_numeric_range(least: str, greatest: str) -> list[str]:
    scale = max(
        0, *(-Decimal(bound).as_tuple().exponent for bound in (least, greatest))
    )
    low, high = (int(Fraction(bound) * 10**scale) for bound in (least, greatest))
    return [
        format(Decimal(f"{unscaled}e-{scale}"), "f")
        for unscaled in _compute_split_points(low, high)
    ]


def _split_date_range(least: str, greatest: str) -> list[str]:
    low, high = (
        date.fromisoformat(bound[:10]).toordinal() for bound in (least, greatest)
    )
    return [
        f"{{d '{date.fromordinal(ordinal)}'}}"
        for ordinal in _compute_split_points(low, high)
    ]


def _split_timestamp_range(least: str, greatest: str) -> list[str]:
    one_ms = timedelta(milliseconds=1)
    timestamps = map(datetime.fromisoformat, (least, greatest))
    low, high = (
        (timestamp.replace(tzinfo=None) - datetime.min) // one_ms
        for timestamp in timestamps
    )
    return [
        f"{{ts '{(datetime.min + millis * one_ms).isoformat(' ', 'milliseconds')}'}}"
        for millis in _compute_split_points(low, high)
    ]


def _get_string_split_points(least: str, greatest: str) -> list[str]:
    """Return literals of the common prefix plus one character. Skip backslashes, as escaping varies by database."""
    prefix = os.path.commonprefix([least, greatest])
    low, high = sorted(
        ord(bound[len(prefix) :][:1] or " ") for bound in (least, greatest)
    )
    split_points = [
        prefix + chr(code_point) for code_point in _compute_split_points(low, high)
    ]
    return [
        "'" + point.replace("'", "''") + "'"
        for point in split_points
        if point.isprintable() and "\\" not in point
    ]


# Keyed by java.sql.Types code: integer types, NUMERIC and DECIMAL; DATE; TIMESTAMP; (N)CHAR and (N)VARCHAR.
SPLITTERS_BY_JDBC_TYPE: dict[int, RangeSplitter] = {
    **dict.fromkeys((-6, 5, 4, -5, 2, 3), _split_numeric_range),
    91: _split_date_range,
    93: _split_timestamp_range,
    **dict.fromkeys((1, -15, 12, -9), _get_string_split_points),
}


@dataclass(frozen=True)
class _KeyRange:
    """Rows matching the ``within`` predicate with ``key`` in ``[start, end)``, or all matches if there is no key.

    ``cuts`` holds candidate split points. Once they are exhausted, splitting continues at ``next_column``.
    """

    within: str
    rows: int
    next_column: int
    key: str | None = None
    start: str | None = None
    end: str | None = None
    cuts: Sequence[str] = ()

    def condition(self) -> str:
        if self.key is None:
            return self.within
        bound_predicates = [
            f"{self.key} {op} {bound}"
            for op, bound in ((">=", self.start), ("<", self.end))
            if bound
        ]
        return " AND ".join(
            [self.within, *(bound_predicates or [f"{self.key} IS NOT NULL"])]
        )


@dataclass(frozen=True)
class _RangeCounter:
    statement: Statement
    table: str
    columns: Sequence[tuple[str, RangeSplitter]]

    def _cuts(
        self, column_index: int, least: str | None, greatest: str | None
    ) -> list[str]:
        try:
            return (
                []
                if least == greatest
                else self.columns[column_index][1](least, greatest)
            )
        except (ArithmeticError, TypeError, ValueError):
            # Some databases allow values such as 'infinity', for which no stride can be computed.
            return []

    def by_next_column(self, parent: _KeyRange) -> list[_KeyRange]:
        key = self.columns[parent.next_column][0]
        predicate = parent.condition()
        next_column = parent.next_column + 1
        stats_query = f"SELECT MIN({key}), MAX({key}), COUNT({key}), COUNT(*) FROM {self.table} WHERE {predicate}"
        [(least, greatest, non_null_count, row_count)] = self.statement.texts(
            stats_query
        )
        return [
            _KeyRange(
                f"{predicate} AND {key} IS NULL",
                int(row_count) - int(non_null_count),
                next_column,
            ),
            _KeyRange(
                predicate,
                int(non_null_count),
                next_column,
                key,
                cuts=self._cuts(parent.next_column, least, greatest),
            ),
        ]

    def by_cuts(self, parent: _KeyRange) -> list[_KeyRange]:
        """Split a range at its split points and count the rows in each subrange.

        Each value is assigned to the first split point that exceeds it, so the split points that
        receive rows are ascending in the database's sort order.
        """
        when_clauses = " ".join(
            f"WHEN {parent.key} < {point} THEN {i}"
            for i, point in enumerate(parent.cuts)
        )
        range_query = (
            f"SELECT {parent.key} AS range_key, CASE {when_clauses} ELSE {len(parent.cuts)} END AS range_no "
            f"FROM {self.table} WHERE {parent.condition()}"
        )
        range_stats = self.statement.texts(
            f"SELECT range_no, MIN(range_key), MAX(range_key), COUNT(*) FROM ({range_query}) numbered "
            "GROUP BY range_no ORDER BY range_no"
        )
        if len(range_stats) < 2:
            return [replace(parent, cuts=())]
        column_index = parent.next_column - 1
        bounds = [
            parent.start,
            *(parent.cuts[int(row[0])] for row in range_stats[:-1]),
            parent.end,
        ]
        return [
            replace(
                parent,
                rows=int(row_count),
                start=start,
                end=end,
                cuts=self._cuts(column_index, least, greatest),
            )
            for (_, least, greatest, row_count), start, end in zip(
                range_stats, bounds, bounds[1:]
            )
        ]


def _merge_range_predicates(ranges: Sequence[_KeyRange]) -> str:
    adjacent_groups = [
        list(group)
        for _, group in groupby(
            ranges, lambda key_range: (key_range.within, key_range.key)
        )
    ]
    return " OR ".join(
        f"({replace(group[0], end=group[-1].end).condition()})"
        for group in adjacent_groups
    )


def build_balanced_predicates(
    statement: Statement,
    table: str,
    base_predicate: str,
    split_columns: Sequence[tuple[str, RangeSplitter]],
    partitions: int,
) -> list[str]:
    """Return at most ``partitions`` predicates that select roughly equal numbers of rows.

    Every current or future row that satisfies ``base_predicate`` matches exactly one of them.
    ``split_columns`` lists quoted column names with their splitters, in order of preference.
    """
    if not split_columns:
        return [base_predicate]
    counter = _RangeCounter(statement, table, split_columns)
    ranges = counter.by_next_column(_KeyRange(base_predicate, 0, 0))
    target_rows = max(1.0, sum(key_range.rows for key_range in ranges) / partitions)
    for _ in range(MAX_QUERIES):
        oversized = [
            key_range
            for key_range in ranges
            if key_range.rows > target_rows
            and (key_range.cuts or key_range.next_column < len(split_columns))
        ]
        if not oversized:
            break
        largest = max(oversized, key=lambda key_range: key_range.rows)
        index = ranges.index(largest)
        ranges[index : index + 1] = (
            counter.by_cuts(largest)
            if largest.cuts
            else counter.by_next_column(largest)
        )

    ranges_by_partition: dict[int, list[_KeyRange]] = {}
    for key_range, cumulative_rows in zip(
        ranges, accumulate(key_range.rows for key_range in ranges)
    ):
        ranges_by_partition.setdefault(
            min(
                partitions - 1,
                int((cumulative_rows - key_range.rows / 2) / target_rows),
            ),
            [],
        ).append(key_range)
    return [
        _merge_range_predicates(partition_ranges)
        for partition_ranges in ranges_by_partition.values()
    ]
