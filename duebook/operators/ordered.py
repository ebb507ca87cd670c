"""Skew-tolerant running totals, ranks and previous/next values within groups of any size.

A window function processes each group in a single task, which does not scale to a global ordering
or to a vendor with a third of all invoices. ``OrderedScan`` range-partitions such groups into
slices, evaluates the window within each slice, and combines the result with the carry-over from
the other slices. Range boundaries are sampled, which affects task balance but never the result.
"""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Observation, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count,
    from_json,
    get,
    inline,
    last,
    lit,
    max_by,
    min_by,
    percentile_approx,
    rank,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType

from duebook.functions.numbers import as_column
from duebook.operators.keyed import null_safe_join
from duebook.session import get_shuffle_partitions
from duebook.sources.workspace import materialize

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of ``value``, including the current row. ``value`` must not be null."""

    value: Column
    includes_row = True
    backwards = False

    def fold(self, values: Column) -> Column:
        return F.sum(values)

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, local_value: Column, carry_over: Column) -> Column:
        return local_value + coalesce(carry_over, lit(0))


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null ``value`` before the current row. Wrap it in a struct to include nulls."""

    value: Column
    includes_row = False
    backwards = False

    def fold(self, values: Column) -> Column:
        return last(values, ignorenulls=True)

    def of_slice(self, sort_key: Column) -> Column:
        agg_func = min_by if self.backwards else max_by
        return agg_func(self.value, when(self.value.isNotNull(), sort_key))

    def combine(self, local_value: Column, carry_over: Column) -> Column:
        return coalesce(local_value, carry_over)


class NextValue(PreviousValue):
    """The first non-null ``value`` after the current row."""

    backwards = True


def row_count() -> RunningTotal:
    """Return a measure for the 1-based row number within each group."""
    return RunningTotal(lit(1))


class OrderedScan:
    """Skew-tolerant window evaluation within groups, in ascending order with nulls first.

    ``order`` must be unique within a group; negate a numeric column to sort it descending. The
    constructor scans the key columns of ``source_df`` twice, so materialize expensive input first.
    Passing ``estimated_row_count`` skips one of the two scans.
    """

    def __init__(
        self,
        source_df: DataFrame,
        order: Sequence[Column | str],
        group: Sequence[str] = (),
        estimated_row_count: int | None = None,
    ):
        self._group = list(group)
        self._order = [as_column(column) for column in order]
        key_columns = [*map(F.col, group), *self._order]
        self._key = struct(
            *(col.alias(f"_{index}") for index, col in enumerate(key_columns))
        )
        group_hash = xxhash64(*group) if group else lit(0)

        keys_df = source_df.select(
            self._key.alias("key"), group_hash.alias("group_hash")
        )
        bounds = _choose_range_boundaries(
            keys_df,
            keys_df.count() if estimated_row_count is None else estimated_row_count,
        )
        self.cut_count = len(bounds)
        self._is_cut = group_hash.isin(*{bound.group_hash for bound in bounds})
        self._search_levels = _search_levels(
            [bound.key for bound in bounds], keys_df.schema["key"].dataType
        )

    def annotate(
        self,
        rows: DataFrame,
        like: DataFrame | None = None,
        **measures: RunningTotal | PreviousValue,
    ) -> DataFrame:
        """Add one column per measure to ``rows``, which must contain the group and order columns.

        ``like`` is a cheaper source of the same keys and values, which saves a pass over ``rows``.
        """
        if not self.cut_count:
            return rows.withColumns(self._within(self._group, measures))
        slice_key = [*self._group, "_slice"]
        windowed_df = self._sliced(rows).withColumns(self._within(slice_key, measures))
        # At most two rows per boundary, so the shuffle partition count limits the broadcast size.
        carry_over_df = broadcast(
            self._carried(rows if like is None else like, measures)
        )
        combined_columns = {
            name: measure.combine(F.col(name), F.col("_carried")[name])
            for name, measure in measures.items()
        }
        joined_df = null_safe_join(windowed_df, carry_over_df, slice_key, "left")
        return joined_df.withColumns(combined_columns).drop("_slice", "_carried")

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return _with_slice_id(rows, when(self._is_cut, self._key), self._search_levels)

    def _within(self, partition_by: list[str], measures: dict) -> dict[str, Column]:
        return {
            name: measure.fold(measure.value).over(
                _cumulative_window(
                    partition_by, self._order, measure.backwards, measure.includes_row
                )
            )
            for name, measure in measures.items()
        }

    def _carried(self, rows: DataFrame, measures: dict) -> DataFrame:
        """For each slice of a split group, compute the carry-over from the group's other slices."""
        carry_over_columns = [
            measure.fold(F.col(name))
            .over(
                _cumulative_window(
                    self._group, [F.col("_slice")], measure.backwards, False
                )
            )
            .alias(name)
            for name, measure in measures.items()
        ]
        return (
            self._sliced(rows.filter(self._is_cut))
            .groupBy(*self._group, "_slice")
            .agg(
                *(
                    measure.of_slice(self._key).alias(name)
                    for name, measure in measures.items()
                )
            )
            .select(
                *self._group, "_slice", struct(*carry_over_columns).alias("_carried")
            )
        )


def _choose_range_boundaries(keys_df: DataFrame, key_count: int) -> list[Row]:
    """Sample evenly spaced keys, ascending and JSON-encoded, for groups that span several."""
    num_slices = get_shuffle_partitions(keys_df.sparkSession) * _SLICES_PER_PARTITION
    if not key_count:
        return []
    sample_size = min(key_count, num_slices * _SAMPLES_PER_SLICE)
    stride = math.ceil(sample_size / num_slices)
    sorted_keys = sort_array(collect_list(struct("key", "group_hash")))
    candidates = (
        keys_df.sample(fraction=sample_size / key_count, seed=0)
        .agg(
            F.filter(sorted_keys, lambda _, index: index % stride == 0).alias("spaced")
        )
        .select(inline("spaced"))
        .withColumn("key", to_json("key", _JSON_TIMESTAMP_OPTIONS))
        .collect()
    )
    return [
        bound
        for prev, bound in pairwise(candidates)
        if prev.group_hash == bound.group_hash
    ]


def _search_levels(bounds: list[str], key_type: DataType) -> list[Column]:
    """Build a balanced binary search tree of ``bounds``: one array literal per level, root first."""
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]
    return [
        _array_literal_from_json(bounds[stride - 1 :: 2 * stride], key_type)
        for stride in strides
    ]


def _array_literal_from_json(values: Iterable[str], value_type: DataType) -> Column:
    """Build an array literal from JSON-encoded values."""
    return from_json(
        lit(f"[{','.join(values)}]"), ArrayType(value_type), _JSON_TIMESTAMP_OPTIONS
    )


def _with_slice_id(rows: DataFrame, key: Column, levels: list[Column]) -> DataFrame:
    """Add ``_slice``, the number of boundaries <= ``key``, using one codegen step per tree level."""
    node_index = F.col("_slice")
    rows = rows.withColumns({"_key": key, "_slice": lit(0)})
    for level in levels:
        is_right_branch = get(level, node_index) <= F.col("_key")
        rows = rows.withColumn(
            "_slice", node_index * 2 + when(is_right_branch, 1).otherwise(0)
        )
    return rows.drop("_key")


def _cumulative_window(
    partition_by: list[str],
    order: list[Column],
    descending: bool,
    include_current: bool,
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*(column.desc() if descending else column for column in order))
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )


def with_rank(
    rows: DataFrame, rank_by: str, output_col: str, total: str | None = None
) -> DataFrame:
    """Rank and sort by the numeric column ``rank_by``. Rank is 1 plus the count of larger values.

    Nulls rank last, and ties are sorted by the remaining columns. ``total`` names an optional
    column for the grand total. The input is materialized once, which also yields its quantiles, and
    is ranked within the bands between them. A value equal to a quantile, as any heavily tied value
    is, gets its own band, whose rows can be ranked without being in the same partition.
    """
    value = F.col(rank_by)
    value_type = rows.schema[rank_by].dataType
    num_slices = get_shuffle_partitions(rows.sparkSession) * _SLICES_PER_PARTITION
    probabilities = _array_literal_from_json(
        (str(i / num_slices) for i in range(num_slices)), DoubleType()
    )
    quantiles = percentile_approx(value.cast("double"), probabilities, 4 * num_slices)
    observation = Observation()
    rows = materialize(rows.observe(observation, quantiles.alias("quantiles")))
    bounds = [
        json.dumps(bound) for bound in sorted(set(observation.get["quantiles"] or []))
    ]
    bounds_array, *levels = (
        level.try_cast(ArrayType(value_type))
        for level in [
            _array_literal_from_json(bounds, DoubleType()),
            *_search_levels(bounds, DoubleType()),
        ]
    )
    is_on_boundary = value.eqNullSafe(get(bounds_array, F.col("_slice") - 1))
    tiebreakers = [column for column in rows.columns if column != rank_by]
    banded_df = _with_slice_id(rows, value, levels).withColumns(
        {
            "_band": 2 * (len(bounds) - F.col("_slice")) + is_on_boundary.cast("int"),
            "_apart": when(is_on_boundary, struct(*tiebreakers, rank_by)),
        }
    )

    band_stats = banded_df.groupBy("_band").agg(count("*"), F.sum(rank_by)).collect()
    band_sizes = {band: size for band, size, _ in band_stats}
    offsets = accumulate(
        (band_sizes.get(band, 0) for band in range(2 * len(bounds) + 1)), initial=0
    )
    local_rank = rank().over(
        Window.partitionBy("_band", "_apart").orderBy(value.desc())
    )
    new_columns = {
        output_col: _array_literal_from_json(map(str, offsets), LongType())[
            F.col("_band")
        ]
        + local_rank
    }
    if total:
        band_sums = [band_sum for _, _, band_sum in band_stats if band_sum is not None]
        new_columns[total] = lit(sum(band_sums) if band_sums else None).cast(value_type)
    return (
        banded_df.repartitionByRange("_band", "_apart")
        .withColumns(new_columns)
        .orderBy("_band", "_apart", value.desc(), *tiebreakers)
        .select(*rows.columns, *new_columns)
    )
