"""An append-only, versioned Parquet table in which each version stores only its changes.

Each version is a directory, committed once Spark writes its ``_SUCCESS`` marker. Committed versions
are never rewritten, so an interrupted write leaves the table unchanged. Numbering versions by
delivery or micro-batch therefore gives exactly-once updates.

Large tables are partitioned by day, with files sorted by a *slot* (bucket ID), such as a device
hash. An update then reads only the day partitions and Parquet pages of the affected slots.
"""

import functools
import itertools
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.session import read_with_partition_size
from airtally.sinks.parquet import repartition_by_day, create_empty_df, write_table
from airtally.sources.filesystem import list_child_names, exists

# Tiered compaction: every ten versions are compacted into one directory, then every ten of those,
# and so on. Superseded directories are read only for time travel, so storage may expire them.
FOLD_SIZES = (10, 100, 1_000, 10_000)
NUM_SLOTS = 1440
_PAGE_ROWS = 1_000
# A scan skips up to this many of the widest gaps between the requested slots.
_MAX_SKIPPED_GAPS = 24


def hash_slot(*columns: str) -> Column:
    """Hash the lookup key ``columns`` to a slot."""
    return F.pmod(F.xxhash64(*columns), NUM_SLOTS)


def aggregate_net_changes(changes: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` grouped by all other columns, dropping groups that net to zero."""
    keys = [name for name in changes.columns if name not in measures]
    totals_df = changes.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return totals_df.filter(sum(F.abs(name) for name in measures) > 0).select(
        changes.columns
    )


def net_rows(changes: DataFrame) -> DataFrame:
    """Return the rows left after netting inserts (``sign`` 1) against deletes (``sign`` -1)."""
    return aggregate_net_changes(changes, "sign")


class ChangeLog:
    """A log of table changes, versioned from 0. ``combine`` reduces changes to the current rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda changes: changes,
        day_column: str | None = None,
        slot: Column | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        self._day_column = day_column
        self._slot = slot

    def next_version(self) -> int:
        """Return the version number required for the next update."""
        segments = self._cover(0, None)
        return segments[-1][1] + 1 if segments else 0

    def needs(self, version: int) -> bool:
        """Return whether ``version`` has yet to be written. Raise if an earlier one is missing."""
        expected = self.next_version()
        if version > expected:
            raise ValueError(
                f"{self._path} needs version {expected} before version {version}"
            )
        return version == expected

    def append(self, version: int, changes: DataFrame) -> None:
        """Write ``changes``, which must already be combined. No-op if ``version`` exists."""
        if not self.needs(version):
            return
        self._write(version, version, changes)
        for size in FOLD_SIZES:
            if (version + 1) % size == 0:
                self._fold(version + 1 - size, version)

    def changes(self, version: int) -> DataFrame:
        """Read the changes in a single version."""
        return self._load([(version, version)])

    def changed_days(self, version: int) -> list[int]:
        """List the day partitions changed by ``version``."""
        prefix = f"{self._day_column}="
        names = list_child_names(self._spark, self._folder(version, version))
        return [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]

    def history(self, through: int | None = None) -> DataFrame:
        """Read all changes up to a version, uncombined so that callers can filter them first."""
        return self._load(self._cover(0, through))

    def history_near(
        self,
        rows: DataFrame,
        first_day: Column | str,
        last_day: Column | str,
        rows_per_task: int | None = None,
        on_count: Callable[[int], None] = lambda count: None,
    ) -> DataFrame:
        """Read a superset of the changes matching the slots and day ranges of ``rows``.

        Slots with a similar lookback share a scan, so one late row does not force a read of old
        partitions for every other slot. If ``rows_per_task`` is set, the changes are counted first
        and read in tasks of about that size, regardless of compression ratio. The count is passed
        to ``on_count`` so that downstream stages can be sized without another scan.
        """
        slot_ranges = (
            rows.groupBy(self._slot).agg(F.min(first_day), F.max(last_day)).collect()
        )
        latest_start = max((start for _, start, _ in slot_ranges), default=0)
        by_lookback = defaultdict(list)
        for slot, start, end in slot_ranges:
            by_lookback[(latest_start - start).bit_length()].append((slot, start, end))
        segments = self._cover(0, None)

        def read_changes(session: SparkSession) -> DataFrame:
            history_df = self._load(segments, f"{self._schema}, slot long", session)
            scans = [history_df.limit(0)]
            for slots, starts, ends in (zip(*group) for group in by_lookback.values()):
                day_filter = F.col(self._day_column).between(min(starts), max(ends))
                scans.append(
                    history_df.filter(day_filter).filter(
                        f"slot IS NULL OR {_build_slot_predicate(slots)}"
                    )
                )
            return functools.reduce(DataFrame.union, scans).drop("slot")

        if rows_per_task and slot_ranges:
            row_count = read_changes(self._spark).count()
            on_count(row_count)
            return read_with_partition_size(
                self._spark, read_changes, rows_per_task, row_count
            )
        return read_changes(self._spark)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of version ``through`` (default: latest)."""
        segments = self._cover(0, through)
        return (
            self._combine(self._load(segments))
            if len(segments) > 1
            else self._load(segments)
        )

    def _cover(self, first: int, last: int | None) -> list[tuple[int, int]]:
        """Return the fewest committed version ranges that cover ``first`` through ``last``."""
        segments = []
        while segment := self._widest_from(first, last):
            segments.append(segment)
            first = segment[1] + 1
        if last is not None and first <= last:
            raise ValueError(f"{self._path} does not hold version {first}")
        return segments

    def _widest_from(self, first: int, last: int | None) -> tuple[int, int] | None:
        for size in (*reversed(FOLD_SIZES), 1):
            end = first + size - 1
            is_candidate = first % size == 0 and (last is None or end <= last)
            if is_candidate and exists(
                self._spark, f"{self._folder(first, end)}/_SUCCESS"
            ):
                return first, end
        return None

    def _folder(self, first: int, last: int) -> str:
        return f"{self._path}/versions={first}_{last}"

    def _load(
        self,
        segments: list[tuple[int, int]],
        schema: str | None = None,
        session: SparkSession | None = None,
    ) -> DataFrame:
        session = session or self._spark
        if not segments:
            return create_empty_df(session, schema or self._schema)
        reader = session.read.schema(schema or self._schema).option(
            "basePath", self._path
        )
        return reader.parquet(*(self._folder(*segment) for segment in segments)).drop(
            "versions"
        )

    def _fold(self, first: int, last: int) -> None:
        compacted_df = self._combine(self._load(self._cover(first, last)))
        if self._day_column:
            compacted_df = repartition_by_day(
                compacted_df, self._day_column, *compacted_df.columns
            )
        self._write(first, last, compacted_df)

    def _write(self, first: int, last: int, rows: DataFrame) -> None:
        partition_by = [self._day_column] if self._day_column else []
        if self._slot is not None:
            rows = rows.withColumn("slot", self._slot).sortWithinPartitions(
                *partition_by, "slot"
            )
        write_table(
            rows, self._folder(first, last), *partition_by, page_rows=_PAGE_ROWS
        )


def _build_slot_predicate(slots: tuple[int, ...]) -> str:
    """Build a SQL filter on ``slot``. Parquet can skip pages for ranges, but not long IN lists."""
    sorted_slots = sorted(slots)
    gaps = sorted(itertools.pairwise(sorted_slots), key=lambda gap: gap[0] - gap[1])
    edges = sorted(
        [sorted_slots[0], sorted_slots[-1], *itertools.chain(*gaps[:_MAX_SKIPPED_GAPS])]
    )
    ranges = (
        f"slot >= {low} AND slot <= {high}"
        for low, high in zip(edges[::2], edges[1::2])
    )
    return f"({' OR '.join(ranges)}) AND slot IN ({', '.join(map(str, sorted_slots))})"
