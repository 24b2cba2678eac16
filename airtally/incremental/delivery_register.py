"""Duplicate delivery detection using content fingerprints."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.sources.filesystem import list_child_names, create_file


def fingerprint(df: DataFrame) -> str:
    """Compute a checksum of all rows that is independent of row order and file layout."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


class DeliveryRegistry:
    """Tracks deliveries, numbered from 1, as empty ``<number>.<fingerprint>.<state>`` files."""

    def __init__(self, spark: SparkSession, registry_dir: str) -> None:
        self._spark = spark
        self._folder = registry_dir

    def last_number(self) -> int:
        """Return the number of the last delivery started, or 0 if there is none."""
        return max(self._recorded("begun"), default=0)

    @contextmanager
    def applying(
        self, delivery_df: DataFrame, number: int | None = None
    ) -> Iterator[int]:
        """Yield the delivery's sequence number, and mark it as done if the block succeeds.

        By default, a previously seen delivery keeps its number and a new one gets the next. A
        delivery cannot reuse another's number or start before the previous one has completed.
        """
        digest, started, done = fingerprint(delivery_df), *map(
            self._recorded, ("begun", "done")
        )
        if number is None:
            matches = (
                seq for seq, stored_digest in started.items() if stored_digest == digest
            )
            number = max(matches, default=len(started) + 1)
        if number < 1:
            raise ValueError("deliveries are numbered from 1")
        if started.get(number, digest) != digest:
            raise ValueError(
                f"delivery {number} had other content; this one needs a new number"
            )
        if number > len(done) + 1:
            raise ValueError(
                f"delivery {len(done) + 1} must be completed before delivery {number}"
            )
        if number not in started:
            create_file(self._spark, f"{self._folder}/{number}.{digest}.begun", b"")
        yield number
        if number not in done:
            create_file(self._spark, f"{self._folder}/{number}.{digest}.done", b"")

    def _recorded(self, target_state: str) -> dict[int, str]:
        markers = (
            name.split(".") for name in list_child_names(self._spark, self._folder)
        )
        return {
            int(number): digest
            for number, digest, state in markers
            if state == target_state
        }
