"""Sums and exact distinct device counts, maintained incrementally from deltas."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.viewing import has_mac
from airtally.incremental.change_log import ChangeLog, aggregate_net_changes
from airtally.operators.joins import null_safe_join
from airtally.workspace import cached


class DeviceAggregateStore:
    """Stores integer ``measures`` by ``day``, device and ``key_types`` (column name to SQL type).

    A device belongs to a group while its first measure is positive. Each change records in
    ``devices`` whether the device entered (1) or left (-1) the group, making the distinct count
    additive. Group-level sums are logged too, so reading totals never scans device-level rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_types: Mapping[str, str],
        measures: Sequence[str],
        slot: Column,
    ) -> None:
        self._group = ["day", *key_types]
        self._amounts = measures
        self._sums = [*measures, "devices"]
        column_types = {**key_types, **dict.fromkeys([*self._sums, "day"], "long")}
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        self._devices = ChangeLog(
            spark, path, f"mac string, {schema}", self._net, "day", slot
        )
        self._totals = ChangeLog(spark, f"{path}_totals", schema, self._net, "day")

    def add(self, version: int, deltas_df: DataFrame) -> list[int]:
        """Apply signed deltas keyed by ``day``, group keys and ``mac``; return the changed days."""
        if self._devices.needs(version):
            self._add_devices(version, deltas_df)
        self._totals.append(
            version, self._net(self._devices.changes(version).drop("mac"))
        )
        return self._totals.changed_days(version)

    def totals(self, days: Collection[int]) -> DataFrame:
        """Return the measures and ``devices`` count of non-empty groups on the given epoch days."""
        return self._totals.read().filter(F.col("day").isin(list(days)))

    def _net(self, df: DataFrame) -> DataFrame:
        return aggregate_net_changes(df, *self._sums)

    def _add_devices(self, version: int, deltas_df: DataFrame) -> None:
        keys = [*self._group, "mac"]
        presence_col = self._amounts[0]
        net_df = aggregate_net_changes(
            deltas_df.select(*keys, *self._amounts), *self._amounts
        )
        if version == 0:
            self._append(version, net_df, held=F.lit(0))
            return
        with cached(net_df):
            history_df = self._devices.history_near(net_df, "day", "day")
            prev_df = (
                null_safe_join(history_df, net_df, keys, "left_semi")
                .groupBy(*keys)
                .agg(F.sum(presence_col).alias("held"))
            )
            self._append(
                version,
                null_safe_join(net_df, prev_df, keys, "left"),
                F.zeroifnull("held"),
            )

    def _append(self, version: int, net_df: DataFrame, held: Column) -> None:
        new_total = held + F.col(self._amounts[0])
        membership_delta = (new_total > 0).cast("long") - (held > 0).cast("long")
        devices = F.when(has_mac(), membership_delta).otherwise(0).alias("devices")
        self._devices.append(
            version, net_df.select(*self._group, "mac", *self._amounts, devices)
        )
