"""Parquet tables updated by batch and streaming jobs, with exactly-once loads.

Each load writes only its own rows to a new folder, then writes a numbered commit marker listing the active folders.
Readers use the latest marker, so loads are atomic: an interrupted load is applied in full or not at all. No files are
overwritten or deleted. A store supports only one writer at a time.
"""

import datetime as dt
import json
import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.session import run_together
from shelfcast.sources import paths
from shelfcast.sources.paths import Location

logger = logging.getLogger(__name__)

_MARKERS, _LABELS = "_loads", "_labels"
_LOAD_NUMBER, _MONTH = "_load_number", "_month"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Rows are upserted by ``key``, or appended if there is no key.

    If the table is ``summed``, values are summed per key instead, so loads never need to read it. With ``by_month``,
    files are partitioned by the month of that key column. Null key values require ``null_keys``, which uses null-safe
    joins that cannot reuse existing partitioning.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    summed: bool = False
    by_month: str | None = None
    null_keys: bool = False

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns by name and cast them to the schema's types."""
        return rows.select(
            *[
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ]
        )


class TableStore:
    """A folder of tables that are updated atomically, one labelled load at a time.

    Compaction is tiered: whenever a table's last ``merge_after`` folders each hold the same number of loads, they are
    merged into one. Folder count and write amplification therefore grow logarithmically with the number of loads.
    """

    def __init__(self, spark: SparkSession, folder: Location, merge_after: int = 8):
        if merge_after < 2:
            raise ValueError("merge_after must be 2 or more")
        self.spark = spark
        self.folder = paths.join(folder)
        self.merge_after = merge_after
        self._marker = {"number": -1, "label": None, "digest": "", "tables": {}}

    def digest_of(self, label: str) -> str | None:
        """Return the digest a load was committed with, or ``None`` if no load has that label."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", label):
            raise ValueError(
                f"A load label is made of letters, digits, '-' and '_', not {label!r}"
            )
        latest_marker = self._latest()
        if latest_marker["label"] == label:
            return latest_marker["digest"]
        return paths.read_marker(self.spark, paths.join(self.folder, _LABELS, label))

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return self.digest_of(label) is not None

    def has_table(self, table: Table) -> bool:
        """Return whether any load has written to the table."""
        return bool(self._parts(table))

    def load(
        self,
        label: str,
        changes: Mapping[Table, DataFrame],
        digest: str = "",
        regroup: bool = True,
    ) -> None:
        """Atomically apply changes to several tables. Rows must be unique by key.

        Repeating a label is a no-op, or raises ``ValueError`` if the content ``digest`` differs.
        Rows are rebalanced by month to avoid small files. Without ``regroup``, each task writes one file per month
        instead, which suits large loads whose partitions are already well sized.
        """
        committed_digest = self.digest_of(label)
        if committed_digest is not None:
            if committed_digest != digest:
                raise ValueError(
                    f"{self.folder} already has a load {label!r} with other rows"
                )
            logger.warning(
                "%s already has the load %r, so it is skipped", self.folder, label
            )
            return
        self._write(changes, label=label, digest=digest, regroup=regroup)
        for table in changes:
            while self._is_due(last_parts := self._parts(table)[-self.merge_after :]):
                self._write(
                    {table: _resolve_versions(table, self._scan(table, last_parts))},
                    replacing=len(last_parts),
                )

    def compact(self, table: Table) -> None:
        """Compact the whole table into a single folder."""
        self._write({table: self.read(table)}, replacing=len(self._parts(table)))

    def read(self, table: Table, since: dt.date | None = None) -> DataFrame:
        """Return a snapshot of the table; later loads don't affect the returned DataFrame.

        For a table partitioned by month, partitions before the month of ``since`` are pruned.
        """
        parts = self._parts(table)
        if len(parts) < 2:
            return self._scan(table, parts, since).drop(_LOAD_NUMBER)
        if table.summed or not table.key:
            return _resolve_versions(table, self._scan(table, parts, since))
        # The first folder holds most of the rows, so join only the month partitions that have updates.
        updates_df = self._scan(table, parts[1:], since)
        in_updated_month = self._in_months_of(table, parts[1:])
        base_df = self._scan(table, parts[:1], since, in_updated_month)
        unchanged_df = _matching(
            table, base_df, updates_df.select(*table.key), "left_anti"
        )
        if table.by_month:
            unchanged_df = unchanged_df.unionByName(
                self._scan(table, parts[:1], since, ~in_updated_month)
            )
        return unchanged_df.drop(_LOAD_NUMBER).unionByName(
            _resolve_versions(table, updates_df)
        )

    def lookup(
        self, table: Table, keys: DataFrame, since: dt.date | None = None
    ) -> DataFrame:
        """Return the current rows matching ``keys``, which holds all or some of the key columns.

        The result is partitioned by those columns. Cache ``keys`` so that Spark knows its actual size and broadcasts
        it only if it is small. This scans the full table, except for partitions before the month of ``since``.
        """
        parts = self._parts(table)
        matched_df = _matching(
            table, self._scan(table, parts, since), keys, "left_semi"
        ).repartition(*keys.columns)
        return (
            _resolve_versions(table, matched_df)
            if len(parts) > 1
            else matched_df.drop(_LOAD_NUMBER)
        )

    def _is_due(self, parts: list[dict]) -> bool:
        return (
            len(parts) == self.merge_after and parts[0]["loads"] <= parts[-1]["loads"]
        )

    def _marker_path(self, number: int) -> str:
        return paths.join(self.folder, _MARKERS, f"{number:09d}")

    def _latest(self) -> dict:
        """Return the latest commit marker, using exponential search to avoid a directory listing."""
        step = 1
        while step:
            text = paths.read_marker(
                self.spark, self._marker_path(self._marker["number"] + step)
            )
            self._marker, step = (
                (json.loads(text), step * 2) if text else (self._marker, step // 2)
            )
        return self._marker

    def _parts(self, table: Table) -> list[dict]:
        """Return the table's active folders and their load counts, oldest first."""
        return self._latest()["tables"].get(table.name, [])

    def _in_months_of(self, table: Table, parts: list[dict]) -> Column | None:
        """Return a predicate matching the months in ``parts`` and null months, or ``None`` if unpartitioned."""
        if not table.by_month:
            return None
        folders = [
            paths.join(self.folder, table.name, part["folder"]) for part in parts
        ]
        names = {
            name
            for folder in folders
            for name in paths.list_names(self.spark, folder, f"{_MONTH}=*")
        }
        return F.col(_MONTH).isNull() | F.col(_MONTH).cast("string").isin(
            [name.split("=")[1] for name in names]
        )

    def _scan(
        self,
        table: Table,
        parts: list[dict],
        since: dt.date | None = None,
        month_filter: Column | None = None,
    ) -> DataFrame:
        schema = f"{table.schema}, {_LOAD_NUMBER} int"
        root = paths.join(self.folder, table.name)
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(
            f"{schema}, {_MONTH} date" if table.by_month else schema
        )
        df = reader.option("basePath", root).parquet(
            *(paths.escape_glob(paths.join(root, part["folder"])) for part in parts)
        )
        df = df if month_filter is None else df.filter(month_filter)
        return (df.filter(F.col(_MONTH) >= since.replace(day=1)) if since else df).drop(
            _MONTH, "_part"
        )

    def _write(
        self,
        changes: Mapping[Table, DataFrame],
        label: str | None = None,
        digest: str = "",
        replacing: int = 0,
        regroup: bool = True,
    ) -> None:
        """Write a new folder per table, superseding its last ``replacing`` folders, and commit them atomically."""
        prev_marker = self._latest()
        number = prev_marker["number"] + 1
        folder = f"_part={number:09d}-{uuid.uuid4().hex}"

        def write_table(table: Table) -> None:
            df = table.conform(changes[table]).withColumn(_LOAD_NUMBER, F.lit(number))
            if table.by_month:
                df = df.withColumn(_MONTH, F.trunc(table.by_month, "month"))
                df = df.hint("rebalance", _MONTH) if regroup else df
            path = paths.join(self.folder, table.name, folder)
            df.write.parquet(
                path, partitionBy=table.by_month and _MONTH, compression="zstd"
            )

        run_together(self.spark, *[partial(write_table, table) for table in changes])
        if self._latest()["number"] != prev_marker["number"]:
            raise RuntimeError(
                f"Another job wrote to {self.folder} meanwhile; the load {label!r} was not taken"
            )
        tables = dict(prev_marker["tables"])
        for table in changes:
            parts = tables.get(table.name, [])
            n_retained = len(parts) - replacing
            tables[table.name] = [
                *parts[:n_retained],
                {
                    "folder": folder,
                    "loads": sum(p["loads"] for p in parts[n_retained:]) or 1,
                },
            ]
        # Index the previous label before superseding its marker, so it is always in the index or the latest marker.
        label_path = prev_marker["label"] and paths.join(
            self.folder, _LABELS, prev_marker["label"]
        )
        if label_path and not paths.is_file(self.spark, label_path):
            paths.create_marker(self.spark, label_path, prev_marker["digest"])
        marker = {"number": number, "label": label, "digest": digest, "tables": tables}
        paths.create_marker(self.spark, self._marker_path(number), json.dumps(marker))
        logger.debug("%s took the load %r", self.folder, label)


def _matching(table: Table, stored: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_pairs = [
        (F.col(f"stored.{name}"), F.col(f"keys.{name}")) for name in keys.columns
    ]
    join_conditions = [
        left.eqNullSafe(right) if table.null_keys else left == right
        for left, right in key_pairs
    ]
    return stored.alias("stored").join(keys.alias("keys"), join_conditions, how)


def _resolve_versions(table: Table, versions_df: DataFrame) -> DataFrame:
    """Return one row per key: the sum of its versions for a ``summed`` table, otherwise the latest version."""
    columns = [name for name in versions_df.columns if name != _LOAD_NUMBER]
    if not table.key:
        return versions_df.select(*columns)
    agg_fn = F.sum if table.summed else partial(F.max_by, ord=_LOAD_NUMBER)
    agg_exprs = [agg_fn(name).alias(name) for name in columns if name not in table.key]
    return versions_df.groupBy(*table.key).agg(*agg_exprs).select(*columns)
