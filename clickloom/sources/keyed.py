"""Merge-on-read keyed tables whose upsert cost scales with the batch size."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.errors import JobError
from clickloom.functions.columns import distinct_keys, union_by_name
from clickloom.sources.batches import BatchTable, get_writer_id

_HASH_BUCKETS = 4096
_INTERNAL_COLUMNS = "_deleted boolean, _bucket bigint, _layer int"


def upsert_rows(
    base_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``updates_df``, plus the rows of ``base_df`` for all other keys."""
    unchanged_df = base_df.join(
        distinct_keys(updates_df, *keys), list(keys), "left_anti"
    )
    return unchanged_df.select(*base_df.columns).unionByName(
        updates_df.select(*base_df.columns)
    )


@dataclass(frozen=True)
class _Version:
    """A table snapshot: its layers, oldest first, and the batch ID ranges applied per writer."""

    layers: list[int] = field(default_factory=list)
    applied: dict[str, list[list[int]]] = field(default_factory=dict)
    batches: int = 0
    last_number: int | None = None

    def with_batch(self, writer_id: str, batch_id: int) -> "_Version | None":
        """Return a version with the batch recorded, or None for a replay. Raise if out of order."""
        ranges = self.applied.get(writer_id, [])
        if any(first <= batch_id <= last for first, last in ranges):
            return None
        if ranges and batch_id < ranges[-1][1]:
            raise JobError(
                f"batch {batch_id} comes too late: its writer is at {ranges[-1][1]}"
            )
        is_next = ranges and batch_id == ranges[-1][1] + 1
        ranges = (
            [*ranges[:-1], [ranges[-1][0], batch_id]]
            if is_next
            else [*ranges, [batch_id, batch_id]]
        )
        return _Version(
            self.layers, self.applied | {writer_id: ranges}, self.batches + 1, batch_id
        )


class KeyedTable:
    """A table that upserts each batch by key. Keys must not be null.

    Batches are identified by writer ID and batch ID, so several jobs can write to one table, one at
    a time. Each batch is stored as its own layer, sorted by ``bucket``: a function of the keys, by
    default a hash of the first. Lookups push a bucket filter down to the scan to skip other pages.

    Above ``max_layers``, the newest layers are compacted; an older layer is included only once the
    newer ones total half its size. Layers written by this run are deleted once the last two batches
    no longer need them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_layers: int = 16,
        bucket: Column | None = None,
    ) -> None:
        self._spark = spark
        self._keys = list(keys)
        self._max_layers = max_layers
        self._schema = StructType.fromDDL(schema)
        self._folders = BatchTable(spark, path, f"{schema}, {_INTERNAL_COLUMNS}")
        hash_bucket = F.pmod(F.xxhash64(keys[0]), F.lit(_HASH_BUCKETS))
        self._bucket = hash_bucket if bucket is None else bucket

    def last_number(self, before: int | None = None) -> int | None:
        """Return the last applied batch ID, optionally prior to this writer's batch ``before``."""
        return self._version(before).last_number

    def batch_count(self) -> int:
        return self._version().batches

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one prior to this writer's batch ``before``."""
        return self._visible(self._merged(self._version(before).layers))

    def read_after(self, batch_count: int) -> DataFrame:
        """Read the snapshot after ``batch_count`` batches; it must be one of the latest two."""
        version = self._newest(lambda version: version.batches <= batch_count)
        return self._visible(self._merged(version.layers))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, for materialized, distinct keys. Only their buckets are scanned."""
        layers = self._version(before).layers
        if not layers:
            return self.read(before)
        in_buckets = self._in_buckets_of(keys_df)
        lookup_df = keys_df.select(*self._keys)
        matched_df = self._merged(
            layers, lambda df: df.where(in_buckets).join(lookup_df, self._keys, "semi")
        )
        return self._visible(matched_df)

    def read_unmerged(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read without merging layers. Cheaper than ``read``, but may include superseded rows.

        If ``near`` is given, only the buckets containing its keys are scanned.
        """
        df = self._folders.read(self._version(before).layers)
        return self._visible(
            df if near is None else df.where(self._in_buckets_of(near))
        )

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> bool:
        """Upsert a batch by key and remove the ``deleted`` keys.

        ``df`` is evaluated exactly once. A replayed batch is not evaluated and returns False.
        """
        previous = self._version()
        if not (version := previous.with_batch(get_writer_id(self._spark), batch_id)):
            return False
        changes_df = df.to(self._schema)
        if deleted is not None and previous.layers:
            changes_df = union_by_name(
                changes_df, deleted.select(*self._keys, F.lit(True).alias("_deleted"))
            )
        version = self._add_layer(changes_df, version, on_top_of=previous.layers)
        self._folders.discard_own(keep=version.layers)
        if len(version.layers) > self._max_layers:
            self._merge_newest(version)
        return True

    def replace(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Overwrite the table. Return False without writing if ``batch_id`` was already applied."""
        previous = self._version()
        writer_id = get_writer_id(self._spark)
        version = (
            previous if batch_id is None else previous.with_batch(writer_id, batch_id)
        )
        if not version:
            return False
        version = self._add_layer(df.to(self._schema), version, on_top_of=[])
        self._folders.discard_own(keep=previous.layers + version.layers)
        return True

    def _add_layer(
        self, df: DataFrame, version: _Version, on_top_of: list[int]
    ) -> _Version:
        layer_id = max(version.layers, default=-1) + 1
        version = replace(version, layers=[*on_top_of, layer_id])
        bucketed_df = df.withColumns(
            {"_bucket": self._bucket, "_layer": F.lit(layer_id)}
        )
        sorted_df = bucketed_df.sortWithinPartitions("_bucket", *self._keys)
        if not self._folders.append(sorted_df, layer_id, version=asdict(version)):
            raise JobError("another job is writing to the same table")
        return version

    def _merge_newest(self, version: _Version) -> None:
        sizes = [self._folders.size(layer) for layer in version.layers]
        start = len(sizes) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged_df = self._merged(version.layers[start:])
        self._add_layer(
            merged_df if start else self._visible(merged_df),
            version,
            version.layers[:start],
        )

    def _version(self, before: int | None = None) -> _Version:
        writer_id = get_writer_id(self._spark)

        def precedes_batch(version: _Version) -> bool:
            ranges = version.applied.get(writer_id, [])
            return before is None or all(last < before for _, last in ranges)

        return self._newest(precedes_batch)

    def _newest(self, predicate: Callable[[_Version], bool]) -> _Version:
        metadata = map(self._folders.note, reversed(self._folders.numbers()))
        return next(
            filter(predicate, (_Version(**entry["version"]) for entry in metadata)),
            _Version(),
        )

    def _merged(
        self,
        layers: list[int],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return each key's rows or tombstone from the newest layer that contains the key."""
        base_df = prefilter(self._folders.read(layers[:1]))
        if len(layers) < 2:
            return base_df
        updates_df = prefilter(self._folders.read(layers[1:]))
        if len(layers) > 2:
            latest_df = updates_df.groupBy(*self._keys).agg(
                F.max("_layer").alias("_layer")
            )
            updates_df = updates_df.join(
                latest_df.hint("rebalance"), latest_df.columns, "left_semi"
            )
        return upsert_rows(base_df, updates_df, self._keys)

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.where("_deleted IS NULL").select(*self._schema.names)

    def _in_buckets_of(self, df: DataFrame) -> Column:
        keys_df = df.select(
            *(F.col(key).cast(self._schema[key].dataType) for key in self._keys)
        )
        buckets = keys_df.agg(F.collect_set(self._bucket)).first()[0]
        return F.expr(
            f"_bucket IN ({', '.join(f'{bucket}L' for bucket in buckets) or 'NULL'})"
        )
