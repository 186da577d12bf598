"""Token-group matrix: an index of the tokens in each group of similar sets (Li et al., VLDB 2021).

A set's overlap with a group's token union is an upper bound on its overlap with any member, so
members are compared only with sets whose bound meets the threshold. That requires one of the set's
rarest tokens to be in the union, so a self-join of the matrix on those tokens yields all candidate
group pairs (prefix filtering). Group size is capped, which bounds the work per task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import union_by_name
from clickloom.llm.corpus import prepare_join_keys, stored, materialize_ids
from clickloom.llm.kernels.set_groups import SetGroup, link_group_members, iter_rows
from clickloom.sizing import SizeSetting

# Maximum number of sets per group.
MAX_GROUP_SETS = SizeSetting("spark.clickloom.llm.groupSets", 512)

# Maximum total number of tokens per group. A set above this limit gets its own group.
_MAX_GROUP_TOKENS = 1 << 19

# Salting distributes rows unevenly, so target a group size below the limit.
_SALTED_FILL_FACTOR = 0.9

# A token shared by this many full groups is hot: comparing each with the largest is worth a pass.
_HOT_KEY_THRESHOLD = 8

_GROUPS_SCHEMA = (
    "group_id bigint, party bigint, probes array<bigint>, targets array<bigint>, "
    "doc_ids array<bigint>, copies array<bigint>, sizes array<bigint>, listed array<bigint>, "
    "union array<bigint>, cells array<int>"
)


@dataclass(frozen=True)
class TokenGroups:
    """Materialized groups, one per row. Groups with the same ``party`` are known to be connected.

    For any two linked sets, the ``probes`` of the larger set's group share a token with the
    ``targets`` of the smaller set's group.
    """

    groups: DataFrame
    percent: int

    @classmethod
    def of(cls, sets: DataFrame, percent: int) -> "TokenGroups":
        """Group sets by ``party``, or by their ``likeness`` key where ``party`` is null.

        Sets also have ``doc_id``, ``copies``, ``size``, and their shared ``tokens`` in a global
        rarest-first order. Hot keys are salted to distribute their groups across tasks.
        """
        max_sets = MAX_GROUP_SETS.of(sets.sparkSession)

        def build_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    _build_group_row(members, percent)
                    for members in _chunk_sets(iter_rows([batch]), max_sets)
                ]
                yield from pa.Table.from_pylist(rows).to_batches()

        keyed = sets.withColumn("key", F.coalesce("party", "likeness"))
        hot_keys = keyed.groupBy("key").count().where(F.col("count") > max_sets)
        num_salts = F.coalesce(
            F.ceil(F.col("count") / (_SALTED_FILL_FACTOR * max_sets)), F.lit(1)
        )
        sorted_sets = (
            keyed.join(prepare_join_keys(hot_keys, "large-keys"), "key", "left")
            .withColumn("salt", F.pmod(F.xxhash64("doc_id"), num_salts))
            .repartition("key", "salt")
            .sortWithinPartitions("key", "salt", "doc_id")
        )
        return cls(
            stored(
                sorted_sets.mapInArrow(build_groups, _GROUPS_SCHEMA), "token-groups"
            ),
            percent,
        )

    def links(self) -> DataFrame:
        """Find links within each group and between candidate groups with a different ``party``.

        Each row connects ``doc_id`` to ``root``, with a partial count of its links in ``n_links``.
        """
        probes = self._entries("probes", "party").distinct().toDF("token", "a")
        targets = self._entries("targets", "party").distinct().toDF("token", "b")
        pairs = probes.join(targets, "token").where("a != b")
        pairs = pairs.select(F.least("a", "b"), F.greatest("a", "b"))
        return self._open(
            union_by_name(self._members("party", "one"), self._paired(pairs, "party"))
        )

    def crowd_links(self) -> DataFrame | None:
        """Compare groups sharing a hot token with only the largest; return None if no token is hot.

        This connects most of a large cluster of near-duplicates at a cost linear in its size.
        """
        entries = self._entries(
            "targets", "group_id", F.size("doc_ids").alias("members")
        )
        hub = F.max_by("group_id", F.struct("members", "group_id")).alias("hub")
        hubs = entries.groupBy("token").agg(hub, F.sum("members").alias("sets"))
        is_hot = F.col("sets") >= _HOT_KEY_THRESHOLD * MAX_GROUP_SETS.of(
            entries.sparkSession
        )
        hubs = materialize_ids(hubs.where(is_hot), "hubs")
        if not hubs.count():
            return None
        return self._open(
            self._paired(entries.join(hubs, "token")["group_id", "hub"], "group_id")
        )

    def _entries(self, token_column: str, *columns) -> DataFrame:
        return self.groups.select(F.explode(token_column).alias("token"), *columns)

    def _members(self, join_key: str, side: str) -> DataFrame:
        fields = (F.col(name).alias(f"{side}_{name}") for name in SetGroup._fields)
        return self.groups.select(F.col(join_key).alias(side), *fields)

    def _paired(self, pairs: DataFrame, join_key: str) -> DataFrame:
        pairs = materialize_ids(pairs.toDF("one", "other").distinct(), "group-pairs")
        for side in ("one", "other"):
            pairs = pairs.join(self._members(join_key, side), side)
        return pairs

    def _open(self, pairs: DataFrame) -> DataFrame:
        percent = self.percent

        def compare_pair(row: dict) -> np.ndarray:
            left, right = (
                SetGroup(*(row[f"{side}_{name}"] for name in SetGroup._fields))
                for side in ("one", "other")
            )
            return link_group_members(
                left, right if len(right.doc_ids) else left, percent
            )

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                batch_links = np.vstack(
                    [compare_pair(row) for row in iter_rows([batch])]
                )
                yield pa.record_batch(
                    list(batch_links.T), ["doc_id", "root", "n_links"]
                )

        links = pairs.mapInArrow(
            compare_batches, "doc_id bigint, root bigint, n_links bigint"
        )
        return stored(links, "links")


def _chunk_sets(sets: Iterable[dict], max_sets: int) -> Iterator[list[dict]]:
    members, num_tokens, current_key = [], 0, None
    for row in sets:
        row_key = (row["party"], row["key"], row["salt"])
        num_tokens += len(row["tokens"])
        if members and (
            row_key != current_key
            or len(members) == max_sets
            or num_tokens > _MAX_GROUP_TOKENS
        ):
            yield members
            members, num_tokens = [], len(row["tokens"])
        members.append(row)
        current_key = row_key
    if members:
        yield members


def _build_group_row(members: list[dict], percent: int) -> dict:
    group, first = SetGroup.of(members), members[0]
    return {
        "group_id": first["doc_id"],
        "party": first["doc_id"] if first["party"] is None else first["party"],
        # Minimum overlap, rounded up, with any set (probes) or one at least as large (targets).
        "probes": group.rarest(-(-percent * group.sizes // 100)),
        "targets": group.rarest(-(-2 * percent * group.sizes // (100 + percent))),
        **group._asdict(),
    }
