"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are collapsed to one representative. Sets with too many
unique shingles cannot reach the threshold and are pruned, which removes most of a corpus. The rest
are grouped by similarity, and a token-group matrix (see ``token_groups``) finds all links among
them. Shingles are compared by 64-bit hash; candidates are never capped or sampled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.llm.components import connected_components
from clickloom.llm.corpus import (
    broadcast_if_small,
    prepare_join_keys,
    deduplicate_by_id,
    stored,
    materialize_ids,
    select_text_bytes,
    exclude_ids,
)
from clickloom.llm.expressions import let
from clickloom.llm.kernels.arrays import segment_unique, segment_sums, to_lists
from clickloom.llm.kernels.texts import ALL_BUT_WHITESPACE, Words, iter_text_blocks
from clickloom.llm.token_groups import MAX_GROUP_SETS, TokenGroups


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``width`` consecutive
    words, or all words of a shorter text.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise SettingsError(
                "the width must be positive, and the percentage from 1 to 100"
            )

    def classes(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's minimum id.

        With ``count_links``, add ``n_links``, the number of directly linked documents. This needs
        all pairwise comparisons in large near-duplicate clusters, which can otherwise be skipped.

        Input is deduplicated with ``deduplicate_by_id``. Texts are never truncated; a text that is
        null or has no words has no links. The ``percent`` threshold is inclusive. Other columns are
        ignored, and empty input gives empty output.
        """
        texts = select_text_bytes(deduplicate_by_id(docs))
        profiles = stored(
            self._shingled(texts, self._counted_share()), "shingle-profiles"
        )
        agg_exprs = (F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        distinct_sets = (
            profiles.where("size > 0").groupBy("digest", "size").agg(*agg_exprs)
        )
        distinct_sets = materialize_ids(distinct_sets, "distinct-sets")
        sets = self._shared_tokens(texts, self._linkable(profiles, distinct_sets))
        links = self._links(sets, complete=count_links)

        roots = connected_components(links.select("doc_id", "root").toDF("a", "b"))
        labeled = distinct_sets.drop("size").join(
            roots.toDF("first_id", "root"), "first_id", "left"
        )
        extra_cols = []
        if count_links:
            link_counts = (
                links.groupBy("doc_id").sum("n_links").toDF("first_id", "n_links")
            )
            labeled = labeled.join(link_counts, "first_id", "left")
            extra_cols = [
                (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                )
            ]
        return profiles.join(labeled, "digest", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "first_id", "doc_id").alias("component_id"),
            *extra_cols,
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Deduplicate by id, then keep the lowest-id row of each component, with all columns."""
        docs = deduplicate_by_id(docs)
        return exclude_ids(docs, self.classes(docs).where("doc_id != component_id"))

    def _counted_share(self) -> int:
        """Return the percentage of the hash space needed to prune most unique texts."""
        return min(100, (100 - self.percent) * 3 // 2 + 3)

    def _shingled(self, texts: DataFrame, hash_percent: int = 100) -> DataFrame:
        """Return each set's ``size``, ``digest`` and ``tokens``.

        ``tokens`` is limited to the lowest ``hash_percent`` of the hash space.
        """
        width = self.width
        max_hash = (1 << 64) * hash_percent // 100 - 1

        def shingle_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, block in iter_text_blocks(batches):
                tokens, sizes = segment_unique(
                    *Words.of(block, ALL_BUT_WHITESPACE).shingles(width)
                )
                sets, in_range = (
                    np.split(tokens, sizes.cumsum()[:-1]),
                    tokens <= max_hash,
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "size": sizes,
                        "digest": [
                            xxhash.xxh3_128_digest(token_set) for token_set in sets
                        ],
                        "tokens": to_lists(
                            tokens[in_range].view(np.int64),
                            segment_sums(in_range, sizes),
                        ),
                    }
                )

        schema = "doc_id bigint, size bigint, digest binary, tokens array<bigint>"
        return texts.mapInArrow(shingle_partition, schema)

    def _linkable(self, profiles: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Prune distinct sets whose profiles have too many unique tokens to reach the threshold."""
        unique_counts = (
            profiles.groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), F.first("tokens").alias("tokens"))
            .select("first_id", F.explode("tokens").alias("token"))
            .groupBy("token")
            .agg(F.count("*").alias("holders"), F.min("first_id").alias("first_id"))
            .where("holders = 1")
            .groupBy("first_id")
            .agg(F.count("*").alias("private"))
        )
        max_overlap = F.col("size") - F.zeroifnull("private")
        candidates = distinct_sets.join(unique_counts, "first_id", "left").where(
            100 * max_overlap >= self.percent * F.col("size")
        )
        return materialize_ids(
            candidates.selectExpr("first_id AS doc_id", "size", "copies"), "linkable"
        )

    def _shared_tokens(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return candidate sets with their shared ``tokens``, rarest first, and a grouping key.

        The key is a set's minimum token among those close to its median token frequency. Near
        duplicates get the same key, since rare edits and frequent boilerplate are excluded.
        """
        candidate_texts = texts.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        )
        sets = stored(
            self._shingled(candidate_texts).select("doc_id", "tokens"), "shingle-sets"
        )
        doc_tokens = sets.select("doc_id", F.explode("tokens").alias("token"))
        counts = stored(
            doc_tokens.groupBy("token").count().where("count > 1"), "shingle-counts"
        )
        ranked = F.col("ranked")
        near_median = let(
            ranked[(F.size(ranked) / 2).cast("int")]["count"],
            lambda median: F.filter(
                ranked, lambda x: x["count"].between(median / 2, 2 * median)
            ),
        )
        shared = (
            doc_tokens.join(counts, "token")
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "token"))).alias("ranked")
            )
            .join(candidates, "doc_id")
            .where(100 * F.size(ranked).cast("bigint") >= self.percent * F.col("size"))
            .withColumns(
                {
                    "tokens": ranked["token"],
                    "likeness": F.array_min(near_median["token"]),
                }
            )
        )
        return stored(shared.drop("ranked"), "shared-shingles")

    def _links(self, sets: DataFrame, complete: bool) -> DataFrame:
        groups = TokenGroups.of(
            sets.withColumn("party", F.lit(None).cast("bigint")), self.percent
        )
        if complete or (initial_links := groups.crowd_links()) is None:
            return groups.links()
        # Group already connected sets together, since they need no further pairwise comparison.
        roots = connected_components(
            initial_links.select("doc_id", "root").toDF("a", "b")
        )
        roots = materialize_ids(roots.toDF("doc_id", "party"), "early-classes")
        sizes = roots.groupBy("party").count()
        large_components = sizes.where(
            F.col("count") > MAX_GROUP_SETS.of(sets.sparkSession)
        ).select("party")
        members = roots.join(
            prepare_join_keys(large_components, "parties"), "party", "left_semi"
        )
        regrouped = TokenGroups.of(sets.join(members, "doc_id", "left"), self.percent)
        return initial_links.union(regrouped.links())
