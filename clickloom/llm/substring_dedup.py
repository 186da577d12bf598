"""Exact substring deduplication with suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so byte windows are partitioned
into small buckets, with equal windows guaranteed to land in the same bucket:

1. Assign each window an anchor, a partition key derived only from its content. Consecutive windows
   with the same anchor are shuffled together as one piece of text.
2. Skip pieces whose anchor is unique. They cannot repeat, so their bytes are never shuffled.
3. Reduce identical pieces to their first occurrence before the shuffle, which limits skew.
4. Bucket the distinct pieces by anchor and find repeated windows with a suffix array per bucket.
   Oversized buckets, such as those at the edge of boilerplate, are re-split with longer anchors.

Anchors are used only for partitioning; matching compares bytes, so the result is exact. Duplicates
of a whole text are detected by SHA-256 and are not split into pieces.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.functions.columns import union_by_name
from clickloom.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    materialize_ids,
    select_text_bytes,
)
from clickloom.llm.kernels import arrays
from clickloom.llm.kernels.repeats import Pieces, merge_spans, find_repeated_windows
from clickloom.llm.kernels.texts import Texts, iter_text_blocks
from clickloom.sizing import SizeSetting, shuffle_partitions

WINDOW_BYTES = 100

# Maximum number of distinct pieces per suffix array.
PIECES_PER_BUCKET = SizeSetting("spark.clickloom.llm.bucketPieces", 24)

# Anchor length as a fraction of the window, per level. A last-level bucket has one distinct content.
_ANCHOR_FRACTIONS = (0.33, 0.85, 1.0)

# Bytes of buckets sorted together: large enough to amortize overhead, small enough to fit in cache.
_SORT_BYTES = 256 << 10

_PIECES_SCHEMA = "anchor bigint, doc_id bigint, start bigint, periodic boolean"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove all bytes covered by a ``window``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one; the two
    occurrences may overlap. Texts are UTF-8, windows never cross documents, and all matching is done
    on the original input. The result has ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (``start``, exclusive ``end``), the ``kept`` bytes, and those bytes decoded as ``text``, with a
    replacement character for any partially removed character.

    The input is first passed through ``deduplicate_by_id``. Null text is treated as empty, and texts
    are processed in full, however long or periodic. Other columns are ignored, and empty input
    returns an empty result.
    """
    if window < 1:
        raise SettingsError("the window needs at least one byte")
    texts = select_text_bytes(deduplicate_by_id(docs))
    duplicate_spans = (
        _find_duplicate_spans(texts, window)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
        )
    )
    deduplicated = texts.join(
        stored(duplicate_spans, "repeats"), "doc_id", "left"
    ).mapInArrow(_remove_spans, _RESULT_SCHEMA)
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``) that together cover all bytes to remove."""
    max_pieces = PIECES_PER_BUCKET.of(texts.sparkSession)
    anchor_lengths = sorted(
        {max(1, round(fraction * window)) for fraction in _ANCHOR_FRACTIONS}
    )
    exact_duplicates = _find_exact_duplicates(texts, window)
    texts = texts.join(broadcast_if_small(exact_duplicates), "doc_id", "left_anti")
    sources = texts.join(
        _find_singleton_pieces(texts, window, anchor_lengths[0]), "doc_id", "left"
    )
    sources = sources.withColumn("start", F.lit(0))
    all_pieces = []
    all_distinct_pieces = []
    buckets = []
    for level, anchor_bytes in enumerate(anchor_lengths):
        pieces = _split_into_pieces(sources, window, anchor_bytes).withColumn(
            "level", F.lit(level)
        )
        pieces = stored(pieces, "pieces")
        distinct_pieces = pieces.groupBy("anchor", "text", "level").agg(
            F.min(F.struct("doc_id", "start", "periodic")).alias("first")
        )
        distinct_pieces = stored(
            distinct_pieces.select("anchor", "text", "level", "first.*"),
            "distinct-pieces",
        )
        bucket_sizes = distinct_pieces.groupBy("anchor").count()
        hot_anchors = bucket_sizes.where(
            (F.col("count") > max_pieces) & F.lit(anchor_bytes < window)
        )
        hot_anchors = materialize_ids(hot_anchors.select("anchor"), "crowded-anchors")

        all_pieces.append(pieces)
        all_distinct_pieces.append(distinct_pieces)
        if hot_anchors.isEmpty():
            buckets.append(distinct_pieces)
            break
        hot_anchors = broadcast_if_small(hot_anchors)
        buckets.append(distinct_pieces.join(hot_anchors, "anchor", "left_anti"))
        sources = distinct_pieces.join(hot_anchors, "anchor", "left_semi")
        sources = sources.withColumn("lone", F.lit(None).cast("array<bigint>"))

    duplicates = union_by_name(*all_pieces).select(
        "doc_id", "start", "level", (F.col("start") + F.length("text")).alias("end")
    )
    duplicates = duplicates.join(
        union_by_name(*all_distinct_pieces), ["doc_id", "start", "level"], "left_anti"
    )
    return union_by_name(
        exact_duplicates,
        duplicates.drop("level"),
        _compare(union_by_name(*buckets), window),
    )


def _find_exact_duplicates(texts: DataFrame, window: int) -> DataFrame:
    """Return a full span for each text of ``window`` or more bytes that a smaller id also has."""
    digests = texts.where(F.length("text") >= window).selectExpr(
        "doc_id",
        "0L AS start",
        "bigint(length(text)) AS end",
        "unhex(sha2(text, 256)) AS digest",
    )
    digests = stored(digests, "digests")
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return materialize_ids(
        digests.join(first_ids, "doc_id", "left_anti").drop("digest"), "whole-copies"
    )


def _find_singleton_pieces(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Collect the start offsets of pieces with a unique anchor into ``lone``, per document."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_text_blocks(batches):
            yield pa.record_batch(
                _columns(rows, Pieces.of(block, window, anchor_bytes))
            )

    return (
        texts.mapInArrow(compute_anchors, _PIECES_SCHEMA)
        .groupBy("anchor")
        .agg(
            _anchor_count_lower_bound(),
            *(F.min(name).alias(name) for name in ("doc_id", "start")),
        )
        .where("uses = 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("lone"))
    )


def _anchor_count_lower_bound() -> Column:
    """Return a lower bound on the number of occurrences of an anchor in a group of pieces."""
    return F.sum(F.col("periodic").cast("int") + 1).alias("uses")


def _split_into_pieces(sources: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Split each ``text``, located at document offset ``start``, skipping the pieces in ``lone``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_text_blocks(batches):
            pieces = Pieces.of(block, window, anchor_bytes)
            starts, counts = arrays.from_lists(rows["lone"])
            singleton_keys = arrays.owners(counts) << 32 | starts
            pieces = pieces.where(
                ~np.isin(pieces.rows << 32 | pieces.starts, singleton_keys, True)
            )
            contents = pieces.contents(block).to_arrow()
            pieces = pieces._replace(
                starts=pieces.starts + rows["start"].to_numpy()[pieces.rows]
            )
            yield pa.record_batch({**_columns(rows, pieces), "text": contents})

    projected = sources.select("doc_id", "start", "text", "lone")
    return projected.mapInArrow(split_batches, f"{_PIECES_SCHEMA}, text binary")


def _columns(rows: pa.RecordBatch, pieces: Pieces) -> dict[str, np.ndarray | pa.Array]:
    return {
        "anchor": pieces.anchors,
        "doc_id": rows["doc_id"].take(pieces.rows),
        "start": pieces.starts,
        "periodic": pieces.periodic,
    }


def _compare(pieces: DataFrame, window: int) -> DataFrame:
    """Build a suffix array per bucket and return the spans of windows that also occur earlier."""

    def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_by_size(batch["bytes"].to_numpy(), _SORT_BYTES):
                buckets = batch["pieces"][chunk]
                doc_ids, offsets, contents = buckets.flatten().flatten()
                sizes = buckets.value_lengths().to_numpy()
                rows, starts, ends = find_repeated_windows(
                    Texts.of(contents), sizes, window
                )
                offsets = offsets.to_numpy()[rows]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(rows),
                        "start": offsets + starts,
                        "end": offsets + ends,
                    }
                )

    sorted_pieces = F.sort_array(F.collect_list(F.struct("doc_id", "start", "text")))
    return (
        pieces.repartition(shuffle_partitions(pieces.sparkSession), "anchor")
        .groupBy("anchor")
        .agg(
            sorted_pieces.alias("pieces"),
            F.sum(F.length("text")).alias("bytes"),
            _anchor_count_lower_bound(),
        )
        .where("uses > 1")
        # Suffix arrays are built in batches, which is most efficient for similarly sized buckets.
        .sortWithinPartitions("bytes")
        .mapInArrow(compare_buckets, "doc_id bigint, start bigint, end bigint")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in iter_text_blocks(batches):
        starts, counts = arrays.from_lists(block["starts"])
        ends, _ = arrays.from_lists(block["ends"])
        rows, starts, ends = merge_spans(arrays.owners(counts), starts, ends)
        counts = np.bincount(rows, minlength=len(counts))
        kept_bytes = np.delete(
            texts.data,
            arrays.concat_ranges(texts.offsets[rows] + starts, ends - starts),
        )
        kept_lengths = texts.lengths - arrays.segment_sums(ends - starts, counts)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": texts.lengths,
                "spans": arrays.to_lists(
                    arrays.to_structs(start=starts, end=ends), counts
                ),
                "kept": Texts(
                    kept_bytes, arrays.lengths_to_offsets(kept_lengths)
                ).to_arrow(),
            }
        )
