"""A positional inverted index over a corpus, for phrase and proximity search.

The index is a Parquet table, partitioned by document: each segment covers a few megabytes of text
and has one row per term, holding the term's word positions within the segment. Building therefore
needs no shuffle, and posting lists stay bounded as the corpus grows, even for frequent terms. Each
segment also has a directory row, keyed by the empty term, with its documents' start offsets and ids.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.functions.columns import union_by_name
from clickloom.llm.corpus import deduplicate_by_id, stored, select_text_bytes
from clickloom.llm.kernels.arrays import (
    from_lists,
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_lists,
)
from clickloom.llm.kernels.postings import Postings, build_inverted_index
from clickloom.llm.kernels.texts import Words, iter_text_blocks
from clickloom.sizing import SizeSetting
from clickloom.sources.tables import create_empty_df, write_table

# Maximum bytes of text per segment. A segment never spans more than one input batch.
SEGMENT_BYTES = SizeSetting("spark.clickloom.llm.segmentBytes", 6 << 20)

# Maximum number of query words broadcast at once. Larger phrase sets take multiple passes.
MAX_QUERY_WORDS = SizeSetting("spark.clickloom.llm.queryWords", 2_000_000)

_POSTINGS_SCHEMA = (
    "segment bigint, term binary, positions array<int>, doc_ids array<bigint>"
)
_MATCHES_SCHEMA = (
    "doc_id bigint, query_id string, first_word bigint, last_word bigint, gaps bigint"
)


@dataclass(frozen=True)
class PhraseIndex:
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Index the words of ``deduplicate_by_id(docs)`` and write the index to a new path.

        See ``expressions.split_words`` for the tokenization rules.
        """
        segment_bytes = SEGMENT_BYTES.of(docs.sparkSession)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            base_id = TaskContext.get().partitionId() << 32
            for segment_id, (rows, texts) in enumerate(
                iter_text_blocks(batches, segment_bytes), base_id
            ):
                yield _build_segment_batch(segment_id, rows["doc_id"], Words.of(texts))

        postings = select_text_bytes(deduplicate_by_id(docs)).mapInArrow(
            index_partition, _POSTINGS_SCHEMA
        )
        return cls(write_table(postings, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``doc_id`` and ``n_words`` of every indexed document."""
        starts = F.col("positions").cast("array<bigint>")
        lengths = F.zip_with(
            F.slice(starts, 2, F.size(starts)), starts, lambda end, start: end - start
        )
        entries = F.arrays_zip(
            F.col("doc_ids").alias("doc_id"), lengths.alias("n_words")
        )
        return self._directory().select(
            F.inline(F.slice(entries, 1, F.size("doc_ids")))
        )

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Search for phrases, each given as a non-unique ``query_id`` and an array of ``terms``.

        A match contains all terms in order, with ``gaps`` other words between them: 0 for an exact
        match, at most ``slack`` for a proximity match. Each result also has ``doc_id``, ``query_id``
        as a string, ``first_word`` and ``last_word``. All exact matches are returned. For proximity
        matches, only the shortest span around each occurrence of the phrase's rarest term in the
        segment is returned. Null and empty terms are skipped, and an empty phrase matches nothing.
        """
        if slack < 0:
            raise SettingsError("the slack cannot be negative")
        spark = phrases.sparkSession
        terms = (
            F.filter("terms", lambda term: term != "")
            .cast("array<binary>")
            .alias("terms")
        )
        phrases = phrases.select(F.col("query_id").cast("string"), terms)
        phrases = stored(phrases.where(F.size("terms") > 0).distinct(), "phrases")
        n_phrases, max_terms = phrases.agg(F.count("*"), F.max(F.size("terms"))).first()
        n_passes = math.ceil(n_phrases * (max_terms or 0) / MAX_QUERY_WORDS.of(spark))
        batches = (
            phrases.where(
                F.pmod(F.xxhash64("query_id", "terms"), F.lit(n_passes)) == bucket
            )
            for bucket in range(n_passes)
        )
        return union_by_name(
            create_empty_df(spark, _MATCHES_SCHEMA),
            *(self._search(batch, slack) for batch in batches),
        )

    def _search(self, batch: DataFrame, slack: int) -> DataFrame:
        """Search a bounded batch of phrases by intersecting their posting lists in each segment."""
        phrases = batch.toArrow()
        if not phrases.num_rows:
            return create_empty_df(batch.sparkSession, _MATCHES_SCHEMA)
        query = _Query.of(phrases)

        def search_segment(segment: pa.Table) -> pa.Table:
            return pa.Table.from_batches(list(query.run(segment, slack)))

        query_terms = F.broadcast(
            batch.select(F.explode("terms").alias("term")).distinct()
        )
        postings = self.postings.join(query_terms, "term", "left_semi").unionByName(
            self._directory()
        )
        return stored(
            postings.groupBy("segment").applyInArrow(search_segment, _MATCHES_SCHEMA),
            "matches",
        )

    def _directory(self) -> DataFrame:
        return self.postings.where(F.col("term") == F.lit(b""))


@dataclass(frozen=True)
class _Query:
    """Dictionary-encoded phrases: each row holds indices into ``terms``, padded with -1."""

    ids: pa.Array
    terms: pa.Array
    phrases: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Query":
        term_lists = table["terms"].combine_chunks()
        lengths = term_lists.value_lengths().to_numpy()
        encoded = term_lists.flatten().dictionary_encode()
        phrases = np.full((len(lengths), lengths.max()), -1)
        phrases[owners(lengths), concat_ranges(0, lengths)] = encoded.indices.to_numpy()
        return cls(table["query_id"].combine_chunks(), encoded.dictionary, phrases)

    def run(self, segment: pa.Table, slack: int) -> Iterator[pa.RecordBatch]:
        term_ids = pc.index_in(segment["term"], self.terms)
        directory = segment.filter(term_ids.is_null())
        doc_ids, doc_starts = (
            directory[name][0].values for name in ("doc_ids", "positions")
        )
        doc_starts = doc_starts.to_numpy()
        posting_lists = (
            segment["positions"].filter(term_ids.is_valid()).combine_chunks()
        )
        positions, counts = from_lists(posting_lists)
        terms = term_ids.drop_null().to_numpy().repeat(counts)
        lengths = (self.phrases >= 0).sum(axis=1)
        postings = Postings(terms, positions, len(self.terms))
        for phrase_indices, first, last in postings.matches(self.phrases, slack):
            doc_indices = doc_starts.searchsorted(first, "right") - 1
            matches = {
                "doc_id": doc_ids.take(doc_indices),
                "query_id": self.ids.take(phrase_indices),
                "first_word": first - doc_starts[doc_indices],
                "last_word": last - doc_starts[doc_indices],
                "gaps": last - first + 1 - lengths[phrase_indices],
            }
            yield pa.record_batch(matches).filter(last < doc_starts[doc_indices + 1])


def _build_segment_batch(
    segment_id: int, doc_ids: pa.Array, words: Words
) -> pa.RecordBatch:
    terms, positions, counts = build_inverted_index(words)
    doc_starts = lengths_to_offsets(words.counts)
    return pa.record_batch(
        {
            "segment": np.full(len(terms) + 1, segment_id),
            "term": pa.concat_arrays([pa.array([b""]), terms]),
            "positions": to_lists(
                np.append(doc_starts, positions).astype(np.int32),
                np.append(len(doc_starts), counts),
            ),
            "doc_ids": to_lists(
                doc_ids, np.append(len(doc_ids), np.zeros_like(counts))
            ),
        }
    )
