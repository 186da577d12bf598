"""SentencePiece encoding and decoding by suffix-array matching, in one pass with no shuffle.

Pieces never cross word boundaries, so each task concatenates the distinct words in a block of texts
and builds a suffix array. Binary search finds each piece's occurrences; these become lattice edges,
which are sorted by position and relaxed using the model's BPE or unigram rule. The resulting token
IDs match those of the SentencePiece library.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.llm.corpus import limit_arrow_batch_size, text_or_empty
from clickloom.llm.kernels.arrays import (
    from_lists,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    segment_sums,
    to_lists,
)
from clickloom.llm.kernels.lattice import Lattice, PieceTable
from clickloom.llm.kernels.relaxation import UnigramRule, BpeRule
from clickloom.llm.kernels.texts import BLOCK_BYTES, Texts, iter_text_blocks
from clickloom.llm.piece_model import SPACE_MARK, PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"

# Bytes of distinct words per suffix array. The lattice edges need over 100x as much memory.
LATTICE_BYTES = 128 << 10


class Tokenizer:
    def __init__(self, path: str | None = None) -> None:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise SettingsError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        model = PieceModel.read(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self._codec = _Codec(model)
        self._lead = " " if model.adds_space else ""

    def encode(self, docs: DataFrame, keep_space_marks: bool = False) -> DataFrame:
        """Return each row's ``doc_id``, ``token_ids`` and whether they decode back to the text.

        ``round_trip`` is false only for text containing U+2581, which SentencePiece treats as a
        space. With ``keep_space_marks``, that character is preserved by encoding it as bytes.

        Null or empty text yields no tokens. Text is never truncated and other columns are ignored.
        Each input row produces one output row regardless of its ID, including duplicates, so empty
        input produces empty output.
        """
        limit_arrow_batch_size(docs.sparkSession)
        codec, text = self._codec, text_or_empty()
        normalized = (
            text if keep_space_marks else F.replace(text, F.lit(SPACE_MARK), F.lit(" "))
        )
        prepared_df = docs.select(
            F.col("doc_id").cast("bigint"),
            F.when(text == "", "")
            .otherwise(F.concat(F.lit(self._lead), normalized))
            .alias("text"),
            (normalized == text).alias("intact"),
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, texts in iter_text_blocks(batches):
                ids, counts = codec.encode(texts)
                round_trip_ok = pc.equal(codec.decode(ids, counts), texts.to_arrow())
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "token_ids": to_lists(ids, counts),
                        "round_trip": pc.and_(round_trip_ok, block["intact"]),
                    }
                )

        output_schema = "doc_id bigint, token_ids array<int>, round_trip boolean"
        return prepared_df.mapInArrow(encode_partition, output_schema)

    def decode(self, df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``text`` decoded from its ``token_ids``.

        A null array decodes to an empty string and control pieces are skipped. Null or out-of-range
        IDs decode to the model's unknown token, and invalid UTF-8 to the replacement character.
        """
        limit_arrow_batch_size(df.sparkSession)
        codec = self._codec

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                id_lists = batch["token_ids"]
                for chunk in chunk_by_size(
                    id_lists.value_lengths().fill_null(0).to_numpy(), BLOCK_BYTES
                ):
                    texts = codec.decode(*from_lists(id_lists[chunk]))
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][chunk], "text": texts}
                    )

        typed_df = df.selectExpr("bigint(doc_id)", "CAST(token_ids AS array<bigint>)")
        decoded_df = typed_df.mapInArrow(decode_partition, "doc_id bigint, text binary")
        text = F.regexp_replace(
            F.make_valid_utf8(text_or_empty()), f"^{self._lead}", ""
        )
        return decoded_df.withColumn("text", text)


class _Codec:
    """Block-level encoder and decoder holding the model state that executors need."""

    def __init__(self, model: "PieceModel") -> None:
        piece_to_id = {
            model.spellings[piece_id]: piece_id for piece_id in model.normal_ids
        }
        scores = np.array(model.scores)
        self._table = PieceTable.of(piece_to_id, model.byte_ids, len(scores))
        if model.merges_pairs:
            self._rule = BpeRule(piece_to_id, scores, model.unknown_id)
        else:
            self._rule = UnigramRule(scores)
        self._spellings = pa.array(model.spellings)
        self._unknown_id = model.unknown_id

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        # Each word includes its leading spaces.
        is_space = texts.data == ord(" ")
        is_word_start = np.zeros(len(is_space) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[texts.offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        encoded = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
        word_ids = encoded.indices.to_numpy()

        chunks = list(
            chunk_by_size(Texts.of(encoded.dictionary).lengths, LATTICE_BYTES)
        ) or [slice(0)]
        paths = [
            self._encode_words(Texts.of(encoded.dictionary[chunk])) for chunk in chunks
        ]
        ids, counts = map(np.concatenate, zip(*paths, strict=True))
        starts = lengths_to_offsets(counts)[word_ids]
        counts = counts[word_ids]
        words_per_text = np.diff(word_offsets.searchsorted(texts.offsets))
        return ids[concat_ranges(starts, counts)], segment_sums(counts, words_per_text)

    def _encode_words(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        lattice = Lattice(words, self._table)
        return lattice.paths(self._rule.relax(lattice))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        pieces = self._spellings.take(
            np.where(in_vocab, ids, self._unknown_id).astype(np.int32)
        )
        decoded = Texts.of(pieces)
        return Texts(
            decoded.data, decoded.offsets[lengths_to_offsets(counts)]
        ).to_arrow()
