"""Detect benchmark contamination in training documents by searching a ``PhraseIndex``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.errors import SettingsError
from clickloom.functions.columns import evaluate_once
from clickloom.llm.corpus import deduplicate_by_id, text_or_empty, exclude_ids
from clickloom.llm.expressions import split_words
from clickloom.llm.phrase_index import PhraseIndex
from clickloom.sources.workspace import create_work_folder

WINDOW_WORDS = 10


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the word n-grams of each item's ``text`` as phrase queries keyed by its ``item_id``.

    An item shorter than ``ngram_size`` yields one phrase, and an item without words has nothing to
    match. A null id is treated as the empty string, and items that share an id count as one item.
    """
    if ngram_size < 1:
        raise SettingsError("a window needs at least one word")
    items = benchmark.select(
        text_or_empty("item_id").alias("query_id"),
        evaluate_once(words=split_words(text_or_empty())),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start, ngram_size))
    return items.select("query_id", F.explode(ngrams).alias("terms"))


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``near_items`` per indexed document.

    ``n_hit`` counts the words covered by exact n-gram matches, counting overlaps once. ``items``
    holds the ids of the exactly matched items as sorted strings. ``near_items`` holds the
    additional items that match when up to ``slop`` intervening words are allowed.

    Null or empty texts have no words and no hits, and texts are searched in full. The index holds
    the output of ``deduplicate_by_id``. Other columns are ignored, and either table may be empty.
    """
    is_exact = F.col("gaps") == 0
    doc_window = Window.partitionBy("doc_id").orderBy("first_word")
    last_covered_word = F.max(F.when(is_exact, F.col("last_word"))).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.col("last_word") - F.greatest(
        last_covered_word, F.col("first_word") - 1
    )
    hits = (
        index.search(build_benchmark_ngrams(benchmark, ngram_size), slop)
        .withColumn("new_words", F.when(is_exact, F.greatest(new_words, F.lit(0))))
        .groupBy("doc_id")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.collect_set(F.when(is_exact, F.col("query_id"))).alias("items"),
            F.collect_set("query_id").alias("all_items"),
        )
    )
    near_items = F.array_except("all_items", "items")
    return (
        index.documents()
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.array_sort(F.coalesce("items", F.array())).alias("items"),
            F.array_sort(F.coalesce(near_items, F.array())).alias("near_items"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Deduplicate by id and drop documents that contain a benchmark n-gram, keeping all columns."""
    docs = deduplicate_by_id(docs)
    index = PhraseIndex.build(
        docs, f"{create_work_folder(docs.sparkSession, 'index')}/postings"
    )
    contaminated_ids = (
        index.search(build_benchmark_ngrams(benchmark, ngram_size), slop)
        .select("doc_id")
        .distinct()
    )
    return exclude_ids(docs, contaminated_ids)
