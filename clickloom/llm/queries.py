"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads the standard tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import license_rules, secret_scan, toxicity
from clickloom.llm.corpus import read_table, text_or_empty
from clickloom.llm.decontamination import measure_contamination
from clickloom.llm.expressions import concat_sorted_distinct
from clickloom.llm.jaccard_join import JaccardJoin
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.phrase_index import PhraseIndex
from clickloom.llm.secret_model import generate_training_samples, train_model
from clickloom.llm.sentence_pieces import Tokenizer
from clickloom.llm.sharding import ShardLayout, write_shards
from clickloom.llm.substring_dedup import deduplicate_substrings
from clickloom.llm.url_filter import apply_url_rules, create_rules_df
from clickloom.sources.workspace import create_work_folder

SHARD_COUNT = 64

# Crawl policy as (verdict, host, path) tuples.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: items matched and words covered."""
    docs = read_table(spark, data_dir, "documents")
    index = PhraseIndex.build(docs, f"{create_work_folder(spark, 'index')}/postings")
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 25% of the labels held out, then score every document."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~is_holdout))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and read back each document's shard assignment."""
    docs = read_table(spark, data_dir, "documents")
    path = f"{create_work_folder(spark, 'shards')}/documents"
    sharded_df = write_shards(docs, ShardLayout.numbered(SHARD_COUNT), path)
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return sharded_df.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode back to the original text."""
    encoded_df = Tokenizer().encode(read_table(spark, data_dir, "documents"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, defaulting to allow."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts_df.drop("url")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier and summarize the result per document."""
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and match positions for the three base phrases."""
    base_rule_ids = [
        license_rules.RULES.index(rule) for rule in license_rules.BASE_PHRASES
    ]
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter("matches", lambda match: match["rule"].isin(base_rule_ids))
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        concat_sorted_distinct(base_matches["label"]).alias("base_labels"),
        concat_sorted_distinct(F.concat(base_matches["label"], "labels")).alias(
            "labels"
        ),
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-pattern spans."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    docs = read_table(spark, data_dir, "documents")
    scanner = secret_scan.SecretScanner(train_model(generate_training_samples(docs)))
    scanned_df = scanner.scan(docs, whole_matches=True)
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return scanned_df.select(
        "doc_id",
        *(
            count_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using Jaccard >= 0.8 on 5-word shingles."""
    return JaccardJoin().classes(
        read_table(spark, data_dir, "documents"), count_links=True
    )
