"""Small test corpora and helpers. All texts, labels and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_arrow_table, table
from tests.comparing import collect_records

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, to test for name collisions.
CLASHING_NAMES = (
    "row key start end score spans words count size tokens token term slot owner anchor level lone "
    "digest copies root party toxic draw masked judged matches labels stack range step a.b"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random pseudo-words; texts with different seeds are unlikely to share a 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_TEXTS = {
    -(2**63): None,
    -1: "",
    0: " \t\r\n\v\f",
    1: "?!",
    2: "x",
    3: "\0 nul\0byte \ufeff İ K ẞ 𝔸 漢字 e\u0301 no\u00a0break",
    4: "y" * 5_000,
    5: "la " * 3_000,
    2**63 - 1: generate_text(30_000, seed=99),
}


def make_docs(spark: SparkSession, texts: dict | list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    df = table(spark, texts.items() if isinstance(texts, dict) else texts, DOCS_SCHEMA)
    return with_clashing_columns(df.repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    names = (name for name in CLASHING_NAMES if name not in df.columns)
    return df.select("*", *(F.lit(f"own {name}").alias(name) for name in names))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    records = collect_records(df)
    assert len({row["doc_id"] for row in records}) == len(records)
    if len(columns) == 1:
        return {row["doc_id"]: row[columns[0]] for row in records}
    return {row["doc_id"]: tuple(row[name] for name in columns) for row in records}


def read_texts(data_dir: str) -> dict:
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"], strict=True))


def write_tables(
    output_dir: Path, documents=(), benchmark=(), labels=(), pages=()
) -> str:
    """Write the corpus tables as Parquet and return the directory path.

    Rows are (id, text) for documents and benchmark items, (id, toxic) for labels and (id, url)
    for pages.
    """
    document_rows = [
        (doc_id, text, "xx", "test", text and len(text) or 0)
        for doc_id, text in documents
    ]
    tables = {
        "documents": (
            document_rows,
            f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint",
        ),
        "benchmark": (benchmark, "item_id bigint, text string"),
        "labels": (labels, "doc_id bigint, toxic int"),
        "pages": (pages, "page_id bigint, url string"),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_built_in_only(df: DataFrame) -> None:
    assert not any(
        marker in get_physical_plan(df)
        for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
