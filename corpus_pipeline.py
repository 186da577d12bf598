"""From raw documents to the token ids that a language model is trained on.

Each stage takes a Spark session, the previous stage's output and the directory of input tables.
All stages except the last preserve the input columns.

Null text is treated as empty but stays null, and text is never truncated. Near-duplicate removal
also drops rows with a null ID and keeps one row per ID. Extra columns pass through regardless of
their names, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import toxicity
from clickloom.llm.corpus import read_table
from clickloom.llm.decontamination import drop_contaminated
from clickloom.llm.jaccard_join import JaccardJoin
from clickloom.llm.secret_model import generate_training_samples, train_model
from clickloom.llm.secret_scan import SecretScanner
from clickloom.llm.sentence_pieces import Tokenizer
from clickloom.session import create_session
from clickloom.sources.tables import write_table
from clickloom.sources.workspace import create_managed_work_folder, work_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return toxicity.fit(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return JaccardJoin().drop_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word-level 10-gram with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for the modified documents."""
    return SecretScanner(train_model(generate_training_samples(docs))).redact(
        docs, length_column="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that its token IDs decode back to the original text."""
    return Tokenizer().encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("secrets", mask_secrets),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each one.

    Once a stage's output is written, its work tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    prev_folder = None
    for name, stage in STAGES:
        folder = create_managed_work_folder(spark, name)
        with work_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{folder.path}/documents")
        if prev_folder:
            prev_folder.remove()
        prev_folder = folder
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    write_table(run(create_session("corpus pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
