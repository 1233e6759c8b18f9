"""Convert raw documents to token ids: filter toxic text, deduplicate, mix sources and tokenize.

Each stage reads the full output of the previous stage. Every stage except the last returns exactly the ``documents``
columns. Stages drop rows with a null id and deduplicate by id; all other columns are nullable, and texts may be empty
or arbitrarily long. Empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyhouse.llm.frames import deduplicate_by_key, load_corpus_table
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.mixing import compute_damped_quotas, mix_sources
from tallyhouse.llm.queries import training_labels
from tallyhouse.llm.segmentation import sample_segmentations
from tallyhouse.llm.simhash import simhash_near_duplicates
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.session import build_session
from tallyhouse.sources.storage import new_run_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Without training labels, none are classified as toxic."""
    docs = deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
    return docs.filter(
        ToxicityModel(docs, training_labels(spark, sf_dir)).judge("text").predicted == 0
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line passages, keeping the first occurrence, and drop documents that lose all their lines."""
    deduped_df = remove_repeated_lines(
        docs, window_lines=3, carry=("lang", "source", "n_chars")
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    remaining_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_lines")))
    return remaining_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Texts with no words form a single cluster."""
    duplicates_df = simhash_near_duplicates(
        docs, shingle_words=4, max_distance=4
    ).filter(~col("kept"))
    return deduplicate_by_key(docs, *DOCUMENT_COLUMNS).join(
        duplicates_df, "doc_id", "left_anti"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to their quotas and sort the documents in mixing order."""
    positions_df = (
        mix_sources(docs, compute_damped_quotas(docs))
        .filter("selected")
        .select("doc_id", "slot", "place")
    )
    return (
        deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
        .join(positions_df, "doc_id")
        .orderBy("slot", "place")
        .select(*DOCUMENT_COLUMNS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two different SentencePiece encodings per row, one for each of two epochs."""
    return sample_segmentations(docs, samples=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write each stage's output, and return the final DataFrame.

    Outputs are written to ``output_folder``, which defaults to a new folder under ``spark.checkpoint.dir``.
    """
    output_folder = output_folder or new_run_folder(spark, "corpus")
    docs = load_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{output_folder}/{stage_number}_{name}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_folder", help="gets one table per stage")
    arguments = parser.parse_args()
    run_pipeline(
        build_session("corpus-pipeline"), arguments.data_folder, arguments.output_folder
    )
