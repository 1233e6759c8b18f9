"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    lower,
    lpad,
    size,
)

from tallyhouse.llm.embedding_dedup import embedding_near_duplicates
from tallyhouse.llm.frames import load_corpus_table
from tallyhouse.llm.license_rules import CORE_PHRASE_KIND
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.mixing import compute_damped_quotas, mix_sources
from tallyhouse.llm.segmentation import sample_segmentations
from tallyhouse.llm.simhash import simhash_near_duplicates
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.top_k import top_k_search
from tallyhouse.llm.toxicity import score_toxicity
from tallyhouse.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, label_by_keywords
from tallyhouse.sources.storage import new_run_folder

QUERY_ID_STEP = 100
LABEL_FOLDS = 5
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# URL keywords that indicate gambling, drug, adult and advertising pages.
SPAM_WORDS = (
    "ads",
    "adserver",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash_near_duplicates(
        load_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def is_held_out() -> Column:
    """Return whether a document's label is held out of training for evaluation."""
    return crc32(col("doc_id").cast("string")) % LABEL_FOLDS == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence from a classifier trained on 80% of the labels."""
    scores = score_toxicity(
        load_corpus_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
    )
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "vote",
        "evidence",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th vector."""
    vectors = load_corpus_table(spark, data_dir, "embeddings")
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, k=10, scale=1024
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line spans from the documents, keeping the first occurrence."""
    return remove_repeated_lines(
        load_corpus_table(spark, data_dir, "documents"), window_lines=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that downsamples large sources."""
    documents = load_corpus_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_damped_quotas(documents))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return each document's offset, length and checksum."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(load_corpus_table(spark, data_dir, "documents"), folder, end_id=0)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels with the count and positions of its core phrase matches."""
    core_matches = F.filter(
        "detections", lambda detection: detection.kind == CORE_PHRASE_KIND
    )
    return scan_licenses(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(core_matches).cast("bigint").alias("n_base"),
        array_min(core_matches.first_word).alias("first_word"),
        array_max(core_matches.first_word).alias("last_word"),
        array_join(array_sort(array_distinct(core_matches.label)), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count (cosine similarity >= 0.95) and cluster."""
    return embedding_near_duplicates(
        load_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document, each with scores and a round-trip check."""
    return sample_segmentations(
        load_corpus_table(spark, data_dir, "documents"), samples=2
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using URL rules or templates learned from them and spam keywords."""
    pages = load_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, URL_RULES, label_by_keywords(pages, SPAM_WORDS))
