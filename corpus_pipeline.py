"""Five-stage pipeline that turns a raw corpus into the token IDs of a training mixture.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input schema. Handling of nulls, duplicates and other edge cases is defined by each stage's
underlying operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from shoptrail.llm import bpe, exact_dedup, jaccard_join, mixing, quality
from shoptrail.llm.columns import unpack_row, pack_row
from shoptrail.llm.queries import DEFAULT_MIXTURE, VOCABULARY_FILE, documents
from shoptrail.sources.scratch import materialize_and_free_shuffle


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.drop_low_quality(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8, five-word shingles), keeping the smallest ID per connected component."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the default mixture. A document selected in two epochs appears twice."""
    return mixing.build_mixture(
        docs.select(pack_row(), "doc_id", "text", "lang", "source"), DEFAULT_MIXTURE
    ).select(*unpack_row(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded bytes."""
    return bpe.round_trip(docs, bpe.Vocabulary.read(VOCABULARY_FILE)).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir), name)
    return docs
