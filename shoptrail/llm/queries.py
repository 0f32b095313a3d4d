"""Predefined corpus queries. Each applies one operator with production settings to a table in a data directory."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from shoptrail.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    paragraph_dedup,
    quality,
    sharding,
)
from shoptrail.llm.columns import null_to_empty

SHARDS = 16
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Upsample small curated domains and lower-resource languages, capped at two epochs.
DEFAULT_MIXTURE = mixing.MixtureConfig(
    domain_of_source={
        **dict.fromkeys(["src1", "src2"], "encyclopedia"),
        **dict.fromkeys(["src3", "src4", "src5"], "books"),
        **dict.fromkeys(["src6", "src7", "src8", "src9"], "news"),
    },
    domain_weights={"web": 50, "encyclopedia": 20, "books": 15, "news": 15},
    language_weights={"en": 50, "de": 17, "fr": 17, "es": 15},
    source_weights={"src0": 5},
    corpus_share=0.8,
    max_epochs=2,
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into shards balanced by row count, returning shard, slot, size and checksum."""
    encoded = null_to_empty("text").cast("binary")
    return sharding.shuffle_into_shards(
        documents(spark, data_dir), SHARDS, stored=True
    ).select(
        "doc_id",
        (length(encoded).cast("long") + 1).alias("size"),
        crc32(encoded).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component at a Jaccard threshold of 0.8."""
    return jaccard_join.jaccard_components(documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact_dedup.find_exact_duplicates(
        exact_dedup.build_batch_snapshots(documents(spark, data_dir))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics, whether it fails a base rule, and whether it passes all rules."""
    docs = documents(spark, data_dir)
    metrics = {
        name: col(name)
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    base_failed = reduce(or_, (rule.broken(metrics) for rule in quality.BASE_RULES))
    evaluated = quality.apply_cascade(docs, quality.plan_cascade(docs), list(metrics))
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language_id.train(docs.filter(~col("held_out")))
    return language_id.predict_language(docs, model).drop("text", "lang")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents using the default mixture, returning one row per document and epoch."""
    return mixing.build_mixture(documents(spark, data_dir), DEFAULT_MIXTURE)


def paragraph_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs that occur in an earlier document and report the bytes removed per document."""
    cleaned = paragraph_dedup.remove_repeated_paragraphs(
        documents(spark, data_dir).select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return cleaned.select(
        "doc_id",
        "n_repeated",
        removed_bytes.alias("removed_bytes"),
        "removed_spans",
        "text",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded bytes."""
    return bpe.round_trip(
        documents(spark, data_dir), bpe.Vocabulary.read(VOCABULARY_FILE)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
