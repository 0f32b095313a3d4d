"""Exact deduplication of a corpus that grows by immutable snapshots.

A snapshot stores the distinct digests of its documents and one binary fuse filter per hash bucket of digests. An
incoming batch first aggregates its own digests. These are probed against the filters of the earlier snapshots, and
only the positives are joined with a snapshot's digests. Documents whose digest is duplicated within or across
snapshots are then grouped by their bytes, so even a hash collision cannot merge two different texts. Filters built
from the duplicate digests select these documents during the scan, so the other texts are not shuffled.

Texts are equal if they are identical after ASCII lowercasing; null is treated as empty, and texts are never
truncated. Among duplicates the largest ``doc_id`` is kept, and a null id sorts before any other.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from shoptrail.functions.numbers import hash_bucket
from shoptrail.llm.arrays import iter_equal_runs
from shoptrail.llm.columns import ascii_lower, null_to_empty, unpack_row, pack_row
from shoptrail.llm.fuse_filter import FuseFilter
from shoptrail.operators.hot_keys import salted_join
from shoptrail.sources.scratch import (
    materialize,
    create_scratch_folder,
    materialize_and_free_shuffle,
)

DEFAULT_BATCHES = 2
KEYS_PER_FILTER = 50_000
# Caps the data sent to every task, at 60 KB per filter.
MAX_SHIPPED_FILTERS = 1_000


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents and the index tables that :meth:`seal` wrote for it."""

    docs: DataFrame
    members: DataFrame
    digests: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def seal(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        keys_per_filter: int = KEYS_PER_FILTER,
    ) -> "Snapshot":
        """Index the documents in a new ``folder``, or in scratch storage by default. Texts are not copied."""
        spark = docs.sparkSession
        folder = folder or create_scratch_folder(spark, "snapshot")
        docs.select("doc_id", _digest().alias("digest")).write.parquet(
            f"{folder}/members"
        )
        digest_counts = (
            spark.read.parquet(f"{folder}/members")
            .groupBy("digest")
            .agg(count("*").alias("copies"))
        )
        digest_counts.write.parquet(f"{folder}/digests")
        digests = spark.read.parquet(f"{folder}/digests")
        num_buckets = digests.count() // keys_per_filter + 1
        _build_bucket_filters(digests, num_buckets).withColumn(
            "buckets", lit(num_buckets)
        ).write.parquet(f"{folder}/filters")
        return cls.open(docs, folder)

    @classmethod
    def open(cls, docs: DataFrame, folder: str) -> "Snapshot":
        """Load the snapshot that :meth:`seal` wrote to ``folder`` for these documents."""
        tables = (
            docs.sparkSession.read.parquet(f"{folder}/{name}")
            for name in ("members", "digests", "filters")
        )
        members, digests, filters = tables
        (num_buckets,) = filters.select("buckets").first() or [1]
        return cls(docs, members, digests, filters.drop("buckets"), num_buckets)

    def screen(self, incoming: "Snapshot") -> DataFrame:
        """Return the ``digest`` and ``copies`` of the incoming texts that pass this snapshot's filters.

        Digests are shuffled to their bucket's filter; the filters grow with the corpus and are never broadcast. If
        the batch has more buckets than the snapshot, each filter is replicated to keep the load per task bounded.
        """
        num_probes = self.buckets * -(-incoming.buckets // self.buckets)
        keys = incoming.digests.withColumns(
            {"probe": hash_bucket(num_probes, "digest"), "key": xxhash64("digest")}
        )
        probe_ids = sequence(
            col("bucket").cast("int"), lit(num_probes - 1), lit(self.buckets)
        )
        filters = self.filters.withColumn("probe", explode(probe_ids))
        return (
            keys.groupBy("probe")
            .cogroup(filters.groupBy("probe"))
            .applyInArrow(_probe_filters, incoming.digests.schema)
        )

    def shared_digests(self, incoming: "Snapshot") -> DataFrame:
        """Return each ``digest`` present in both snapshots, with its ``copies`` summed across the two."""
        positives = materialize(self.screen(incoming), "positives").withColumnRenamed(
            "copies", "new"
        )
        return self.digests.join(positives, "digest").selectExpr(
            "digest", "copies + new AS copies"
        )


def build_batch_snapshots(
    docs: DataFrame,
    batches: int = DEFAULT_BATCHES,
    keys_per_filter: int = KEYS_PER_FILTER,
) -> list[Snapshot]:
    """Split a corpus into equal-width ``doc_id`` ranges and snapshot each. Null ids go in the first batch."""
    doc_id = col("doc_id")
    min_id, max_id = (
        bound or 0 for bound in docs.select(F.min(doc_id), F.max(doc_id)).first()
    )
    boundaries = [
        min_id + (max_id + 1 - min_id) * index // batches
        for index in range(batches + 1)
    ]
    first_range, *other_ranges = (
        doc_id.between(start, stop - 1)
        for start, stop in pairwise(boundaries)
        if start < stop
    )
    return [
        Snapshot.seal(docs.filter(predicate), None, keys_per_filter)
        for predicate in (first_range | doc_id.isNull(), *other_ranges)
    ]


def find_exact_duplicates(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of the snapshots.

    Rows with the same id and text are all counted and get the same result. Other columns are ignored.
    """
    duplicate_digests = _find_duplicate_digests(snapshots, len(snapshots))
    texts = _union_all(
        [_with_digest(snapshot.docs, "doc_id", "text") for snapshot in snapshots]
    )
    duplicates = _join_on_digest(
        texts.filter(_might_contain_digest(duplicate_digests)),
        duplicate_digests,
        "semi",
        "doc_id",
    )
    duplicates = materialize_and_free_shuffle(
        duplicates.select("doc_id", "digest", _normalise_text().alias("bytes")),
        "copies",
    )
    groups = duplicates.groupBy("digest", col("bytes").alias("group_bytes")).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped_docs = salted_join(
        duplicates, groups, ["digest"], salt_by="doc_id", sizes=duplicate_digests
    ).filter("bytes = group_bytes")
    unique_docs = _join_on_digest(
        _union_all([snapshot.members for snapshot in snapshots]),
        duplicate_digests,
        "anti",
        "doc_id",
    )
    return (
        grouped_docs.select("doc_id", "digest", "keep_id", "group_size")
        .union(unique_docs.select("doc_id", "digest", "doc_id", lit(1)))
        .selectExpr(
            "*", "doc_id <=> keep_id AS kept", "lower(hex(digest)) AS text_sha256"
        )
        .drop("digest")
    )


def drop_exact_duplicates(
    docs: DataFrame, earlier: Sequence[Snapshot] = (), batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return exactly one row of ``docs``, with all columns, per text that is not in an ``earlier`` snapshot."""
    new_snapshots = build_batch_snapshots(docs, batches)
    duplicate_digests = _find_duplicate_digests(
        [*earlier, *new_snapshots], len(new_snapshots)
    )
    rows = _with_digest(docs, pack_row())
    is_candidate = _might_contain_digest(duplicate_digests)
    doc_id = col("row")["doc_id"]
    text = col("row")["text"]
    # Both joins reuse the same shuffle of the candidate rows.
    false_positives, duplicates = (
        _join_on_digest(rows.filter(is_candidate), duplicate_digests, how, doc_id)
        for how in ("anti", "semi")
    )
    deduplicated = duplicates.groupBy(_normalise_text(text).alias("bytes")).agg(
        max_by("row", struct(doc_id, text)).alias("row")
    )
    for snapshot in earlier:
        existing = _join_on_digest(
            _with_digest(snapshot.docs, "doc_id", "text").filter(is_candidate),
            duplicate_digests,
            "semi",
            "doc_id",
        )
        deduplicated = deduplicated.join(
            existing.select(_normalise_text().alias("bytes")).distinct(),
            "bytes",
            "anti",
        )
    return _union_all(
        [
            part.select("row")
            for part in (rows.filter(~is_candidate), false_positives, deduplicated)
        ]
    ).select(*unpack_row(docs))


def _find_duplicate_digests(
    snapshots: Sequence[Snapshot], num_incoming: int
) -> DataFrame:
    """Return each duplicate ``digest`` in the last ``num_incoming`` snapshots, with its approximate count.

    A digest is a duplicate if it repeats within its snapshot or also appears in an earlier one.
    """
    duplicate_dfs = []
    for index in range(len(snapshots) - num_incoming, len(snapshots)):
        duplicate_dfs.append(snapshots[index].digests.filter(col("copies") > 1))
        duplicate_dfs += [
            earlier.shared_digests(snapshots[index]) for earlier in snapshots[:index]
        ]
    return materialize(
        _union_all(duplicate_dfs)
        .groupBy("digest")
        .agg(F.max("copies").alias("copies")),
        "repeated",
    )


def _might_contain_digest(digests: DataFrame) -> Column:
    """Return a predicate that is true for all of ``digests`` and for a few false positives.

    Buckets beyond ``MAX_SHIPPED_FILTERS`` have no filter, so all of their rows pass.
    """
    num_buckets = digests.count() // KEYS_PER_FILTER + 1
    filters_df = _build_bucket_filters(
        digests.filter(hash_bucket(num_buckets, "digest") < MAX_SHIPPED_FILTERS),
        num_buckets,
    )
    filters = {bucket: FuseFilter(*fields) for bucket, *fields in filters_df.collect()}

    @arrow_udf("boolean")
    def might_contain(column: pa.Array) -> pa.Array:
        keys = column.to_numpy()
        mask = np.ones(len(column), bool)
        order = np.argsort(keys % num_buckets)
        for indices in (
            order[run] for run in iter_equal_runs(keys[order] % num_buckets)
        ):
            if bucket_filter := filters.get(keys[indices[0]] % num_buckets):
                mask[indices] = bucket_filter.may_hold(keys[indices])
        return pa.array(mask)

    return might_contain(xxhash64("digest"))


def _with_digest(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus ``digest``, using a generator so that filter pushdown cannot recompute the digest."""
    return docs.select(*columns, explode(array(_digest())).alias("digest"))


def _join_on_digest(
    rows: DataFrame, duplicate_digests: DataFrame, how: str, salt_by: Column | str
) -> DataFrame:
    digests = duplicate_digests.select("digest")
    return salted_join(
        rows,
        digests,
        ["digest"],
        how,
        salt_by=salt_by,
        sizes=duplicate_digests,
        may_broadcast=False,
    )


def _normalise_text(text: Column | str = "text") -> Column:
    return ascii_lower(null_to_empty(text))


def _digest() -> Column:
    # Keep the column non-nullable, or Spark adds a null filter to some joins and can no longer reuse their shuffle.
    return coalesce(unhex(sha2(_normalise_text(), 256)), lit(b""))


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _build_bucket_filters(digests: DataFrame, num_buckets: int) -> DataFrame:
    keys = digests.select(
        hash_bucket(num_buckets, "digest").alias("bucket"),
        xxhash64("digest").alias("key"),
    )
    schema = "bucket long, seed long, segment_length long, fingerprints binary"
    return keys.groupBy("bucket").applyInArrow(_build_filter, schema)


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(keys["key"].to_numpy())
    return pa.Table.from_pylist(
        [{"bucket": keys["bucket"][0].as_py(), **asdict(fuse_filter)}]
    )


def _probe_filters(keys: pa.Table, filters: pa.Table) -> pa.Table:
    digests = keys.select(["digest", "copies"])
    for filter_fields in filters.select(
        ["seed", "segment_length", "fingerprints"]
    ).to_pylist():
        return digests.filter(
            FuseFilter(**filter_fields).may_hold(keys["key"].to_numpy())
        )
    return digests[:0]
