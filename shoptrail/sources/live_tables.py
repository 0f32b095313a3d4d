"""Merge-on-read streaming tables whose amortized write cost depends on batch size, not table size.

Parquet has no in-place updates, so an upsert per micro-batch would rewrite most of the table every minute. Instead,
each batch only appends its *facts*: pre-aggregated changes to the history of its keys. A read recomputes the keys
with new facts and returns all other rows as stored. Once new facts exceed a fixed ratio of the compacted ones, the
table is compacted: changed rows are upserted, obsolete rows are deleted, and the history is condensed. Compaction is
linear in table size, but the table grows by that ratio between compactions, so the amortized cost per fact is constant.

    <path>/         snapshot as of the last compaction, readable by any Parquet reader
    <path>-facts/   fact history, partitioned into ``folded=true`` (compacted) and ``folded=false`` (pending)
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from shoptrail.operators.hot_keys import salted_join
from shoptrail.sources.tables import Table

COMPACTION_RATIO = 0.5
_OLD, _NEW = "folded=true", "folded=false"


class LiveTable:
    """A table whose rows are derived from a fact history, keyed by non-null ``keys``.

    ``condense`` reduces facts to a smaller, equivalent set. ``derive`` computes the rows for a set of keys
    from their complete fact history.
    """

    partition_by = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        schema: str,
        fact_schema: str,
        condense: Callable[[DataFrame], DataFrame],
        derive: Callable[[DataFrame], DataFrame],
    ):
        self._rows = Table(spark, path, schema)
        self._facts = Table(
            spark, f"{path}-facts", f"{fact_schema}, folded boolean", ["folded"]
        )
        self._keys = list(keys)
        self._condense = condense
        self._derive = derive

    def add(self, facts: DataFrame, commit: str) -> None:
        """Append a batch of facts, idempotently per ``commit`` name, and compact if the threshold is exceeded."""
        new_facts = self._condense(facts).withColumn("folded", lit(False))
        self._facts.append(new_facts, commit, arranged=True)
        if self._facts.size(_NEW) > COMPACTION_RATIO * self._facts.size(_OLD):
            self.fold()

    def read(self) -> DataFrame:
        """Return the current rows, recomputing any keys that have pending facts."""
        self._facts.recover()
        if not self._facts.size(_NEW):
            return self._rows.read()
        changed_keys = self._facts.read([_NEW]).select(*self._keys).distinct()
        facts = self._facts.read().drop("folded")

        def join_changed_keys(df: DataFrame, how: str) -> DataFrame:
            return salted_join(
                df, changed_keys, self._keys, how, salt_by=xxhash64(*df.columns)
            )

        return join_changed_keys(self._rows.read(), "anti").unionByName(
            self._derive(join_changed_keys(facts, "semi"))
        )

    def fold(self) -> None:
        """Compact pending facts into the snapshot. If interrupted, the same keys are simply recomputed."""
        self._rows.replace(self.read())
        history = self._condense(self._facts.read().drop("folded"))
        self._facts.replace(history.withColumn("folded", lit(True)), arranged=True)
