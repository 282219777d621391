"""Broadcast and salted joins between a large, possibly skewed table and a derived lookup that is usually small."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.storage import cached, materialize

BROADCAST_ROWS_SETTING = "spark.trendrank.broadcastRows"
BROADCAST_ROWS = 1_000_000

ROWS_PER_SALT_SETTING = "spark.trendrank.rowsPerSalt"
ROWS_PER_SALT = 1_000_000
PARTITIONED_ROWS_PER_TASK = 4_000_000

# Caps the size of the broadcast hot-key table. Any key beyond the cap holds at most 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize and count a narrow table, marking it for broadcast only if it is small.

    Broadcasting avoids shuffling the other side of the join. Use ``join_lookup`` if that side may have hot keys.
    """
    materialized = materialize(rows)
    return broadcast_if_small(materialized, materialized.count())


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Mark a table of at most ``max_rows`` narrow rows for broadcast if that is within the session's limit."""
    return F.broadcast(rows) if fits_broadcast(rows, max_rows) else rows.hint("merge")


def fits_broadcast(rows: DataFrame, max_rows: int) -> bool:
    return max_rows <= int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS))
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup`` and join it using ``join_materialized``."""
    return join_materialized(rows, materialize(lookup), keys, how)


def join_materialized(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join a materialized ``lookup``, using a broadcast join if it is small and ``salted_join`` otherwise.

    The lookup is counted unless ``max_rows`` is given. ``max_rows`` should count each array element as a row.
    """
    if fits_broadcast(lookup, lookup.count() if max_rows is None else max_rows):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting each hot key of ``rows`` in proportion to its row count.

    Only hot-key rows of ``other`` are replicated. Detecting hot keys takes an extra pass over the keys of ``rows``.
    """
    salting = Salting.of(rows, keys)
    return (
        salting.spread(rows)
        .join(salting.copied(other), [*keys, "salt"], how)
        .drop("salt")
    )


class Salting(NamedTuple):
    """Salt counts (``salts``) for a table's hot keys, indexed by ``key_hash``. All other keys use a single salt."""

    hot: DataFrame
    key_hash: Column

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Salting":
        rows_per_salt = int(
            rows.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT))
        )
        key_hash = F.xxhash64(
            *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
        ).alias("key_hash")
        salt_counts = rows.groupBy(key_hash).agg(
            F.ceil(F.count("*") / rows_per_salt).alias("salts")
        )
        return cls(
            salt_counts.filter("salts > 1")
            .orderBy(F.desc("salts"), "key_hash")
            .limit(MAX_SALTED_KEYS),
            key_hash,
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's ``salt`` values."""
        return self._with_salt(
            rows, F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), "salts")
        )

    def copied(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` value of its key."""
        return self._with_salt(rows, F.expr("explode(sequence(0, salts - 1))"))

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        keyed = rows.select("*", self.key_hash).join(
            F.broadcast(self.hot), "key_hash", "left"
        )
        return keyed.fillna(1, ["salts"]).select(*rows.columns, salt.alias("salt"))


@contextmanager
def joined_repeatedly(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> Iterator[Callable]:
    """Yield a function that joins lookups of up to ``max_rows`` to materialized ``rows``, shuffled at most once."""
    if fits_broadcast(rows, max_rows):
        yield lambda lookup: rows.join(F.broadcast(lookup), list(keys))
        return
    salting, salted_keys = Salting.of(rows, keys), [*keys, "salt"]
    salting = salting._replace(hot=materialize(salting.hot))
    # Fewer tasks allow more map-side aggregation before the shuffle that follows each join.
    tasks = max(
        rows.count() // PARTITIONED_ROWS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = salting.spread(rows).repartition(tasks, *salted_keys)
    with cached(partitioned.sortWithinPartitions(*salted_keys)) as cached_rows:
        # Spark only uses a cached table's partitioning once the cache is populated.
        cached_rows.count()

        def join(lookup: DataFrame) -> DataFrame:
            salted_lookup = salting.copied(lookup).repartition(tasks, *salted_keys)
            return cached_rows.join(salted_lookup.hint("merge"), salted_keys).drop(
                "salt"
            )

        yield join
