"""Set-based replication: unseen keys and the first row per key.

Storing a batch row by row, each insert visible to the next probe, keeps for
every key absent from the replica only its first row; rows with a NULL key
never match and are all stored. The same result comes from two set
operations: the first row per key (a partitioned ``row_number``) and an
anti-join against the keys already stored. The first-row step runs first: the
anti-join keeps or drops whole key groups, so the order does not change the
result, but deduplicating first removes a hot key before the join's shuffle.
Spark limits the window on both sides of its shuffle (``WindowGroupLimit``),
so a key holding a third of all rows still sends at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "_key"
_SEEN = "_seen"
_FIRST = "_first"
_SPREAD = "_spread"


def first_per_key(
    df: DataFrame, key: Column, order: Sequence[Column], *, null_is_key: bool = False
) -> DataFrame:
    """The first row in ``order`` of every non-NULL key.

    NULL-key rows pass through untouched, or, with ``null_is_key``, NULL is one
    more key and keeps only its first row.

    One window does both in a single pass: a NULL-key row gets a unique id as
    a second partition column, so it is alone in its window group and always
    first. Those rows hash apart instead of piling into one task, and the
    ``row_number() = 1`` filter still lets Spark cut every other group to one
    row on the map side.
    """
    keyed = df.withColumn(_KEY, key)
    spread = F.lit(None).cast("long") if null_is_key else F.when(F.col(_KEY).isNull(), F.monotonically_increasing_id())
    keyed = keyed.withColumn(_SPREAD, spread)
    w = Window.partitionBy(_KEY, _SPREAD).orderBy(*order)
    firsts = keyed.withColumn(_FIRST, F.row_number().over(w)).where(F.col(_FIRST) == 1)
    return firsts.drop(_FIRST, _KEY, _SPREAD)


def leaders_per_key(
    df: DataFrame, key: Column, prefix: Sequence[Column], *, null_is_key: bool = False
) -> DataFrame:
    """Rows that tie for first place within their key on the ``prefix`` of an
    order (``rank() = 1``), NULL keys each kept, as in ``first_per_key``.

    When later rows can only be told apart by columns a join adds, these
    leaders are the only rows whose joined rows can come first, so the join
    needs no other row. Spark limits the rank on the map side as well.
    """
    keyed = df.withColumn(_KEY, key)
    spread = F.lit(None).cast("long") if null_is_key else F.when(F.col(_KEY).isNull(), F.monotonically_increasing_id())
    keyed = keyed.withColumn(_SPREAD, spread)
    w = Window.partitionBy(_KEY, _SPREAD).orderBy(*prefix)
    return keyed.withColumn(_FIRST, F.rank().over(w)).where(F.col(_FIRST) == 1).drop(_FIRST, _KEY, _SPREAD)


def keep_unseen(batch: DataFrame, key: Column, seen: DataFrame, seen_key: Column, *, null_safe: bool = False) -> DataFrame:
    """Batch rows whose key equals no key of ``seen``.

    By default a NULL key never matches and is kept; with ``null_safe`` NULL
    equals NULL. Rows with a NULL key get an id beside it, so that they spread
    over all tasks of the join. Stored keys are joined as they are, repeats
    included, which leaves Spark free to split a key that many rows share.
    """
    keyed = batch.withColumn(_KEY, key)
    stored = seen.select(seen_key.alias(_SEEN))
    if null_safe:
        return keyed.join(stored, F.col(_KEY).eqNullSafe(F.col(_SEEN)), "left_anti").drop(_KEY)
    spread = F.when(F.col(_KEY).isNull(), F.monotonically_increasing_id())
    keyed = keyed.withColumn(_SPREAD, F.struct(F.col(_KEY).alias("key"), spread.alias("id")))
    stored = stored.where(F.col(_SEEN).isNotNull()).select(F.struct(F.col(_SEEN).alias("key"), F.lit(None).cast("long").alias("id")).alias(_SEEN))
    return keyed.join(stored, F.col(_SPREAD) == F.col(_SEEN), "left_anti").drop(_KEY, _SPREAD)


def only_keys_of(stored: DataFrame, page: DataFrame, key: Column) -> DataFrame:
    """Stored rows with a key of ``page``, which is one listing page and thus small enough to send to all tasks."""
    return stored.join(F.broadcast(page.select(key.alias(_SEEN))), key == F.col(_SEEN), "left_semi")


def new_per_key(
    batch: DataFrame,
    stored: DataFrame,
    key: Column,
    order: Sequence[Column],
    *,
    stored_key: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """The rows a serial, key-probing insert loop would store, as one plan.

    For each key absent from ``stored``: its first batch row in ``order``.
    NULL keys: every row (default), or with ``null_safe`` one row, and none if
    ``stored`` holds a NULL key.
    """
    firsts = first_per_key(batch, key, order, null_is_key=null_safe)
    return keep_unseen(firsts, key, stored, key if stored_key is None else stored_key, null_safe=null_safe)
