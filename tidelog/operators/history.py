"""Histories of a keyed change log: versions, deletions, lifecycles, transitions.

The change log has one row per change: ``id``, ``lsn`` (log position),
``op`` (r, c, u, d), ``commit_ts`` and the row image.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog import session
from tidelog.operators.sequence import with_next, with_prev, with_prior_last, with_prior_max

VERSION_OPS = ["r", "c", "u"]


def validity_ranges(changes: DataFrame, image: Sequence[str], key: str = "id") -> DataFrame:
    """Each row version with the position and time range during which it was current.

    A version ends at the next change of its key, whatever its op; deletes
    end a version but are not versions themselves.
    """
    scanned = with_next(changes, [key], ["lsn"], ["lsn", "commit_ts"])
    versions = scanned.where(F.col("op").isin(VERSION_OPS))
    return versions.select(
        key,
        F.col("lsn").alias("valid_from_lsn"),
        F.col("next_lsn").alias("valid_to_lsn"),
        F.col("commit_ts").alias("valid_from_ts"),
        F.col("next_commit_ts").alias("valid_to_ts"),
        F.col("next_lsn").isNull().alias("is_current"),
        *image,
    )


def deletions(changes: DataFrame, carried: Sequence[str], key: str = "id") -> DataFrame:
    """Each delete with the last version of its key before it (``last_<c>`` columns)."""
    scanned = with_prior_last(changes, [key], ["lsn"], F.col("op").isin(VERSION_OPS), list(carried), prefix="last_")
    return scanned.where(F.col("op") == F.lit("d"))


def lifecycles(changes: DataFrame, done_status: str = "COMPLETED", key: str = "id") -> DataFrame:
    """Per key created in the log: creation, first later completion and first later delete.

    Built from aggregates and one join on the key, so a key with a very long
    history costs no single task more than its share.
    """
    created = changes.where(F.col("op") == "c").groupBy(key).agg(
        F.min(F.struct("lsn", "commit_ts")).alias("_c")
    )
    created = created.select(key, F.col("_c.lsn").alias("created_lsn"), F.col("_c.commit_ts").alias("created_at"))
    later = changes.join(created, key).where(F.col("lsn") > F.col("created_lsn"))
    firsts = later.groupBy(key).agg(
        F.min(F.when(F.col("status") == F.lit(done_status), F.struct("lsn", "commit_ts"))).alias("_done"),
        F.min(F.when(F.col("op") == F.lit("d"), F.struct("lsn", "commit_ts"))).alias("_gone"),
    )
    out = created.join(firsts, key, "left")
    completed = F.col("_done.commit_ts")
    seconds = F.when(
        completed.isNotNull(),
        (completed - F.col("created_at")).cast("decimal(30,6)").cast("bigint"),
    )
    return out.select(
        key,
        "created_at",
        completed.alias("completed_at"),
        F.col("_gone.commit_ts").alias("deleted_at"),
        seconds.alias("seconds_to_complete"),
    )


def status_transitions(changes: DataFrame, key: str = "id") -> DataFrame:
    """Counts of consecutive status pairs per key; a delete ends a chain."""
    scanned = with_prev(changes, [key], ["lsn"], ["op", "status"])
    pairs = scanned.where(
        F.col("has_prev") & F.col("prev_op").isin(VERSION_OPS) & F.col("op").isin(VERSION_OPS)
    )
    return pairs.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(key).alias("orders"),
    )


def status_by_day(changes: DataFrame, amount: str, key: str = "id") -> DataFrame:
    """How many keys, worth how much, stood in each status at the end of every day.

    A key adds one to its status on the day it changes and takes one from the
    status it had; sums over the days before then give each day's stock.  So a
    key costs one row per day it changes, not one per day it exists.
    Returns ``day, status, keys, amount`` for every day from the first change to
    the last and each status in which a key stands.
    """
    day = F.to_date("commit_ts").alias("day")
    state = F.struct("lsn", "op", "status", F.col(amount).alias("amount"))
    days = changes.where("commit_ts is not null").groupBy(key, day).agg(F.max(state).alias("state"))
    # The state is the change furthest down the log, even where a later day brings an earlier one.
    days = with_prior_max(days, [key], ["day"], "state").withColumn("now", F.greatest("state", "prior_max_state"))
    marks = days.select("day", F.inline(F.array(*(F.struct(F.col(c).alias("state"), F.lit(n).alias("step")) for c, n in (("now", 1), ("prior_max_state", -1))))))
    marks = marks.where("state is not null and state.op <> 'd'").select("day", "state.status", "step", (F.col("step") * F.coalesce("state.amount", F.lit(0))).alias("worth"))
    steps = session.materialize(marks.groupBy("day", "status").agg(F.sum("step").alias("keys"), F.sum("worth").alias("amount")))
    # Every status gets a row on every day; both are few.
    bounds = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if bounds.first is None:
        return steps
    calendar = F.explode(F.sequence(F.lit(bounds.first), F.lit(bounds.last))).alias("day")
    every = steps.select("status").distinct().select("status", calendar, F.lit(0).cast("long").alias("keys"), F.lit(0).alias("amount"))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = steps.unionByName(every).groupBy("day", "status").agg(F.sum("keys").alias("keys"), F.sum("amount").alias("amount"))
    stock = daily.select("day", "status", F.sum("keys").over(so_far).alias("keys"), F.sum("amount").over(so_far).alias("amount"))
    return stock.where("keys > 0")


def with_version_at(rows: DataFrame, ref: str, versions: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    """Add the version of the row that ``ref`` names as it stood at each row's position ``lsn``.

    ``versions`` is the other table's change log.  The added ``<prefix>lsn`` and
    ``<prefix><column>`` are null where there is no version yet, the version is a
    delete, or ``ref`` is null.  ``rows`` need a unique ``(id, lsn)``.
    """
    row = F.struct(*rows.columns)
    nothing = F.lit(None).cast(rows.select(row.alias("row")).schema["row"].dataType)
    marked = rows.where(F.col(ref).isNotNull()).select(F.col(ref).alias("_ref"), "lsn", F.lit(1).alias("_kind"), F.col("id").alias("_id"), row.alias("_row"))
    facts = versions.select(F.col("id").alias("_ref"), "lsn", F.lit(0).alias("_kind"), F.lit(0).cast("long").alias("_id"), nothing.alias("_row"), "op", *columns)
    both = marked.unionByName(facts, allowMissingColumns=True)
    # At an equal position a version comes first, so that it counts.
    found = with_prior_last(both, ["_ref"], ["lsn", "_kind", "_id"], F.col("_kind") == 0, ["lsn", "op", *columns], prefix="_at_")
    stands = F.col("_at_op") != "d"
    added = [F.when(stands, F.col(f"_at_{c}")).alias(f"{prefix}{c}") for c in ("lsn", *columns)]
    without = rows.where(F.col(ref).isNull())
    return found.where("_kind = 1").select("_row.*", *added).unionByName(without, allowMissingColumns=True)
