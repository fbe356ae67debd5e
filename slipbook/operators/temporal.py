"""Find the first subsequent event in a time window, avoiding join explosion on hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipbook.operators.joins import join_lookup
from slipbook.operators.ordering import with_running_minima, with_running_sums

MAX_DIRECT_STARTS = 16


def find_first_event_in_window(
    starts: DataFrame, events: DataFrame, max_direct_starts: int = MAX_DIRECT_STARTS
) -> DataFrame:
    """Return the `seq` of each matched start and that of its first matching event (`event_seq`).

    `starts` has `key`, a unique `seq`, `since` and `until`; `events` has `key`, `seq` and `time`.
    An event matches if it has the same key, a greater `seq` and a time between `since` and `until`
    inclusive. Times need not increase with `seq`. Keys with at most `max_direct_starts` starts use
    a range join, which bounds the fan-out per event. Hot keys use an equivalent segment tree query.
    """
    hot_keys = starts.groupBy("key").count().where(F.col("count") > max_direct_starts)
    if hot_keys.isEmpty():
        return _match_by_range_join(starts, events)
    non_hot_starts = join_lookup(starts, hot_keys, "key", "left_anti")
    hot_inputs = (
        join_lookup(rows, hot_keys, "key", "left_semi") for rows in (starts, events)
    )
    return _match_by_range_join(non_hot_starts, events).union(
        _match_by_segment_tree(*hot_inputs)
    )


def _match_by_range_join(starts: DataFrame, events: DataFrame) -> DataFrame:
    return (
        starts.join(events.withColumnRenamed("seq", "event_seq"), "key")
        .where(F.col("event_seq") > F.col("seq"))
        .where(F.col("time").between(F.col("since"), F.col("until")))
        .groupBy("seq")
        .agg(F.min("event_seq").alias("event_seq"))
    )


def _match_by_segment_tree(starts: DataFrame, events: DataFrame) -> DataFrame:
    """Match starts to events using a segment tree over each key's time-ordered events.

    A start's candidates form a contiguous range, covered by aligned blocks of 1, 2, 4, ... events,
    at most two of each size. Every event in those blocks is within the time window, so the next
    event by `seq` can be found with a running minimum.
    """
    timeline = (
        starts.select(
            "key", "seq", F.col("since").alias("time"), F.lit(-1).alias("side")
        )
        .union(events.select("key", "seq", "time", F.lit(0)))
        .union(starts.select("key", "seq", "until", F.lit(1)))
    )
    side, event_count = F.col("side"), F.col("passed")
    timeline = with_running_sums(
        timeline, {"passed": (side == 0).cast("long")}, ["key"], ["time", "side", "seq"]
    )
    max_events = timeline.agg(F.max(event_count)).first()[0]
    block_sizes = F.explode(
        F.lit([1 << level for level in range(max_events.bit_length() or 1)])
    )

    event_blocks = (
        timeline.where(side == 0)
        .withColumn("size", block_sizes)
        .select("key", "size", _block_index(event_count - 1).alias("block"), "seq")
        .withColumn("own_seq", F.col("seq"))
    )
    first_block = _block_index(F.col("low") + F.col("size") - 1)
    last_block = _block_index(F.col("high")) - 1
    start_blocks = (
        timeline.where(side != 0)
        .groupBy("key", "seq")
        .agg(
            F.min_by(event_count, side).alias("low"),
            F.max_by(event_count, side).alias("high"),
        )
        .withColumn("size", block_sizes)
        .where(first_block <= last_block)
        .withColumn(
            "block", F.explode(F.array_distinct(F.array(first_block, last_block)))
        )
        .select("key", "size", "block", "seq")
    )
    next_events = with_running_minima(
        event_blocks.unionByName(start_blocks, allowMissingColumns=True),
        {"event_seq": F.col("own_seq")},
        ["key", "size", "block"],
        [F.desc("seq"), "own_seq"],
    )
    return (
        next_events.where(F.col("own_seq").isNull() & F.col("event_seq").isNotNull())
        .groupBy("seq")
        .agg(F.min("event_seq").alias("event_seq"))
    )


def _block_index(position: Column) -> Column:
    return F.floor(position / F.col("size"))
