"""Match events to their first following event when sequence order and time order may differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence, when

from taskfolio.operators.frames import union_all
from taskfolio.operators.joins import skew_join
from taskfolio.operators.ordered import ordered_groups, running_min
from taskfolio.sources.scratch import materialize_measured

MAX_DIRECT_JOIN_MATCHES = 512


def find_first_following_events(events: DataFrame, max_gap: int) -> DataFrame:
    """Return ``(key, leader, follower)`` with the first follower of each leader that has one.

    ``events`` has a ``key``, a unique ``seq``, an integer ``time``, a ``leads`` flag marking the
    leaders, and an ``event`` struct whose first field is ``seq``. A follower is a non-leader with
    the same key, a higher ``seq`` and a time 0 to ``max_gap`` after the leader's, inclusive.

    Keys with few leaders or few followers use a self-join. That would be quadratic for hot keys
    with many of both, so ``_match_by_time_buckets`` computes the same result in near-linear time.
    """
    is_leader = col("leads")
    candidate_keys = (
        events.groupBy("key")
        .agg(
            least(count_if(is_leader), count_if(~is_leader)).alias("partners"),
            F.min(when(is_leader, col("seq"))).alias("first_leader"),
            F.max(when(~is_leader, col("seq"))).alias("last_follower"),
        )
        .where("first_leader < last_follower")
        .select("key", (col("partners") > MAX_DIRECT_JOIN_MATCHES).alias("crowded"))
    )
    events, metrics = materialize_measured(
        skew_join(events, candidate_keys, "key"), crowded=count_if("crowded")
    )
    candidates = _match_by_direct_join(events.where("NOT crowded"), max_gap)
    if metrics["crowded"]:
        candidates = candidates.unionByName(
            _match_by_time_buckets(events.where("crowded"), max_gap)
        )
    return candidates.groupBy("key", "leader").agg(F.min("follower").alias("follower"))


def _match_by_direct_join(events: DataFrame, max_gap: int) -> DataFrame:
    leaders = events.where("leads").selectExpr(
        "key", "time AS start", "event AS leader"
    )
    followers = events.where("NOT leads").selectExpr("key", "time", "event AS follower")
    condition = (
        f"follower.seq > leader.seq AND time BETWEEN start AND start + {max_gap}"
    )
    return (
        skew_join(leaders, followers, "key")
        .where(condition)
        .select("key", "leader", "follower")
    )


def _match_by_time_buckets(events: DataFrame, max_gap: int) -> DataFrame:
    """Return each leader's first follower in every bucket of its time range.

    Time is divided into buckets (``cell``) of width ``2**level``, as in a segment tree. A follower
    falls in one bucket per level, and a leader's range is the exact union of at most two buckets
    per level. No time predicate is needed within a bucket, so the first follower is a running
    minimum in descending ``seq`` order.
    """
    levels = explode(sequence(lit(0), lit((max_gap + 1).bit_length() - 1)))
    events_by_level = events.withColumn("level", levels).withColumn(
        "recency", -col("seq")
    )
    common_cols = ("key", "level", "recency")
    followers = events_by_level.where("NOT leads").selectExpr(
        *common_cols, "shiftright(time, level) AS cell", "event AS follower"
    )
    leader_ranges = events_by_level.where("leads").selectExpr(
        "*",
        "-shiftright(-time, level) AS low",
        f"shiftright(time + {max_gap + 1}, level) AS high",
    )
    # Of the in-range buckets low..high-1, only the first and last can have an out-of-range sibling.
    leaders = leader_ranges.where("low < high").selectExpr(
        *common_cols,
        "stack(2, if(low % 2 = 0, NULL, low), if(high % 2 = 0, NULL, high - 1)) AS cell",
        "event AS leader",
    )
    bucketed_events = union_all([followers, leaders.where("cell IS NOT NULL")])
    ordered_buckets = ordered_groups(
        bucketed_events, ["key", "level", "cell"], ["recency"]
    )
    matches = ordered_buckets.add(follower=running_min("follower")).rows
    return matches.select("key", "leader", "follower").dropna()
