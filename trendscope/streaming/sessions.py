"""Trending episodes per place and trend, kept by a stream of polls.

An episode (session) is a run of hours in which a place lists a trend, with gaps of at
most two hours. Each place has a state of its own: the latest poll of every hour that polls
can still change, and the sessions that those hours may extend. An event-time timer wakes
the place when the watermark has passed an hour. The hour's listing is then final and is
added to the sessions, and a session that no later hour can reach leaves the state.

Every micro-batch writes, for each place it changed, the sessions closed since, and the
place's open sessions as they are now. Closed sessions are written once and never change.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trendscope.operators.snapshots import SECONDS_PER_HOUR, hour_index_of, is_valid_poll
from trendscope.streaming.polls import LATENESS, start_writer
from trendscope.streaming.sources import BATCH_COLUMN, read_store, write_batch

MAX_GAP_HOURS = 2
MS_PER_HOUR = SECONDS_PER_HOUR * 1000

#: A row without a name says that the place's open sessions were written anew.
EPISODES = (
    T.StructType()
    .add("place_id", "long")
    .add("name", "string")
    .add("first_h", "long")
    .add("last_h", "long")
    .add("hours", "long")
    .add("best_rank", "long")
    .add("closed", "boolean")
)


def add_hour(sessions: dict[str, list[int]], hour: int, ranks: dict[str, int]) -> list[tuple[str, list[int]]]:
    """Add one hour's listing to the running sessions; return those it replaces.

    A session is its first hour, last hour, number of hours and best rank. Hours come in order.
    """
    ended = []
    for name, rank in ranks.items():
        session = sessions.get(name)
        if session and hour - session[1] <= MAX_GAP_HOURS:
            sessions[name] = [session[0], hour, session[2] + 1, min(session[3], rank)]
        else:
            if session:
                ended.append((name, session))
            sessions[name] = [hour, hour, 1, rank]
    return ended


def advance(place: dict, polls: pd.DataFrame | None, final_until: int) -> Iterator[tuple[str, list[int], bool]]:
    """Take in new polls and settle all hours before `final_until`; yield (name, session, closed).

    `place` holds the latest poll of each unsettled hour and the sessions of settled ones.
    """
    hours, sessions = place["hours"], place["sessions"]
    if polls is not None:
        for row in polls.itertuples():
            kept = hours.get(str(row.h))
            if kept is None or [row.fetched, row.snapshot_id] > kept[:2]:
                ranks: dict[str, int] = {}
                for rank, name in enumerate(row.names, 1):
                    if name is not None:
                        ranks.setdefault(name, rank)
                hours[str(row.h)] = [int(row.fetched), int(row.snapshot_id), ranks]
    for hour in sorted(int(h) for h in hours if int(h) < final_until):
        for name, session in add_hour(sessions, hour, hours.pop(str(hour))[2]):
            yield name, session, True
    for name in [n for n, session in sessions.items() if session[1] + MAX_GAP_HOURS < final_until]:
        yield name, sessions.pop(name), True
    # What the unsettled hours add may still change, so it is worked out anew each time.
    running = dict(sessions)
    for hour in sorted(map(int, hours)):
        for name, session in add_hour(running, hour, hours[str(hour)][2]):
            yield name, session, False
    for name, session in running.items():
        yield name, session, False


def _update_place(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    place = json.loads(state.get[0]) if state.exists else {"hours": {}, "sessions": {}}
    polls = None if state.hasTimedOut else pd.concat(list(batches))
    watermark = state.getCurrentWatermarkMs()
    # An hour is final when the watermark has passed its end.
    found = list(advance(place, polls, watermark // MS_PER_HOUR))
    if place["hours"] or place["sessions"]:
        state.update((json.dumps(place),))
        next_end = [int(h) + 1 for h in place["hours"]] + [s[1] + MAX_GAP_HOURS + 1 for s in place["sessions"].values()]
        state.setTimeoutTimestamp(max(min(next_end) * MS_PER_HOUR, watermark + 1))
    elif state.exists:
        state.remove()
    rows = [(key[0], name, *session, closed) for name, session, closed in found]
    yield pd.DataFrame([*rows, (key[0], None, None, None, None, None, False)], columns=EPISODES.names).astype(
        {c: "Int64" for c in ("first_h", "last_h", "hours", "best_rank")}
    )


def start_session_stream(
    polls: DataFrame, store: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the sessions of all places current in `store`. Polls up to 72 hours late count."""
    listings = polls.where(is_valid_poll() & F.col("place_id").isNotNull()).withWatermark("as_of", LATENESS).select(
        "place_id",
        "as_of",
        "snapshot_id",
        hour_index_of("as_of").alias("h"),
        F.unix_micros("fetched_at").alias("fetched"),
        F.transform("trends", lambda entry: entry["name"]).alias("names"),
    )
    episodes = listings.groupBy("place_id").applyInPandasWithState(
        _update_place, EPISODES, "place string", "update", GroupStateTimeout.EventTimeTimeout
    )
    writer = episodes.writeStream.outputMode("update").foreachBatch(lambda batch, k: write_batch(batch, store, k))
    return start_writer(writer, checkpoint, available_now, processing_time)


def read_sessions(spark: SparkSession, store: str) -> DataFrame:
    """All sessions so far, with `closed` for those that no poll can change any more."""
    rows = read_store(spark, store, EPISODES)
    newest = rows.groupBy("place_id").agg(F.max(BATCH_COLUMN).alias("newest"))
    current = rows.join(newest, "place_id").where(F.col("closed") | (F.col(BATCH_COLUMN) == F.col("newest")))
    return current.where(F.col("name").isNotNull()).select(
        "place_id",
        "name",
        F.timestamp_seconds(F.col("first_h") * SECONDS_PER_HOUR).alias("session_start"),
        F.timestamp_seconds((F.col("last_h") + 1) * SECONDS_PER_HOUR).alias("session_end"),
        "hours",
        F.col("best_rank").cast("int").alias("best_rank"),
        "closed",
    )
