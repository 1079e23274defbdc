"""Starting, bounding and stopping streaming queries.

Every query keeps a checkpoint folder, so a stopped or crashed run resumes from
the last committed batch: offsets, aggregation state and sink commits are all
recovered, and no message is lost or counted twice. A run is bounded by a time
limit, a number of batches, or - with ``available_now`` - by the data present
when it starts (processed in as many capped batches as needed).
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class RunLimits:
    """How a run is triggered and when it stops.

    ``interval``: a processing-time trigger such as '5 seconds' (ignored when
    ``available_now`` is set). ``timeout``: seconds before the run is stopped.
    ``max_batches``: stop after this many completed batches in this run.
    """

    available_now: bool = True
    interval: str | None = None
    timeout: float | None = None
    max_batches: int | None = None


def start(writer: DataStreamWriter, checkpoint: str, limits: RunLimits) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if limits.available_now:
        writer = writer.trigger(availableNow=True)
    elif limits.interval:
        writer = writer.trigger(processingTime=limits.interval)
    return writer.start()


def run(writer: DataStreamWriter, checkpoint: str, limits: RunLimits) -> bool:
    """Start the query and block until it finishes or a limit is reached, then stop it.

    Returns whether it finished by itself, having processed all that was there at its start.
    """
    q = start(writer, checkpoint, limits)
    deadline = None if limits.timeout is None else time.monotonic() + limits.timeout
    first = None
    finished = False
    try:
        while not finished:
            last = q.lastProgress
            if last is not None:
                # Spark keeps only the newest progress reports, so batches are counted by their ids.
                first = q.recentProgress[0]["batchId"] if first is None else first
                if limits.max_batches is not None and last["batchId"] - first + 1 >= limits.max_batches:
                    break
            if deadline is not None and time.monotonic() >= deadline:
                break
            finished = bool(q.awaitTermination(0.2))
    finally:
        if q.isActive:
            q.stop()
    exc = q.exception()
    if exc is not None:
        raise exc
    return finished


def run_many(writers: list[tuple[DataStreamWriter, str]], limits: RunLimits) -> list[StreamingQuery]:
    """Start several queries side by side and wait until all finish or a limit is reached."""
    queries = [start(w, ckpt, limits) for w, ckpt in writers]
    deadline = None if limits.timeout is None else time.monotonic() + limits.timeout
    try:
        while any(q.isActive for q in queries):
            if deadline is not None and time.monotonic() >= deadline:
                break
            for q in queries:
                if q.isActive:
                    q.awaitTermination(0.2)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    return queries
