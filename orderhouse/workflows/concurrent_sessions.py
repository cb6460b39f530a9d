"""Concurrent user sessions that query the warehouse while it is being refreshed."""

from __future__ import annotations

import json
import time
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future
from functools import partial
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.operators.differences import fingerprint
from orderhouse.operators.frames import create_literal_df
from orderhouse.plans.catalogue import QUERIES
from orderhouse.refresh.feed import list_set_numbers
from orderhouse.refresh.merge import apply_sets
from orderhouse.session import run_in_parallel
from orderhouse.warehouse import Warehouse
from orderhouse.workflows.random_parameters import ParameterChoices, sample_parameters
from orderhouse.workflows.requests import Request

# Additional sessions are queued until a running one finishes.
MAX_CONCURRENT_SESSIONS = 64
LOG_DDL = (
    "session_no int, position int, query_no int, parameters string, last_set int, "
    "row_count bigint, fingerprint string, seconds double, request_id bigint"
)


def run_sessions(
    wh: Warehouse,
    feed: DataFrame,
    folder: str,
    sessions: int = 3,
    refreshes: int = 2,
    query_nos: Iterable[int] = QUERIES,
    seed: int = 0,
) -> DataFrame:
    """Generate random requests for each session, execute them, and return the query log.

    Each session has its own query order and parameters. The feed's refresh sets are published in
    `refreshes` batches, and each session advances to the next snapshot at evenly spaced points in
    its run. Query results are deterministic for a given seed.
    """
    wh = wh.pinned()
    query_nos = sorted(query_nos)
    sets = list_set_numbers(feed)
    last_sets = {
        sets[-1 - len(sets) * i // refreshes] for i in range(refreshes) if sets
    }
    refresh_points = [None, *sorted(last_sets)]
    requests = []
    for session_no in range(1, sessions + 1):
        rng = Random(f"{seed} {session_no}")
        params = sample_parameters(
            rng, ParameterChoices.drawn_from(wh, f"{seed} {session_no}")
        )
        for index, query_no in enumerate(rng.sample(query_nos, len(query_nos))):
            after_set = refresh_points[index * len(refresh_points) // len(query_nos)]
            requests.append(
                Request(
                    len(requests) + 1, session_no, query_no, after_set, params[query_no]
                )
            )
    return serve_requests(wh, feed, folder, requests).drop("request_id")


def serve_requests(
    wh: Warehouse, feed: DataFrame, folder: str, requests: Sequence[Request]
) -> DataFrame:
    """Execute each session's requests in order while the feed is applied in `folder`.

    Sessions run concurrently and block only when the next request needs an unpublished snapshot.
    Each query therefore sees complete refresh sets in both tables, and may read an earlier snapshot.
    Only requested snapshots are published. The returned log has one row per request, with the
    `last_set` visible to the query and the row count and fingerprint of its result.
    """
    wh, sets, sessions = wh.pinned(), list_set_numbers(feed), defaultdict(list)
    for request in requests:
        sessions[request.session_no].append(request)
    last_sets = {
        after_set: _find_last_set(sets, after_set)
        for after_set in {req.after_set for req in requests}
    }
    states = {
        last_set: Future() for last_set in sorted(set(last_sets.values()) - {None})
    }

    def execute_request(position: int, request: Request) -> tuple:
        last_set = last_sets[request.after_set]
        state = wh if last_set is None else states[last_set].result()
        start_time = time.monotonic()
        result_df = QUERIES[request.query_no](state, **request.parameters)
        digest = result_df.agg(F.count("*"), fingerprint(result_df.columns)).first()
        seconds = time.monotonic() - start_time
        query_info = (
            request.query_no,
            json.dumps(request.parameters, default=str),
            last_set,
        )
        return (
            request.session_no,
            position,
            *query_info,
            *digest,
            seconds,
            request.request_id,
        )

    def run_session(session_no: int) -> list[tuple]:
        wh.spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", f"session_{session_no}"
        )
        return [
            execute_request(*args) for args in enumerate(sessions[session_no], start=1)
        ]

    refresh = partial(_publish_states, wh, feed, folder, states)
    tasks = [
        refresh,
        *(partial(run_session, session_no) for session_no in sorted(sessions)),
    ]
    _, *logs = run_in_parallel(
        wh.spark, lambda task: task(), tasks, width=1 + MAX_CONCURRENT_SESSIONS
    )
    return create_literal_df(
        wh.spark, [entry for log in logs for entry in log], LOG_DDL
    )


def _find_last_set(sets: Sequence[int], after_set: int | None) -> int | None:
    return max(
        (set_no for set_no in sets if after_set is not None and set_no <= after_set),
        default=None,
    )


def _publish_states(
    wh: Warehouse, feed: DataFrame, folder: str, states: Mapping[int, Future]
) -> None:
    """Apply refresh batches in order. On failure, cancel pending futures to unblock sessions."""
    try:
        for last_set, future in states.items():
            future.set_result(
                wh.with_snapshot(apply_sets(wh, feed, folder, last_set=last_set))
            )
    finally:
        for future in states.values():
            future.cancel()
