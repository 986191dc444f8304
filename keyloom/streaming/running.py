"""Manage the streaming queries of a running job as a single query."""

from __future__ import annotations

import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql.streaming import StreamingQuery


class RunningJob:
    """A ``StreamingQuery``-like handle that stops all queries when any one terminates or fails.

    ``queries`` must be ordered from upstream to downstream. With ``until_idle``, they are also
    stopped once all available data has been processed.
    """

    def __init__(self, queries: Sequence[StreamingQuery], until_idle: bool):
        self.queries = list(queries)
        self._failure: Exception | None = None
        self._is_stopping = False
        self._watcher = threading.Thread(
            target=self._watch, args=[until_idle], daemon=True
        )
        self._watcher.start()

    @property
    def isActive(self) -> bool:
        return self._watcher.is_alive()

    def exception(self) -> Exception | None:
        return self._failure

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        self._watcher.join(timeout)
        if self.isActive:
            return False
        if self._failure:
            raise self._failure
        return True

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is not a failure and is rerun on restart."""
        self._is_stopping = True
        self.queries[0].stop()
        self._watcher.join()

    def stop_when(
        self, condition: Callable[[], bool], poll_seconds: float = 0.1
    ) -> None:
        """Wait for the job to terminate, stopping it early if ``condition`` returns true."""
        while not self.awaitTermination(poll_seconds):
            if condition():
                self.stop()

    def _watch(self, until_idle: bool) -> None:
        try:
            if until_idle:
                self.processAllAvailable()
            else:
                while not any(query.awaitTermination(1) for query in self.queries):
                    continue
        except Exception as exc:
            self._failure = None if self._is_stopping else exc
        for query in self.queries:
            query.stop()


def run_until_stopped(query: StreamingQuery | RunningJob) -> None:
    """Wait for a query to terminate, stopping it cleanly on SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                query.stop()
                return
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
