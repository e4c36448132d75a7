"""Count idle intervals, in which a running streaming query received no input."""

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)


class IdleCounter(StreamingQueryListener):
    """Counts idle intervals per run ID, since a listener receives events from every query in its session.

    With ``consecutive``, counting starts at a run's first input and resets whenever more input arrives.
    """

    def __init__(self, consecutive: bool):
        self._consecutive = consecutive
        self._counts: dict[str, int] = {}

    def idle_intervals(self, run_id: str) -> int:
        return self._counts.get(run_id, 0)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if not self._consecutive:
            self._counts[str(event.runId)] = 0

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if self._consecutive:
            self._counts[str(event.progress.runId)] = 0

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        if str(event.runId) in self._counts:
            self._counts[str(event.runId)] += 1

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._counts.pop(str(event.runId), None)
