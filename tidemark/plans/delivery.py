"""The commit protocol shared by all launch types: write, publish, then save the position."""

from __future__ import annotations

import logging

from tidemark.errors import StaleOffsetError
from tidemark.functions.positions import Position
from tidemark.sinks.base import Target
from tidemark.storage.ledger import Commit, Ledger, next_run_seq
from tidemark.storage.locations import Location

log = logging.getLogger(__name__)


class Delivery:
    """Publishes one staged chunk to a sink and commits it to the ledger.

    Create this before writing the chunk. Any uncommitted output already under the chunk's name is
    treated as orphaned by a failed launch and is moved aside. Output that appears there later
    belongs to a concurrent launch, in which case this launch aborts.

    A failure at any step leaves the position unchanged, so delivery is at-least-once in general
    and exactly-once for consumers that read through the ledger.
    """

    def __init__(
        self,
        job_id: str,
        ledger: Ledger,
        sink: Target,
        previous: Commit | None,
        end: Position,
    ):
        self._job_id = job_id
        self._ledger = ledger
        self._sink = sink
        self._previous, self._end = previous, end
        self.run_seq = next_run_seq(previous)
        self.folder = sink.folder_name(ledger, job_id, previous, end.offset)
        self._leftovers = sink.leftovers(self.folder)

    def commit(self, draft: Location, rows_in: int) -> Commit:
        """Publish and commit the chunk. Raises `StaleOffsetError` if the job committed since `previous` was read."""
        self._ledger.check_current(self._job_id, self._previous)
        for name in self._leftovers:
            log.warning(
                "job %s sets aside %s, which no commit names", self._job_id, name
            )
            self._sink.root.set_aside(name)
        try:
            self._sink.publish(draft, self.folder)
        except FileExistsError as error:
            raise StaleOffsetError(
                f"another launch has just written {self.folder}"
            ) from error
        new_commit = self._ledger.commit(
            self._job_id, self._previous, self._end, rows_in, self.folder
        )
        log.info(
            "job %s delivered %d rows and is at %s", self._job_id, rows_in, self._end
        )
        return new_commit
