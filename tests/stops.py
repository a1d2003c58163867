"""Fault injection helpers that simulate node failure by crashing a job just before a commit."""

from collections.abc import Callable, Sequence
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from lastleg.sources import published, table
from lastleg.sources.files import Location


class Stop(Exception):
    """Raised to abort a run after its data files are written but before they are committed."""


def reset_file_ownership() -> None:
    """Clear the library's in-memory record of the files it wrote, simulating a process restart."""
    table._owned_folders.clear()
    published._owned_files.clear()


def run_with_crashes(
    job: Callable[[], DataFrame], commit_limits: Sequence[int]
) -> DataFrame:
    """Retry the job until it completes, crashing each attempt that exceeds its commit limit. The final run has no limit."""
    for attempt, max_commits in enumerate(commit_limits):
        with patch.object(
            Location,
            "create_text",
            _make_failing_commit(max_commits, Location.create_text),
        ):
            try:
                result_df = job()
            except (Stop, StreamingQueryException) as error:
                assert isinstance(error, Stop) or Stop.__qualname__ in str(error), error
            else:
                assert attempt > 0, "the job was never stopped"
                return result_df
    return job()


def _make_failing_commit(
    max_commits: int, create_text: Callable[[Location, str], None]
) -> Callable[[Location, str], None]:
    call_counter = count()

    def commit(location: Location, text: str) -> None:
        if next(call_counter) >= max_commits:
            raise Stop
        create_text(location, text)

    return commit
