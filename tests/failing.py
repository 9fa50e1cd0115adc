"""Fault injection helpers that simulate a job crashing at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from coursepulse.sources.files import SharedPath


@contextmanager
def dies_when_publishing(just_after: bool = False, skip: int = 0) -> Iterator[None]:
    """Inject a crash after ``skip`` successful commits and assert that the block raises it.

    The data for the failing commit is already written. The crash occurs just before that
    commit is published, or just after it if ``just_after`` is set.
    """
    original_create_text = SharedPath.create_text
    committed_paths = []

    def failing_create_text(path: SharedPath, text: str) -> None:
        if just_after or len(committed_paths) < skip:
            original_create_text(path, text)
        if len(committed_paths) == skip:
            raise OSError("simulated crash")
        committed_paths.append(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "create_text", failing_create_text)
        with pytest.raises(Exception, match="simulated crash"):
            yield
