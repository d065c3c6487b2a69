"""Fault injection for simulating a job crash between writes."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from earmark.sources.files import HadoopFileSystem


@contextmanager
def crash_before_commit(fragment: str):
    """Inject and expect a crash between writing and committing a directory whose path contains ``fragment``."""
    original_create_text = HadoopFileSystem.create_text

    def create_text_or_fail(self, file, text):
        if fragment in file:
            raise OSError("simulated crash")
        original_create_text(self, file, text)

    with patch.object(
        HadoopFileSystem, "create_text", create_text_or_fail
    ), pytest.raises(Exception, match="simulated crash"):
        yield
