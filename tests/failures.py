"""Fault injection that fails a job after Spark has written a table's files but before they are committed."""

from contextlib import contextmanager
from unittest import mock

import pytest

from slotlens.sources.stored import VersionLog


@contextmanager
def stopped_before_publishing(location_suffix: str = ""):
    original_publish = VersionLog.publish

    def failing_publish(version_log, *args, **kwargs):
        if version_log.location.endswith(location_suffix):
            raise RuntimeError("stopped on purpose")
        original_publish(version_log, *args, **kwargs)

    with mock.patch.object(VersionLog, "publish", failing_publish), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
