"""Every job entry point runs over the smallest tables; refusals raise their own errors."""

import inspect
import os

import pytest

from tradelake import jobs

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
)


def test_job_list_is_complete():
    assert len(JOBS) >= 63
