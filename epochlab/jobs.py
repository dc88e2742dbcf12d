"""Registry of jobs by name. A job is a public job-module function that reads a data directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from epochlab.plans import (
    agreement,
    annotations,
    curation,
    delivery,
    driving,
    glances,
    ingest,
    quality,
    review,
    selection,
)
from epochlab.streaming import replay

_MODULES = (
    ingest,
    selection,
    delivery,
    annotations,
    review,
    curation,
    quality,
    agreement,
    driving,
    glances,
    replay,
)


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
