"""Registry of all runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from dewline.plans.dashboard import jobs as dashboard
from dewline.plans.features import jobs as features
from dewline.plans.health import jobs as health
from dewline.plans.index import jobs as index
from dewline.plans.live import jobs as live
from dewline.plans.panels import jobs as panels
from dewline.plans.quality import jobs as quality
from dewline.plans.store import jobs as store
from dewline.plans.topic import jobs as topic
from dewline.plans.training import jobs as training


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    topic, features, training, live, index, store, dashboard, panels, quality, health
)
