"""Registry of all jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from rooftally import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> Iterator[Job]:
    """Yield the package's public functions whose first two parameters are ``spark`` and ``input_dir``."""
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_local_public = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "input_dir",
            ]:
                yield function


JOBS: dict[str, Job] = {
    job.__name__: job
    for package in (plans, streaming)
    for job in _discover_jobs(package)
}
