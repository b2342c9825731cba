"""Registry of table jobs by name. Each job takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstone.learning import jobs as learning
from tillstone.maintenance import jobs as maintenance
from tillstone.plans import jobs as plans
from tillstone.quality import jobs as quality
from tillstone.quality import rule_jobs as rules
from tillstone.reports import jobs as reports
from tillstone.streaming import jobs as streaming
from tillstone.synthetic import jobs as synthetic

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        quality,
        rules,
        maintenance,
        reports,
        streaming,
        learning,
        synthetic,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
