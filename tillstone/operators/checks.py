"""Declarative data quality checks: uniqueness, not-null and referential integrity.

A table may have a ``copies`` column from :func:`tillstone.operators.star.build_weighted_marts`.
If present, it is used as the row weight in all counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.errors import FailedChecksError
from tillstone.operators.joins import lookup_join
from tillstone.operators.star import COPIES
from tillstone.runtime import union_all

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"
_KINDS = (UNIQUE, NOT_NULL, RELATIONSHIPS)

CHECK_COLUMNS = ["model", "column_name", "check_name"]


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column.

    For a relationship check, ``parent`` is the referenced model and column.
    """

    model: str
    column: str
    name: str
    parent: tuple[str, str] | None = None

    def __post_init__(self) -> None:
        if self.name not in _KINDS:
            raise ValueError(f"Unknown check: {self.name}")
        if (self.name == RELATIONSHIPS) != (self.parent is not None):
            raise ValueError(
                "A relationship check needs a parent, and no other check takes one"
            )


MART_CHECKS = (
    Check("dim_customers", "customer_key", UNIQUE),
    Check("dim_customers", "customer_key", NOT_NULL),
    Check("dim_customers", "customer_id", UNIQUE),
    Check("dim_customers", "customer_id", NOT_NULL),
    Check("dim_customers", "email", NOT_NULL),
    Check("dim_products", "product_key", UNIQUE),
    Check("dim_products", "product_key", NOT_NULL),
    Check("dim_products", "product_id", UNIQUE),
    Check("dim_products", "product_id", NOT_NULL),
    Check("fact_orders", "order_key", UNIQUE),
    Check("fact_orders", "order_key", NOT_NULL),
    Check("fact_orders", "customer_key", NOT_NULL),
    Check(
        "fact_orders", "customer_key", RELATIONSHIPS, ("dim_customers", "customer_key")
    ),
    Check("fact_orders", "product_key", NOT_NULL),
    Check("fact_orders", "product_key", RELATIONSHIPS, ("dim_products", "product_key")),
    Check("fact_orders", "total_amount", NOT_NULL),
)


def get_mart_checks(
    check_name: str | None = None, model: str | None = None
) -> list[Check]:
    """Return the mart checks, optionally filtered by check name, model or both."""
    return [
        check
        for check in MART_CHECKS
        if check_name in (None, check.name) and model in (None, check.model)
    ]


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of ``column``, with its row count as ``n_records``."""
    counts = df.groupBy(column).agg(F.sum(_row_weight(df)).alias("n_records"))
    return counts.filter(F.isnotnull(column) & (F.col("n_records") > 1))


def find_null_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, naming the null column in ``column_name``."""
    names = [F.when(F.isnull(name), name) for name in columns]
    failed = df.filter(F.coalesce(*names).isNotNull())
    return failed.withColumn("column_name", F.explode(F.array(*names))).dropna(
        subset="column_name"
    )


def find_orphan_rows(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return rows whose non-null ``column`` has no match in ``parent_column`` of ``parent``."""
    parent_keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return lookup_join(df.filter(F.isnotnull(column)), parent_keys, column, "left_anti")


def run_checks(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check] = MART_CHECKS,
    groups: DataFrame | None = None,
    count_values: bool = False,
) -> DataFrame:
    """Run the checks and return one row for each, with ``model_rows``, ``failures`` and ``passed``.

    ``failures`` counts duplicated values for uniqueness checks and failing rows for the others.
    ``groups`` is an optional table of grouping keys whose columns also exist in the models. Each
    group is checked separately, even if a model has no rows in it. ``count_values`` adds
    ``distinct_values`` for each column with a uniqueness check, at no extra cost.

    All checks share one scan of each model and one shuffle. No join is needed, because all three
    check types can be evaluated from a column's per-value row counts.
    """
    if groups is None:
        groups = models[checks[0].model].sparkSession.range(1, numPartitions=1).select()
    group_columns = groups.columns
    targets = _group_checks_by_target(checks)
    row_count = F.col("rows")
    has_value = F.isnotnull("value")
    metrics = (
        _unpivot_check_values(models, targets, groups)
        .groupBy(*group_columns, "subject", "value")
        .agg(F.sum("rows").alias("rows"), F.bool_or("in_parent").alias("in_parent"))
        .groupBy(*group_columns, "subject")
        .agg(
            F.sum(row_count).alias("model_rows"),
            F.count_if(has_value & (row_count > 0)).alias("distinct_values"),
            F.count_if(has_value & (row_count > 1)).alias(UNIQUE),
            F.sum(F.when(has_value, 0).otherwise(row_count)).alias(NOT_NULL),
            F.sum(
                F.when(has_value & ~F.col("in_parent"), row_count).otherwise(0)
            ).alias(RELATIONSHIPS),
        )
    )

    def get_for_target(values: list) -> Column:
        return F.get(F.lit(values), "subject")

    failures = F.coalesce(
        *(F.when(F.col("check_name") == name, F.col(name)) for name in _KINDS)
    )
    check_names = get_for_target([target.names for target in targets])
    distinct_count = F.when(F.col("check_name") == UNIQUE, F.col("distinct_values"))
    return metrics.withColumn("check_name", F.explode(check_names)).select(
        *group_columns,
        get_for_target([target.model for target in targets]).alias("model"),
        get_for_target([target.column for target in targets]).alias("column_name"),
        "check_name",
        "model_rows",
        failures.alias("failures"),
        (failures == 0).alias("passed"),
        *([distinct_count.alias("distinct_values")] if count_values else []),
    )


def failed_checks(report: DataFrame) -> list[str]:
    """Describe the failed checks of a :func:`run_checks` report. Empty if the suite passed."""
    failed = (
        report.filter(~F.col("passed")).select(*CHECK_COLUMNS, "failures").collect()
    )
    return sorted(
        f"{model}.{column} {name}: {count}" for model, column, name, count in failed
    )


def enforce_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> None:
    """Raise :class:`FailedChecksError` unless the models pass all ``checks``."""
    failure_messages = failed_checks(run_checks(models, checks))
    if failure_messages:
        raise FailedChecksError("; ".join(failure_messages))


def _row_weight(df: DataFrame) -> Column:
    return F.col(COPIES) if COPIES in df.columns else F.lit(1)


@dataclass
class _CheckTarget:
    """A column to validate, with its check names and the parent for any relationship check."""

    model: str
    column: str
    parent: tuple[str, str] | None
    names: list[str]


def _group_checks_by_target(checks: Sequence[Check]) -> list[_CheckTarget]:
    parents = {
        (check.model, check.column): check.parent for check in checks if check.parent
    }
    names_by_target: dict[tuple, list[str]] = {}
    for check in checks:
        parent = check.parent or parents.get((check.model, check.column))
        names_by_target.setdefault((check.model, check.column, parent), []).append(
            check.name
        )
    return [
        _CheckTarget(*target, check_names)
        for target, check_names in names_by_target.items()
    ]


def _unpivot_check_values(
    models: Mapping[str, DataFrame], targets: list[_CheckTarget], groups: DataFrame
) -> DataFrame:
    """Unpivot target and parent columns into ``subject`` (target index), ``value`` and ``rows``."""
    group_columns = groups.columns
    cells: dict[str, list[Column]] = {}

    def add_cell(model: str, target_index: int, value: Column, in_parent: bool) -> None:
        weight = F.lit(0) if in_parent else _row_weight(models[model])
        cell = F.struct(
            F.lit(target_index).alias("subject"),
            value.cast("string").alias("value"),
            weight.cast("bigint").alias("rows"),
            F.lit(in_parent).alias("in_parent"),
        )
        cells.setdefault(model, []).append(cell)

    for target_index, target in enumerate(targets):
        value = F.col(target.column)
        if target.names == [NOT_NULL]:
            # Only nulls matter, so map other values to a constant to combine them before shuffling.
            value = F.when(value.isNotNull(), "")
        add_cell(target.model, target_index, value, in_parent=False)
        if target.parent:
            parent_model, parent_column = target.parent
            add_cell(parent_model, target_index, F.col(parent_column), in_parent=True)

    # Add a zero-weight placeholder for each target so that empty models still produce results.
    placeholders = groups.select(
        *group_columns,
        F.explode(F.sequence(F.lit(0), F.lit(len(targets) - 1))).alias("subject"),
        F.lit(0).cast("bigint").alias("rows"),
    )
    unpivoted = (
        models[model].select(*group_columns, F.inline(F.array(*structs)))
        for model, structs in cells.items()
    )
    return union_all([*unpivoted, placeholders], fill_missing=True)
