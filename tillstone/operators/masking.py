"""PII masking for customers on an erasure list of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import CUSTOMERS
from tillstone.operators.joins import lookup_join

ERASED = "erased"
PERSONAL_COLUMNS = ("first_name", "last_name", "email", "phone_number")


def mask_personal_data(customers: DataFrame, erasure_ids: DataFrame) -> DataFrame:
    """Mask PII columns, including nulls, for customers in ``erasure_ids``, which must be unique."""
    masks = erasure_ids.select(CUSTOMERS.id, F.lit(ERASED).alias("_mask"))
    joined = lookup_join(customers, masks, CUSTOMERS.id)
    masked = joined.withColumns(
        {name: F.coalesce("_mask", name) for name in PERSONAL_COLUMNS}
    )
    return masked.select(customers.columns)


def find_unmasked_rows(customers: DataFrame, erasure_ids: DataFrame) -> DataFrame:
    """Return the rows that :func:`mask_personal_data` would change."""
    is_masked = F.least(*(F.col(name).eqNullSafe(ERASED) for name in PERSONAL_COLUMNS))
    return lookup_join(
        customers.filter(~is_masked), erasure_ids, CUSTOMERS.id, "left_semi"
    )
