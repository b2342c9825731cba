"""Test corpus builders and reference implementations of steps shared by several operators."""

from collections.abc import Callable, Collection, Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.runtime import create_local_dataframe

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key text_hash words Keep slice count position line fingerprint component_id class_id place "
    "bucket queue tokens ids draw label verdict score spans row distance n_tokens block number"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, schema).coalesce(3)
    )


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def label_connected_components(
    ids: Collection[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using graph traversal."""
    labels: dict[int, int] = {}
    for root in sorted(ids):
        frontier = [] if root in labels else [root]
        labels.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            unvisited_neighbours = [
                other for other in ids if other not in labels and has_edge(node, other)
            ]
            labels |= dict.fromkeys(unvisited_neighbours, root)
            frontier += unvisited_neighbours
    return labels
