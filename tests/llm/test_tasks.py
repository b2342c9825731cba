import pytest
from pyspark import SparkContext

from tests.llm.corpus import make_documents_from_texts
from tillstone.llm.tasks import repartition_for_parallelism

TEXTS = [None, "", *(f"text {number % 50}" for number in range(200))]


@pytest.fixture(autouse=True)
def eight_cores(monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)


def write_and_read_documents(spark, data_dir, texts, files):
    make_documents_from_texts(spark, texts).repartition(files).write.parquet(
        str(data_dir / "documents")
    )
    return spark.read.parquet(str(data_dir / "documents"))


def test_repartitions_single_row_group_and_preserves_rows(spark, tmp_path):
    docs_df = write_and_read_documents(spark, tmp_path, TEXTS, files=1)
    repartitioned_df = repartition_for_parallelism(docs_df)
    assert len(repartitioned_df.inputFiles()) == 8
    assert sorted(repartitioned_df.collect()) == sorted(docs_df.collect())


@pytest.mark.parametrize("texts, files", [(TEXTS, 2), ([], 1)])
def test_skips_repartition_when_table_has_enough_files_or_is_empty(
    spark, tmp_path, texts, files
):
    docs_df = write_and_read_documents(spark, tmp_path, texts, files)
    assert repartition_for_parallelism(docs_df) is docs_df
