"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables.
All stages but the last preserve the input columns, including extra ones. Each result is
checkpointed to shared storage, so losing an executor never recomputes an earlier stage.
Texts are never truncated, and every stage accepts an empty DataFrame.

To write the padded windows for training: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.llm import decontamination, language_id, line_dedup, packing, simhash
from tillstone.llm.jobs import read_documents, read_table, with_checksums
from tillstone.runtime import build_session
from tillstone.scratch import run_checkpointed_steps
from tillstone.sources.filesystem import HadoopFileSystem


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop low-confidence documents.

    A document is kept if any language has a probability of at least 0.5, regardless of its label.
    Null texts and texts with no letters are dropped. With no training labels, all rows are kept.
    """
    model = language_id.fit(docs)
    return (
        language_id.filter_by_language(docs, model, min_score=0.5)
        if model.languages
        else docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last; update ``n_chars``.

    No rows are dropped. A document that loses all its lines gets empty text; null text stays null.
    """
    deduped_df = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per SimHash group.

    Null and empty texts form one group. Rows with a null id are kept.
    """
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return simhash.deduplicate_by_group(docs, groups)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a ``benchmark`` item, and all rows sharing their id (even null).

    Item fragments left by line deduplication also count as matches. Null and empty texts are kept.
    """
    benchmark_df = decontamination.with_fragments(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(
        docs, decontamination.find_matches(docs, benchmark_df)
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token windows. A null or empty text yields only the EOS token."""
    return with_checksums(packing.pack_documents(docs, window=1024))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed window pieces.

    Pieces contain token ids; :func:`tillstone.llm.packing.assemble_windows` joins and pads them.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_checkpointed_steps(read_documents(spark, sf_dir), steps)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training windows."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the windows, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    if HadoopFileSystem(spark).exists(args.output):
        parser.error(f"{args.output} exists already")
    packing.assemble_windows(run(spark, args.data_dir)).write.parquet(args.output)
    print(f"Wrote {spark.read.parquet(args.output).count()} windows to {args.output}")


if __name__ == "__main__":
    main()
