import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import make_documents_df, read_table_rows
from tillstone.scratch import materialize

EXTRA_COLUMNS = "lang string, source string, n_chars bigint"
FOOTER = "this footer stands under all of the pages"
WORDS = {
    "en": "the of and this that with from have which there their would about other".split(),
    "de": "der die und nicht auch über für durch zwischen können müssen schön".split(),
}


def generate_text(seed, lang="en", words=300):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


def test_each_stage_processes_previous_stage_output(spark, small_dir, tokenizer):
    benchmark_text = read_table_rows(small_dir, "benchmark")[0]["text"]
    texts = {
        n: (generate_text(n, lang), lang) for n, lang in enumerate(["en", "de"] * 5)
    }
    texts |= {
        20: (None, "en"),
        21: ("", None),
        22: ("12345 ?!", "de"),
        **{n: (f"{generate_text(n)}\n{FOOTER}", "en") for n in (30, 31, 32)},
        40: (generate_text(0).upper(), "en"),
        50: (f"{generate_text(50)} {benchmark_text} {generate_text(51)}", "en"),
        60: (generate_text(60, "de", 100_000), None),
        None: (generate_text(70), "en"),
    }
    rows = [
        (n, text, lang, None if n == 1 else "web", None)
        for n, (text, lang) in texts.items()
    ]
    docs = make_documents_df(spark, [*rows, rows[2]], EXTRA_COLUMNS)

    def run_stage(name, input_df):
        output_df = materialize(
            dict(corpus_pipeline.STAGES)[name](spark, input_df, small_dir)
        )
        assert output_df.dtypes == docs.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        return output_df, sorted(row.doc_id for row in dropped_df.collect())

    docs, dropped_ids = run_stage("language_id", docs)
    assert dropped_ids == [20, 21, 22]
    docs, dropped_ids = run_stage("line_dedup", docs)
    assert (
        not dropped_ids and docs.filter(F.col("n_chars") != F.length("text")).isEmpty()
    )
    assert [
        row.doc_id for row in docs.filter(F.col("text").contains(FOOTER)).collect()
    ] == [32]
    docs, dropped_ids = run_stage("simhash_near_dedup", docs)
    assert dropped_ids == [2, 40]
    docs, dropped_ids = run_stage("decontamination", docs)
    assert dropped_ids == [50]

    pieces_df = corpus_pipeline.pack_windows(spark, docs, small_dir)
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == {
        row.doc_id: len(tokenizer.encode(row.text)) + 1 for row in docs.collect()
    }


def test_language_filter_keeps_unlabelled_corpus(spark, small_dir):
    docs = make_documents_df(
        spark, [(1, generate_text(1), None, "web", 0)], EXTRA_COLUMNS
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, small_dir).count() == 1


def test_detects_contamination_after_line_dedup_removes_middle_line(spark, tmp_path):
    item = "\n".join(
        ["one two three four five", generate_text(99, words=30), "six seven eight nine"]
    )
    benchmark_df = spark.createDataFrame(
        [(1, item), (2, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [f"{generate_text(n)} {item} {generate_text(-n - 9)}" for n in range(3)] + [
        "one two three four five"
    ]
    docs = make_documents_df(
        spark,
        [(n, text, "en", "web", 0) for n, text in enumerate(texts)],
        EXTRA_COLUMNS,
    )
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_benchmark_leaks,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert [row.doc_id for row in docs.collect()] == [3]


@pytest.mark.parametrize("size", [0, 3])
def test_pipeline_end_to_end(spark, tmp_path, size):
    rows = [(n, generate_text(n), "en", "web", 0) for n in range(size)]
    make_documents_df(spark, rows, EXTRA_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    empty_benchmark_df = spark.createDataFrame([], "item_id bigint, text string")
    empty_benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in pieces_df.collect()} == set(range(size))


def test_cli_writes_full_windows_and_rejects_existing_output(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    output_dir = str(tmp_path / "windows")
    corpus_pipeline.main([small_dir, output_dir])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([small_dir, output_dir])
    *full_windows, last_window = (
        spark.read.parquet(output_dir).orderBy("sequence_id").collect()
    )
    assert {(row.n_tokens, len(row.ids)) for row in full_windows} == {(1024, 4096)}
    assert last_window.sequence_id == len(full_windows)
