import re

from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql,
    capture_executed_plans,
    sort_rows,
    collect_sorted_rows,
)
from tests.llm.corpus import make_documents_df, make_documents_from_texts
from tillstone.llm import jobs
from tillstone.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tillstone.sql import get_job_statement

FOOTER = "All rights reserved."


def run_line_dedup(docs):
    return collect_sorted_rows(
        apply_bitmaps(docs, build_keep_bitmaps(docs), "lost").select(
            "doc_id", "text", "lost"
        )
    )


def test_line_dedup_matches_reference_sql(spark, medium_dir):
    job = jobs.deduplicated_lines
    assert_matches_sql(job(spark, medium_dir), medium_dir, get_job_statement(job))


def test_duplicate_line_matching_rules(spark):
    short_line = "é" * 19
    two_doc_line = "only in two documents here"
    accented_line = "élan is not lower-cased"
    texts = [
        f"{short_line}\n \t{FOOTER.upper()}\r\n{two_doc_line}\n{two_doc_line}\n{accented_line}",
        f"{FOOTER}\n{short_line}\n{two_doc_line}\n{accented_line}\n{FOOTER}\n",
        FOOTER,
        f"{FOOTER}\n{short_line}\n{accented_line.upper()}\n{FOOTER}",
        f"\xa0{FOOTER}",
    ]
    assert run_line_dedup(make_documents_from_texts(spark, texts)) == [
        (0, f"{short_line}\n{two_doc_line}\n{two_doc_line}\n{accented_line}", 1),
        (1, f"{short_line}\n{two_doc_line}\n{accented_line}\n", 2),
        (2, "", 1),
        (3, texts[3], 0),
        (4, texts[4], 0),
    ]


def test_handles_edge_case_rows(spark):
    single_doc_line = "a line that one document repeats"
    rows = [
        (1, None),
        (2, ""),
        (None, FOOTER),
        (3, FOOTER),
        (3, FOOTER),
        (3, f"x\n{FOOTER}"),
    ]
    rows += [(4, FOOTER), (5, FOOTER), *[(6, single_doc_line)] * 3]
    assert run_line_dedup(make_documents_df(spark, rows)) == sort_rows(
        [
            (1, None, 0),
            (2, "", 0),
            (None, FOOTER, 0),
            (3, "", 1),
            (3, "", 1),
            (3, "x", 1),
        ]
        + [(4, "", 1), (5, FOOTER, 0), *[(6, single_doc_line, 0)] * 3]
    )
    assert run_line_dedup(make_documents_df(spark, [])) == []


def test_bitmaps_store_only_words_with_a_dropped_line(spark):
    lines = [f"line {n}" for n in range(200_000)]
    for position in (1, 63, 150_016):
        lines[position] = FOOTER
    docs = make_documents_from_texts(spark, ["\n".join(lines), FOOTER, FOOTER])
    bitmaps_df = build_keep_bitmaps(docs)
    assert bitmaps_df.where("doc_id = 0").first().keep == [
        (0, 2**63 - 3),
        (150_016 // 64, -2),
    ]

    deduped_df = apply_bitmaps(docs, bitmaps_df)
    assert deduped_df.where("doc_id = 0").first().text == "\n".join(
        line for line in lines if line != FOOTER
    )
    assert collect_sorted_rows(deduped_df.drop("text")) == collect_sorted_rows(
        docs.drop("text")
    )
    modified_df = docs.withColumn("text", F.lit("new\ntext"))
    assert collect_sorted_rows(
        apply_bitmaps(modified_df, bitmaps_df)
    ) == collect_sorted_rows(modified_df)


def test_skewed_line_split_across_partitions_is_kept_once(spark):
    docs = make_documents_from_texts(spark, [f"own {n}\n{FOOTER}" for n in range(3000)])
    expected = [(n, f"own {n}", 1) for n in range(2999)] + [
        (2999, f"own 2999\n{FOOTER}", 0)
    ]
    assert run_line_dedup(docs) == sort_rows(expected)


def test_plan_range_partitions_only_hashes_and_has_no_python_udfs(spark, small_dir):
    plans = capture_executed_plans(
        spark, lambda: jobs.deduplicated_lines(spark, small_dir).collect()
    )
    assert not re.search("Python|Pandas|Arrow|RDD", plans)
    range_shuffle_inputs = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: rangepartitioning\(hash_high", plans
    )
    assert range_shuffle_inputs and not any(
        re.search(r"\b(text|line|key)#", columns) for columns in range_shuffle_inputs
    )
