import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_documents_from_texts,
    label_connected_components,
    read_table_rows,
)
from tillstone.llm import jobs, simhash
from tillstone.runtime import create_local_dataframe


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    return label_connected_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def signed(value):
    return value - (value >> 63 << 64)


def test_corpus_groups_match_brute_force(spark, small_dir):
    rows = read_table_rows(small_dir, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in reference_groups(fingerprints, 2).items()
    ]
    assert collect_sorted_rows(jobs.simhash_groups(spark, small_dir)) == sort_rows(
        expected
    )


def test_edge_case_fingerprints_match_reference(spark):
    long_text = " ".join(f"w{n % 5000}" for n in range(70_000))
    texts = [None, "", " \n", "One", "a\x0bB", "a b c d", "É é\xa0x\x1cy z", long_text]
    expected = [
        (doc_id, signed(reference_fingerprint(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            simhash.compute_fingerprints(make_documents_from_texts(spark, texts))
        )
        == expected
    )
    assert expected[3][1] == spark.range(1).select(F.xxhash64(F.lit("one"))).first()[0]


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_grouping_handles_transitive_matches_and_skewed_shards(spark, distance):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(0, distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    # These fingerprints share their upper five bytes, which forces their shards to be split again.
    fingerprints += [
        fingerprints[0] ^ rng.getrandbits(14 + 2 * distance) for _ in range(600)
    ]
    fingerprints_df = create_local_dataframe(
        spark, enumerate(map(signed, fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, distance).select(
        "doc_id", "component_id"
    )
    assert dict(groups_df.collect()) == reference_groups(
        dict(enumerate(fingerprints)), distance
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = "the same few words in a row"
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, text.upper()),
        (5, "other"),
        (None, text),
    ]
    docs_df = make_documents_df(spark, rows)
    groups_df = simhash.find_near_duplicate_groups(docs_df)
    assert collect_sorted_rows(groups_df.drop("fingerprint")) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (4, 3),
        (5, 5),
    ]
    expected_df = make_documents_df(spark, [rows[0], rows[2], *rows[5:]])
    assert collect_sorted_rows(
        simhash.deduplicate_by_group(docs_df, groups_df)
    ) == collect_sorted_rows(expected_df)


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        simhash.find_near_duplicate_groups(make_documents_df(spark, []), max_distance=8)
