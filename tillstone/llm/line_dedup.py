"""Remove boilerplate lines using only built-in DataFrame functions.

Lines are reduced to 128-bit hashes, range-partitioned, and sorted by hash, document and position.
The first occurrence in each hash group identifies the document that keeps the line. The output is
a small bitmap per document, so the texts themselves are never sorted, and the result can be stored
and applied later.

Lines frequent enough to skew a partition are salted across many groups, whose first occurrences
are merged afterwards.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.llm.documents import doc_id, unique_column_name
from tillstone.runtime import get_shuffle_partitions
from tillstone.scratch import materialize

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]
_SALTED_KEY_COLUMNS = [*_HASH_COLUMNS, "slice"]
_WORD_BITS = 64
_KEEP_ALL_MASK = -1

# A line is frequent once it fills about a tenth of a partition, estimated as 100 sampled occurrences.
_GROUPS_PER_PARTITION = 10
_SAMPLES_PER_GROUP = 100


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Build bitmaps marking which lines of ``docs`` (``doc_id``, ``text``) to keep.

    Texts are split on line feeds. A line's deduplication key is the line trimmed of ASCII
    whitespace, with A-Z lowercased. A key of at least ``min_chars`` code points that occurs in at
    least ``min_documents`` documents is kept only in the document with the largest id, which
    retains all of its occurrences.

    Returns ``doc_id``, ``text_hash`` and ``keep`` for each document with dropped lines. Bit ``i``
    of the bitmap is set if line ``i`` is kept. The bitmap is stored sparsely as 64-bit words
    (``word``, ``bits``) in ascending order, omitting words in which every line is kept.

    Null and empty texts are unaffected, and there is no limit on lines per text. Rows with the same
    id count as one document, with a bitmap for each distinct text. Rows with a null id are skipped.
    Other columns are ignored, and empty input returns no bitmaps.
    """
    occurrences = materialize(_extract_line_occurrences(docs, min_chars))
    with_stats = _with_group_stats(_salt_frequent_lines(occurrences))
    # Small enough to broadcast: one row per frequent line, and at most ten of those per partition.
    frequent_line_stats = (
        with_stats.filter((F.col("slice") > 0) & F.col("opens_run"))
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.max("keeper").alias("line_keeper"),
            F.sum("documents").alias("line_documents"),
        )
    )
    dropped_lines = with_stats.join(
        F.broadcast(frequent_line_stats), _HASH_COLUMNS, "left"
    ).filter(
        (F.coalesce("line_documents", "documents") >= min_documents)
        & (F.col("doc_id") != F.coalesce("line_keeper", "keeper"))
    )
    return materialize(_encode_sparse_bitmaps(dropped_lines))


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Remove the dropped lines from ``text``, preserving every row and column of ``docs``.

    A text is left unchanged if it is null, has no bitmap, or was modified after its bitmap was
    built. A text whose lines are all dropped becomes empty. If ``count_as`` is set, a column of
    that name is added with the number of dropped lines.
    """
    key_col, hash_col, words_col = (
        unique_column_name(docs, name) for name in ("key", "text_hash", "words")
    )
    join_condition = (F.col("doc_id") == F.col(key_col)) & (
        F.xxhash64("text") == F.col(hash_col)
    )
    renamed = bitmaps.select("doc_id", "text_hash", "keep").toDF(
        key_col, hash_col, words_col
    )
    joined = docs.join(renamed, join_condition, "left").withColumn(
        words_col, _decode_sparse_bitmap(F.col(words_col))
    )

    def should_keep_line(_: Column, position: Column) -> Column:
        word = F.get(words_col, F.floor(position / _WORD_BITS).cast("int"))
        return word.isNull() | (F.bit_get(word, position % _WORD_BITS) == 1)

    filtered_text = F.array_join(
        F.filter(F.split("text", "\n"), should_keep_line), "\n"
    )
    updates = {
        "text": F.when(F.isnull(words_col), F.col("text")).otherwise(filtered_text)
    }
    if count_as:
        zero = F.lit(0).cast("bigint")
        num_dropped = F.aggregate(
            words_col, zero, lambda acc, bits: acc + F.bit_count(F.bitwise_not(bits))
        )
        updates[count_as] = F.coalesce(num_dropped, zero)
    return joined.withColumns(updates).drop(key_col, hash_col, words_col)


def _extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = docs.filter(F.isnotnull("doc_id")).select(
        doc_id(), F.xxhash64("text").alias("text_hash"), "text"
    )
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    long_lines = lines.withColumn(
        "line", F.btrim("line", F.lit(_ASCII_WHITESPACE))
    ).filter(F.length("line") >= min_chars)
    # On pure ASCII, ``lower`` is equivalent to ``translate`` and many times faster.
    key = F.when(F.octet_length("line") == F.length("line"), F.lower("line")).otherwise(
        F.translate("line", ascii_uppercase, ascii_lowercase)
    )
    hashes = [F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS]
    return long_lines.withColumn("key", key).select(
        *hashes, "doc_id", "text_hash", "position"
    )


def _salt_frequent_lines(occurrences: DataFrame) -> DataFrame:
    """Add the salt column ``slice``: derived from ``doc_id`` for frequent lines, and 0 otherwise.

    Sampling only affects partitioning. The final result is the same whichever lines are salted.
    """
    num_groups = (
        get_shuffle_partitions(occurrences.sparkSession) * _GROUPS_PER_PARTITION
    )
    fraction = min(1.0, num_groups * _SAMPLES_PER_GROUP / max(1, occurrences.count()))
    sample_counts = occurrences.sample(fraction, seed=0).groupBy(*_HASH_COLUMNS).count()
    hot_keys = (
        sample_counts.filter(F.col("count") >= _SAMPLES_PER_GROUP)
        .orderBy(F.desc("count"))
        .limit(num_groups)
    )
    salt = F.when(
        F.isnotnull("count"), 1 + F.pmod(F.xxhash64("doc_id"), F.lit(num_groups))
    ).otherwise(0)
    joined = occurrences.join(F.broadcast(materialize(hot_keys)), _HASH_COLUMNS, "left")
    return joined.withColumn("slice", salt).drop("count")


def _with_group_stats(occurrences: DataFrame) -> DataFrame:
    """Add each salted group's largest ``doc_id`` (``keeper``) and distinct count (``documents``)."""
    ordered_window = Window.partitionBy(*_SALTED_KEY_COLUMNS).orderBy(
        F.desc("doc_id"), "position"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_new_document = ~F.col("doc_id").eqNullSafe(F.col("previous"))
    return (
        occurrences.repartitionByRange(*_SALTED_KEY_COLUMNS)
        .withColumn("keeper", F.first("doc_id").over(running_window))
        .withColumn("previous", F.lag("doc_id").over(ordered_window))
        .withColumn(
            "documents",
            F.count_if(is_new_document).over(Window.partitionBy(*_SALTED_KEY_COLUMNS)),
        )
        .withColumn("opens_run", F.isnull("previous"))
    )


def _encode_sparse_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    word_index = F.floor(F.col("position") / _WORD_BITS).cast("int").alias("word")
    bit_mask = F.expr(f"shiftleft(1L, position % {_WORD_BITS})")
    return (
        dropped_lines.groupBy("doc_id", "text_hash", word_index)
        .agg(F.bitwise_not(F.bit_or(bit_mask)).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))
    )


def _decode_sparse_bitmap(bitmap: Column) -> Column:
    """Expand a sparse bitmap into a dense array of words, up to the last stored word."""

    def fill_gap(entry: Column, index: Column) -> Column:
        gap = entry["word"] - F.coalesce(F.get(bitmap, index - 1)["word"] + 1, F.lit(0))
        return F.array_append(
            F.array_repeat(F.lit(_KEEP_ALL_MASK).cast("bigint"), gap), entry["bits"]
        )

    return F.flatten(F.transform(bitmap, fill_gap))
