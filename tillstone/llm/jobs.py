"""Jobs that run each operator on a data directory and summarise its output for easy comparison.

The directory contains the Parquet tables ``documents``, ``benchmark``, ``embeddings`` and
``conversations``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.llm import (
    chat,
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    packing,
    personal_data,
    secret_scan,
    simhash,
    token_counts,
)
from tillstone.llm.documents import doc_id
from tillstone.llm.spans import summarise_spans
from tillstone.llm.tasks import repartition_for_parallelism
from tillstone.operators.joins import lookup_join
from tillstone.sources.tables import get_table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioned for compute-heavy processing."""
    return repartition_for_parallelism(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token windows and return the pieces with their checksums."""
    return with_checksums(packing.pack_documents(read_documents(spark, data_dir))).drop(
        "ids"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids, keeping ``ids`` as the last column."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", checksum, *position_cols, "source", "ids"
    )


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after masking personal data and secrets."""
    rules = (*personal_data.RULES, *secret_scan.RULES)
    masked = token_counts.mask_matches(read_documents(spark, data_dir), rules)
    return masked.select(
        "doc_id",
        F.col("tokens_before").alias("n_tokens"),
        F.col("n_tokens").alias("n_tokens_masked"),
        "n_edits",
        "chars_reencoded",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = language_id.identify_languages(
        docs, language_id.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations with plain ``text`` turns, then compute digests from the output."""
    messages = turns.withColumn("parts", chat.text_parts(F.col("text")))
    return chat.digest_conversations(chat.format_conversations(messages))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.95 and flag one per cluster to keep."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and hash each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    with_line_counts = docs.withColumn("n_lines", (newline_count + 1).cast("bigint"))
    deduped = line_dedup.apply_bitmaps(
        with_line_counts, line_dedup.build_keep_bitmaps(docs), count_as="n_dropped"
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets: credentials in known formats and random-looking tokens."""
    detections = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return detections.select(
        "doc_id", *summarise_spans(F.col("spans"), secret_scan.BASE_KINDS)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data, as detected by rules and learned context patterns."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return detections.select(
        "doc_id", *summarise_spans(F.col("spans"), personal_data.BASE_KINDS)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a SimHash Hamming distance of at most two."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of matching benchmark items and its closest match.

    Rows with the same id, including null, get the same result.
    """
    docs = read_documents(spark, data_dir)
    matches = decontamination.find_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    leaks = matches.groupBy(F.col("doc_id").alias("leaked_id")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(F.struct("distance", "item_id")).alias("closest"),
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("leaked_id"))
    return lookup_join(docs.select(doc_id()), leaks, join_condition).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.col("closest.item_id").alias("closest_item"),
        F.col("closest.distance").alias("word_edits"),
    )
