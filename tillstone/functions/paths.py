"""Helpers for extracting metadata from file paths and escaping paths for Spark."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_PREFIX = "batch_id="


def decode_path(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(path.contains("%"), decoded), path)


def extract_encoded_batch_id(uri: Column) -> Column:
    """Return the encoded value of the last ``batch_id=`` partition directory in a file URI, or null."""
    suffix = F.substring_index(uri, f"/{BATCH_PREFIX}", -1)
    has_partition_dir = uri.contains(f"/{BATCH_PREFIX}") & suffix.contains("/")
    return F.when(has_partition_dir, F.substring_index(suffix, "/", 1))


def extract_batch_id(uri: Column) -> Column:
    """Return the decoded batch ID from :func:`extract_encoded_batch_id`.

    The ID is encoded twice: once in the directory name and again in the URI.
    """
    encoded_id = extract_encoded_batch_id(uri)
    return F.when(uri.contains("%"), decode_path(decode_path(encoded_id))).otherwise(
        encoded_id
    )


def file_identity() -> Column:
    """Return the source file's URI, size and modification time as a single string."""
    modified_at = F.unix_millis("_metadata.file_modification_time")
    return F.concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_at)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
