"""Format conversations of typed parts as training text, with a loss mask and attachments.

Turns are shuffled once and streamed in order through a visitor. Nearly every conversation produces
one row. A very long one is first ranked with a distributed sort and then split into segments of
whole turns, so no single row or task has to hold all of it.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.llm.chat_parts import (
    PARTS_SCHEMA,
    Audio,
    Document,
    Image,
    Text,
    TokenCosts,
    parse_parts,
)
from tillstone.llm.chat_template import ChatTemplate
from tillstone.llm.tasks import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    slice_batches,
)
from tillstone.llm.tokenizing import encoder_for, broadcast_tokenizer
from tillstone.operators.joins import lookup_join
from tillstone.operators.ordering import with_running_totals, with_rank
from tillstone.scratch import materialize

MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, parts {PARTS_SCHEMA}"
SEGMENTS_SCHEMA = (
    "conv_id bigint, segment struct<block: bigint, part: int>, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, "
    "attachments array<struct<type: string, uri: string, position: bigint, tokens: bigint>>, "
    "expanded_tokens bigint, is_whole boolean"
)
DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_attachments bigint, expanded_tokens bigint"
)

_ROWS_PER_BATCH = 1024
_CHARS_PER_BATCH = 2 * 1024**2


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text message."""
    return F.array(
        F.struct(F.lit("text").alias("type"), F.make_valid_utf8(text).alias("text"))
    )


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    *,
    trained_roles: Collection[str] = ("assistant",),
    segment_turns: int = 1024,
    segment_chars: int = 1024**2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format ``messages`` as text. Fields match ``MESSAGES_SCHEMA`` by name and may be omitted.

    Each output row has the formatted ``text``, the ``loss_spans`` covering text written by the
    ``trained_roles``, and ``attachments`` in placeholder order. Offsets are in code points.
    ``expanded_tokens`` is the sum of the text tokens, one token per marker, and the attachments'
    token costs. Concatenating rows in ``segment`` order gives the full conversation. A new segment
    starts every ``segment_turns`` messages, regardless of their turn numbers, and after a turn that
    reaches ``segment_chars``. ``is_whole`` is true if the row holds the entire conversation.

    Messages are ordered by turn (nulls last), then by role and parts. Duplicate rows are kept as
    repeated turns. Null roles, parts and texts are treated as empty, and long messages are never
    split. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty
    input returns no rows.
    """
    if segment_turns < 1 or segment_chars < 1:
        raise ValueError("A segment must have room for a turn and a character")
    role = F.coalesce(F.make_valid_utf8("role"), F.lit(""))
    turns = messages.to(StructType.fromDDL(MESSAGES_SCHEMA)).withColumn("role", role)
    sort_keys = [F.asc_nulls_last("turn"), F.col("role"), F.col("parts")]
    sorted_turns = (
        _assign_blocks(turns, sort_keys, segment_turns)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", *sort_keys)
    )
    new_segment = partial(_SegmentBuilder, template, costs, frozenset(trained_roles))
    tokenizer = broadcast_tokenizer(messages.sparkSession, tokenizer_path)
    return map_batches(
        sorted_turns,
        partial(_format_batches, new_segment, segment_chars, tokenizer),
        SEGMENTS_SCHEMA,
    )


def digest_conversations(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute digests to validate against the source.

    ``turns_sha256`` covers each turn's role and content, each followed by a line feed, and
    ``loss_sha256`` covers the unescaped text under the loss mask. Single-segment conversations are
    hashed without a shuffle. SHA-256 is sequential, so the segments of any other conversation are
    streamed in order through one task.
    """
    partial_schema = (
        f"digest struct<{DIGESTS_SCHEMA}>, unread struct<{SEGMENTS_SCHEMA}>"
    )
    first_pass = materialize(
        map_batches(
            segments, partial(_digest_single_segments, template), partial_schema
        )
    )
    digests, pending = (
        first_pass.filter(F.isnotnull(name)).select(f"{name}.*")
        for name in first_pass.columns
    )
    sorted_segments = pending.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return digests.union(
        map_batches(sorted_segments, partial(_digest_batches, template), DIGESTS_SCHEMA)
    )


def _assign_blocks(
    turns: DataFrame, sort_keys: list[Column], block_rows: int
) -> DataFrame:
    """Add a ``block`` index per ``block_rows`` turns, or null if the conversation fits in one."""
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_convs = materialize(turn_counts.filter(F.col("count") > block_rows))
    unsplit_turns = turns.withColumn("block", F.lit(None).cast("bigint"))
    if long_convs.isEmpty():
        return unsplit_turns
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    offsets = with_running_totals(
        long_convs, [F.col("long_id")], {"others": F.col("count")}
    )
    # Duplicate rows can go in any order, so salt the sort with the source partition id to limit skew.
    long_conv_turns = lookup_join(turns, offsets, join_condition, "inner").withColumn(
        "origin", F.spark_partition_id()
    )
    ranked = with_rank(
        long_conv_turns, [F.col("conv_id"), *sort_keys, F.col("origin")], "rank"
    )
    block = F.floor((F.col("rank") - F.col("others_before")) / block_rows)
    split_turns = ranked.select(*turns.columns, block.alias("block"))
    return lookup_join(unsplit_turns, long_convs, join_condition, "left_anti").union(
        split_turns
    )


class _SegmentBuilder:
    """Visitor that flattens the parts of consecutive turns into one output row."""

    def __init__(
        self,
        template: ChatTemplate,
        costs: TokenCosts,
        trained_roles: frozenset[str],
        key: tuple,
    ) -> None:
        self._template = template
        self._costs = costs
        self._trained_roles = trained_roles
        self._is_trained = False
        self.conv_id, *self.number = key
        self.is_whole = False
        self.turns = self.chars = self.markers = 0
        self.pieces: list[str] = []
        self.plain_texts: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []

    def add_turn(self, role: str, parts: list[dict | None] | None) -> None:
        if not self.turns:
            self._write_marker(self._template.begin)
        if role in self._template.turns:
            opening, closing = self._template.turns[role]
        else:
            role_prefix, opening, closing = self._template.other_role
            self._write_marker(role_prefix)
            self._write_text(role)
        self._write_marker(opening)
        self._is_trained = role in self._trained_roles
        for part in parse_parts(parts):
            part.accept(self)
        self._write_marker(closing)
        self.turns += 1

    def visit_text(self, part: Text) -> None:
        start = self.chars
        self._write_text(part.text)
        if self._is_trained and part.text:
            self.loss_spans.append((start, self.chars))

    def visit_image(self, part: Image) -> None:
        self._attach("image", part.uri, self._costs.of_image(part))

    def visit_audio(self, part: Audio) -> None:
        self._attach("audio", part.uri, self._costs.of_audio(part))

    def visit_document(self, part: Document) -> None:
        self._attach("document", part.uri, self._costs.of_document(part))

    def _attach(self, part_type: str, uri: str | None, tokens: int) -> None:
        self.attachments.append((part_type, uri, self.chars, tokens))
        self._write(self._template.placeholders[part_type])

    def _write_marker(self, marker: str) -> None:
        self.markers += 1
        self._write(marker)

    def _write_text(self, text: str) -> None:
        self.plain_texts.append(self._template.escape(text))
        self._write(self.plain_texts[-1])

    def _write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.chars += len(piece)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _iter_segments(
    new_segment: partial, max_chars: int, batches: Batches
) -> Iterator[_SegmentBuilder]:
    for (conv_id, block), messages in groupby(
        _iter_rows(batches), itemgetter("conv_id", "block")
    ):
        segment = new_segment((conv_id, block, 0))
        for message in messages:
            if segment.chars >= max_chars:
                yield segment
                segment = new_segment((conv_id, block, segment.number[1] + 1))
            segment.add_turn(message["role"], message["parts"])
        segment.is_whole = segment.number == [None, 0]
        yield segment


def _format_batches(
    new_segment: partial, max_chars: int, tokenizer: Broadcast, batches: Batches
) -> Iterator[Columns]:
    buffer, buffered_chars = [], 0
    for segment in _iter_segments(new_segment, max_chars, batches):
        buffer.append(segment)
        buffered_chars += segment.chars
        if buffered_chars >= _CHARS_PER_BATCH:
            yield _segments_to_columns(buffer, tokenizer)
            buffer, buffered_chars = [], 0
    if buffer:
        yield _segments_to_columns(buffer, tokenizer)


def _segments_to_columns(
    segments: list[_SegmentBuilder], tokenizer: Broadcast
) -> Columns:
    texts = pa.array(
        [text for row in segments for text in row.plain_texts], pa.large_string()
    )
    token_offsets = lengths_to_offsets(encoder_for(tokenizer.value).count(texts))
    segment_offsets = token_offsets[
        lengths_to_offsets([len(row.plain_texts) for row in segments])
    ]
    non_text_tokens = [
        row.markers + sum(attachment[-1] for attachment in row.attachments)
        for row in segments
    ]
    return {
        "conv_id": [row.conv_id for row in segments],
        "segment": [tuple(row.number) for row in segments],
        "n_turns": [row.turns for row in segments],
        "text": ["".join(row.pieces) for row in segments],
        "loss_spans": [row.loss_spans for row in segments],
        "attachments": [row.attachments for row in segments],
        "expanded_tokens": segment_offsets[1:] - segment_offsets[:-1] + non_text_tokens,
        "is_whole": [row.is_whole for row in segments],
    }


def _digest_single_segments(
    template: ChatTemplate, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        rows = batch.to_pylist()
        digests = [
            (
                _parse_and_digest(template, row["conv_id"], [row])
                if row["is_whole"]
                else None
            )
            for row in rows
        ]
        yield {
            "digest": digests,
            "unread": [None if row["is_whole"] else row for row in rows],
        }


def _digest_batches(template: ChatTemplate, batches: Batches) -> Iterator[Columns]:
    conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
    digests = (
        _parse_and_digest(template, *conversation) for conversation in conversations
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _parse_and_digest(
    template: ChatTemplate, conv_id: int | None, segments: Iterable[dict]
) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    count_columns = (
        "n_turns",
        "loss_chars",
        "formatted_chars",
        "n_attachments",
        "expanded_tokens",
    )
    counts = dict.fromkeys(count_columns, 0)
    for segment in segments:
        for role, content in template.read_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = template.unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(segment["text"])
        counts["n_attachments"] += len(segment["attachments"])
        counts["expanded_tokens"] += segment["expanded_tokens"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | counts | digests
