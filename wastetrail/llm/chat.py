"""Formatting of conversations as token sequences with a loss mask, for supervised fine-tuning.

A turn is ``<turn>`` role ``<text>`` text ``</turn>``. Role and text are encoded separately, and the
three markers are reserved ids inserted around them, so no token spans a boundary and no content
can produce a marker. Control strings within content are also escaped, which keeps the decoded form
unambiguous too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.llm.batches import (
    limit_arrow_batch_size,
    list_sizes,
    list_values,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
    iter_text_blocks,
    sanitise_text,
)
from wastetrail.llm.tokens import TextEncoder
from wastetrail.operators.joins import join_lookup, with_group_aggregates
from wastetrail.operators.numbering import with_row_numbers
from wastetrail.storage.scratch import materialise, snapshot

MAX_TURNS = 256
MARKERS = ("<turn>", "<text>", "</turn>")

_ESCAPE_PATTERN = r"(?s)\\(.)"
_DIGEST_FIELDS = {
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
    "n_tokens": "long",
    "loss_tokens": "long",
}


@dataclass(frozen=True)
class ChatTemplate:
    """Converts turns to and from token ids. The markers use the three ids after the tokenizer's last."""

    encoder: TextEncoder
    learned_roles: tuple[str, ...] = ("assistant",)

    @property
    def marker_ids(self) -> range:
        return range(self.encoder.id_count, self.encoder.id_count + len(MARKERS))

    def escape(self, texts: pa.Array) -> pa.Array:
        """Double every backslash, then insert one after the first character of each control string."""
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in (*MARKERS, *self.encoder.special_strings):
            if len(control) > 1 and "\\" not in control:
                texts = pc.replace_substring(
                    texts, control, f"{control[0]}\\{control[1:]}"
                )
        return texts

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(_ESCAPE_PATTERN, r"\1", text)

    def assemble(self, conversations: pa.Array) -> pa.Array:
        """Build input_ids and loss_mask for each list of (role, text) turns."""
        turns = conversations.flatten()
        roles, texts = (self._encode(turns.field(name)) for name in ("role", "text"))
        role_sizes = list_sizes(roles)
        text_sizes = list_sizes(texts)
        turn_offsets = sizes_to_offsets(role_sizes + text_sizes + len(MARKERS))
        role_start = turn_offsets[:-1] + 1
        text_end = turn_offsets[1:] - 1
        text_start = text_end - text_sizes

        ids = np.empty(turn_offsets[-1], np.int32)
        ids[concat_ranges(role_start, role_sizes)] = list_values(roles)
        ids[concat_ranges(text_start, text_sizes)] = list_values(texts)
        ids[role_start - 1], ids[text_start - 1], ids[text_end] = self.marker_ids

        loss_roles = pa.array(self.learned_roles, pa.string())
        is_loss_turn = pc.is_in(turns.field("role"), loss_roles).to_numpy(
            zero_copy_only=False
        )
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[text_start[is_loss_turn]] += 1
        mask_deltas[text_end[is_loss_turn]] -= 1
        mask = np.cumsum(mask_deltas, dtype=np.int8).view(bool)

        sizes = np.diff(turn_offsets[sizes_to_offsets(list_sizes(conversations))])
        return to_struct_array(
            input_ids=to_list_array(ids, sizes), loss_mask=to_list_array(mask, sizes)
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including the markers and leaving the content escaped."""
        marker_positions = np.flatnonzero(ids >= self.marker_ids.start)
        return "".join(
            MARKERS[segment[0] - self.marker_ids.start]
            + self.encoder.decode(segment[1:])
            for segment in np.split(ids, marker_positions)[1:]
        )

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into (role, text) turns."""
        pattern = "(.*?)".join(map(re.escape, MARKERS))
        turns = re.findall(pattern, rendered, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def disassemble(self, input_ids: pa.Array) -> pa.ListArray:
        """Decode each example into turns with role, text and ``chars``, the rendered turn's length."""
        ids = list_values(input_ids)
        turn_starts, separators, turn_ends = (
            np.flatnonzero(ids == marker) for marker in self.marker_ids
        )
        roles = self._decode(ids, turn_starts + 1, separators)
        texts = self._decode(ids, separators + 1, turn_ends)
        chars = sum(pc.utf8_length(strings).to_numpy() for strings in (roles, texts))
        turns = to_struct_array(
            role=_unescape(roles),
            text=_unescape(texts),
            chars=chars + len("".join(MARKERS)),
        )
        return _group_by_example(turns, turn_starts, input_ids)

    def learned_texts(self, input_ids: pa.Array, loss_mask: pa.Array) -> pa.Array:
        """Return the concatenated, unescaped text selected by each example's loss mask."""
        mask_edges = np.flatnonzero(
            np.diff(list_values(loss_mask), prepend=False, append=False)
        )
        starts, ends = mask_edges[::2], mask_edges[1::2]
        segments = _unescape(self._decode(list_values(input_ids), starts, ends))
        return pc.binary_join(_group_by_example(segments, starts, input_ids), "")

    def _decode(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        sizes = ends - starts
        return self.encoder.decode_texts(
            to_list_array(ids[concat_ranges(starts, sizes)], sizes)
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            list(map(self.encoder.encode, iter_text_blocks(self.escape(texts))))
        )


def _unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _ESCAPE_PATTERN, r"\1")


def _group_by_example(
    items: pa.Array, positions: np.ndarray, input_ids: pa.Array
) -> pa.ListArray:
    """Group items into one list per example, given their ascending positions in the flattened ids."""
    return to_list_array(
        items,
        np.diff(np.searchsorted(positions, sizes_to_offsets(list_sizes(input_ids)))),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Build examples (conv_id, part, parts, input_ids, loss_mask) from conv_id, turn, role and text.

    The mask covers only the texts of the template's ``learned_roles``. Each conversation becomes
    one example (part 0 of 1), or is split into several parts if it exceeds ``max_turns`` turns. A
    null role or text is treated as empty. Rows are ordered by turn (nulls first), role and text,
    and duplicates are kept. Rows with a null conv_id form one conversation. Other columns are
    ignored, and empty input produces no examples. Texts are never truncated.
    """

    def assemble(conversations: pa.Array) -> pa.Array:
        return template.assemble(conversations)

    limit_arrow_batch_size(turns.sparkSession)
    content_columns = (sanitise_text(name).alias(name) for name in ("role", "text"))
    parts = _split_into_parts(
        turns.select("conv_id", "turn", *content_columns), max_turns
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    keys = ("conv_id", "part", "parts")
    grouped = parts.groupBy(*keys).agg(sorted_turns.alias("turns"))
    example = F.arrow_udf(assemble, "input_ids array<int>, loss_mask array<boolean>")(
        "turns"
    )
    return grouped.select(*keys, example.alias("example")).select(*keys, "example.*")


def _split_into_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``parts``. Only long conversations need row numbers, from a distributed sort."""
    long_conversations = snapshot(
        turns.groupBy("conv_id").count().where(F.col("count") > max_turns)
    )
    short_conv_turns = join_lookup(
        turns, long_conversations, ["conv_id"], "left_anti", null_safe=True
    )
    short_conv_turns = short_conv_turns.selectExpr("*", "0L AS part", "1L AS parts")
    if long_conversations.row_count == 0:
        return short_conv_turns
    long_conv_turns = join_lookup(
        turns, long_conversations, ["conv_id"], "left_semi", null_safe=True
    )
    long_conv_turns = materialise(
        long_conv_turns.withColumn("copy", F.monotonically_increasing_id())
    )
    numbered = with_row_numbers(
        long_conv_turns, ["conv_id", "turn", "role", "text", "copy"], "place"
    )
    bounds = F.min("place").alias("first"), F.max("place").alias("last")
    with_bounds = with_group_aggregates(numbered, ["conv_id"], *bounds)
    part_sql = f"(place - first) DIV {max_turns}"
    parts_sql = f"(last - first) DIV {max_turns} + 1"
    return short_conv_turns.union(
        with_bounds.selectExpr(*turns.columns, part_sql, parts_sql)
    )


def digest_conversations(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode the examples and hash each conversation to verify that the round trip is lossless.

    turns_sha256 covers the role and text of each turn, each followed by a line feed. loss_sha256
    and loss_chars cover the text selected by the mask, and formatted_chars the rendered form. Parts
    are decoded before the shuffle, and single-part conversations are hashed there too. Hashing is
    sequential, so the parts of a longer conversation are streamed through one task in order.
    """

    def decode(input_ids: pa.Array, loss_mask: pa.Array) -> pa.Array:
        return _decode_examples(template, input_ids, loss_mask)

    fields = "n_turns long, transcript string, loss_text string, formatted_chars long, "
    decode_udf = F.arrow_udf(decode, fields + "n_tokens long, loss_tokens long")
    keys = ("conv_id", "part", "parts")
    parts = examples.select(*keys, decode_udf("input_ids", "loss_mask").alias("read"))
    is_single_part = F.col("parts") == 1
    digested = parts.select(*keys, "read.*").withColumns(
        {
            "loss_chars": F.length("loss_text"),
            "turns_sha256": F.when(is_single_part, F.sha2("transcript", 256)),
            "loss_sha256": F.when(is_single_part, F.sha2("loss_text", 256)),
            "transcript": F.when(~is_single_part, F.col("transcript")),
            "loss_text": F.when(~is_single_part, F.col("loss_text")),
        }
    )
    schema = {
        "conv_id": examples.schema["conv_id"].dataType.simpleString(),
        **_DIGEST_FIELDS,
    }
    return (
        digested.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_batches, ", ".join(map(" ".join, schema.items())))
    )


def _decode_examples(
    template: ChatTemplate, input_ids: pa.Array, loss_mask: pa.Array
) -> pa.Array:
    conversations = template.disassemble(input_ids)
    n_turns = list_sizes(conversations)
    n_tokens = list_sizes(input_ids)
    roles, texts, chars = conversations.flatten().flatten()
    lines = pc.binary_join_element_wise(roles, texts, "", "\n")
    return to_struct_array(
        n_turns=n_turns,
        transcript=pc.binary_join(to_list_array(lines, n_turns), ""),
        loss_text=template.learned_texts(input_ids, loss_mask),
        formatted_chars=_segment_sums(chars.to_numpy(), n_turns),
        n_tokens=n_tokens,
        loss_tokens=_segment_sums(list_values(loss_mask), n_tokens),
    )


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    arrow_types = {
        "long": pa.int64(),
        "string": first_batch.schema.field("transcript").type,
    }
    schema = pa.schema(
        [
            first_batch.field("conv_id"),
            *((k, arrow_types[v]) for k, v in _DIGEST_FIELDS.items()),
        ]
    )
    parts = (
        part for batch in chain([first_batch], batches) for part in batch.to_pylist()
    )
    digests = []
    for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
        digests.append({"conv_id": conv_id, **_digest_conversation(conv_parts)})
        if len(digests) == len(first_batch):
            yield pa.RecordBatch.from_pylist(digests, schema)
            digests = []
    yield pa.RecordBatch.from_pylist(digests, schema)


def _digest_conversation(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        name: 0 for name, data_type in _DIGEST_FIELDS.items() if data_type == "long"
    }
    for part in parts:
        if part["parts"] == 1:
            return {name: part[name] for name in _DIGEST_FIELDS}
        turns_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss_text"].encode())
        totals = {name: total + part[name] for name, total in totals.items()}
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
