"""Format conversations as training texts with a loss mask, and parse those texts back into turns.

Formatting is vectorized over a batch of turns: offsets are computed from the segment lengths, and
each segment type is then scattered into one preallocated Arrow buffer in a single operation.

Oversized conversations are split into parts, so they are formatted in parallel and no task has to
hold an entire one in memory.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_repeat,
    asc_nulls_last,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from forecourt.errors import SetupError
from forecourt.llm.arrays import (
    sizes_to_bounds,
    parent_indices,
    concat_ranges,
    slice_by_size,
)
from forecourt.llm.batches import CHUNK_BYTES, map_groups, to_valid_utf8
from forecourt.llm.texts import Texts
from forecourt.operators.lookup import Lookup
from forecourt.operators.ordering import with_running_totals
from forecourt.storage.scratch import stage

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_SEGMENTS, _CONTENT = 5, 3
_TURN_COLUMNS = ("conv_id", "turn", "role", "text")
# Splits are planned on a text prefix. Full texts are sorted only when a split falls within a tie.
_KEY_CHARACTERS = 64
_DIGESTS = ("turns_sha256", "loss_sha256")
_COUNTS = ("n_turns", "loss_chars", "formatted_chars")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `opening`, role, `separator`, text, `closing`.

    In roles and texts, the `escape` character is doubled and is inserted after the first character
    of any control string. This prevents text from injecting a turn, even if the tokenizer treats
    the control strings as special tokens. The escaping is fully reversible.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    escape: str = "\\"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        suffixes = [control[1:] for control in self.controls]
        if len(self.escape) != 1 or self.escape in "".join(self.controls):
            raise SetupError(
                "The escape must be one character that no control string holds"
            )
        if not all(suffixes) or first_chars & set("".join(suffixes)):
            raise SetupError(
                "A control string needs a first character that none has further in"
            )
        if any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise SetupError("No control string may start with another")

    @property
    def controls(self) -> tuple[str, str, str]:
        """The control strings that delimit a formatted turn."""
        return self.opening, self.separator, self.closing


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows as (`conv_id`, `part`, `text`, `loss_spans`).

    Each span holds the `start` and `end` UTF-8 byte offsets of a trained role's content in `text`.

    A conversation of up to `part_bytes` before escaping produces one row with a null `part`. Longer
    ones are split at turn boundaries into rows of about that size. Concatenating their texts in
    `part` order gives the full conversation. Individual turns are never split or truncated.

    Every input row is a turn, including duplicates. Turns are ordered by number (nulls last), then
    by role and text. A null role or text is treated as empty. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    if part_bytes < 1:
        raise SetupError("part_bytes must be positive")
    text_cols = [
        coalesce(to_valid_utf8(name), lit("")).alias(name) for name in ("role", "text")
    ]
    # Wrap the ID in a struct to make the join key null-safe.
    df = turns.select("conv_id", "turn", *text_cols, struct("conv_id").alias("key"))
    control_bytes = len("".join(template.controls).encode())
    df = df.withColumn(
        "bytes", octet_length("role") + octet_length("text") + control_bytes
    )
    sizes = df.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    oversized = Lookup.of(sizes.where(col("bytes") > part_bytes).select("key"))

    unsplit_df = oversized.join_to(df, ["key"], "anti").withColumn(
        "part", lit(None).cast("bigint")
    )
    formatted = _format_groups(unsplit_df, "conv_id", template)
    if not oversized.rows:
        return formatted
    split_df = _with_parts(oversized.join_to(df, ["key"], "semi"), part_bytes)
    split_df = split_df.withColumn("name", to_json(struct("conv_id", "part")))
    return formatted.unionByName(_format_groups(split_df, "name", template))


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add `turns` (`role`, `text`) and `loss_texts`, both parsed from `text` and unescaped."""
    opening, separator, closing = map(re.escape, template.controls)

    def unescape(text: Column) -> Column:
        return regexp_replace(text, f"(?s){re.escape(template.escape)}(.)", "$1")

    def parse_turn(raw_turn: Column) -> Column:
        fields = split(raw_turn, f"{separator}|{closing}")
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    def extract_loss_texts(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return substring(text_bytes, span["start"] + 1, span["end"] - span["start"])

        return transform(
            "loss_spans", lambda span: unescape(extract_span(span).cast("string"))
        )

    turns = transform(array_remove(split("text", opening), ""), parse_turn)
    # Bind the text as a lambda argument so it is cast to binary once rather than once per span.
    loss_texts = transform(array(col("text").cast("binary")), extract_loss_texts)[0]
    return formatted.withColumns({"turns": turns, "loss_texts": loss_texts})


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests per formatted conversation, for reconciliation with the source.

    `turns_sha256` covers each turn's role and text, both followed by a newline. `loss_chars` and
    `loss_sha256` cover the text of all loss spans, concatenated without separators. SHA-256 cannot
    be parallelized, so the parsed parts of a split conversation stream through one task in order.
    """

    def hash_if_unsplit(text: Column) -> Column:
        return when(isnull("part"), sha2(text, 256)).otherwise(text)

    newline = lit("\n")
    lines = transform("turns", lambda t: concat(t["role"], newline, t["text"], newline))
    loss_text = array_join("loss_texts", "")
    audits = parse_conversations(formatted, template).select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        hash_if_unsplit(array_join(lines, "")).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        hash_if_unsplit(loss_text).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
    )
    audits = stage(audits)
    unsplit_df = audits.where(isnull("part")).drop("part")
    split_df = audits.where(isnotnull("part")).repartition("conv_id")
    merge_parts = partial(_audit_parts, schema=to_arrow_schema(unsplit_df.schema))
    return unsplit_df.union(
        split_df.sortWithinPartitions("conv_id", "part").mapInArrow(
            merge_parts, unsplit_df.schema
        )
    )


def _with_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a `part` based on its byte offset within the conversation."""
    prefix = substring("text", 1, _KEY_CHARACTERS).alias("start")
    df = df.withColumn(
        "order", struct(isnull("turn").alias("last"), "turn", "role", prefix)
    )
    sizes = df.groupBy("key", "order").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("n")
    )
    cumulative_df = with_running_totals(sizes, ["key"], ["order"], col("bytes"))
    is_split = (col("n") > 1) & (col("before") % part_bytes + col("bytes") > part_bytes)
    plan = cumulative_df.select(
        "key", "order", col("before").alias("offset"), is_split.alias("split")
    )
    offsets, metrics = Lookup.observed(plan, bool_or("split").alias("any_split"))
    df = offsets.join_to(df, ["key", "order"], "inner")
    part = _int_divide(col("offset"), part_bytes).alias("part")
    assigned_df = df.where(~col("split")).select(*_TURN_COLUMNS, part)
    if not metrics["any_split"]:
        return assigned_df
    return assigned_df.unionByName(_break_ties(df.where("split"), part_bytes))


def _break_ties(df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign parts to turns tied on `offset`, ordered by full text with duplicates adjacent."""
    counts_df = df.groupBy("key", "offset", "bytes", *_TURN_COLUMNS).count()
    size, num_copies = col("bytes"), col("count")
    cumulative_df = with_running_totals(
        counts_df, ["key", "offset"], ["text"], size * num_copies
    )
    start = col("offset") + col("before")
    part = col("part")
    first, last = (
        _int_divide(pos, part_bytes) for pos in (start, start + (num_copies - 1) * size)
    )

    def count_copies_before(boundary: Column) -> Column:
        return least(
            greatest(_int_divide(boundary - start + size - 1, size), lit(0)), num_copies
        )

    copies_in_part = count_copies_before((part + 1) * part_bytes) - count_copies_before(
        part * part_bytes
    )
    # Each row can expand into a whole part, so Spark must not coalesce these small partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts_df = cumulative_df.withColumn("part", explode(sequence(first, last))).where(
        copies_in_part > 0
    )
    parts_df = parts_df.repartition(num_partitions, "key", "part")
    exploded_copies = explode(array_repeat(lit(0), copies_in_part.cast("int")))
    return parts_df.withColumn("copy", exploded_copies).select(*_TURN_COLUMNS, "part")


def _int_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _format_groups(df: DataFrame, key: str, template: ChatTemplate) -> DataFrame:
    """Group turns by the `key` column and format each group as one row."""
    id_type = to_arrow_type(df.select("conv_id").schema[0].dataType)
    schema = pa.schema(
        {
            "conv_id": id_type,
            "part": pa.int64(),
            "text": pa.string(),
            "loss_spans": pa.list_(_SPAN_TYPE),
        }
    )
    format_batch = partial(
        _format_turns,
        controls=template.controls,
        escape=template.escape,
        trained=template.trained_roles,
    )
    projected_df = df.select(
        *dict.fromkeys([key, "conv_id", "part", "turn", "role", "text"])
    )
    return map_groups(
        projected_df,
        key,
        [asc_nulls_last("turn"), "role", "text"],
        format_batch,
        schema,
    )


def _audit_parts(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts, digests = Counter(), {name: hashlib.sha256() for name in _DIGESTS}
        for part in parts:
            counts.update({name: part[name] for name in _COUNTS})
            for name, digest in digests.items():
                digest.update(part[name].encode())
        hex_digests = {name: digest.hexdigest() for name, digest in digests.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **hex_digests}], schema
        )


def _format_turns(
    turns: pa.RecordBatch,
    bounds: np.ndarray,
    controls: Sequence[str],
    escape: str,
    trained: Sequence[str],
) -> Iterator[dict]:
    sizes = sum(
        np.diff(Texts.of(turns[name]).offsets[bounds]) for name in ("role", "text")
    )
    for chunk in slice_by_size(
        sizes + np.diff(bounds) * len("".join(controls)), CHUNK_BYTES
    ):
        group_bounds = bounds[chunk.start : chunk.stop + 1]
        rows, group_bounds = (
            turns[group_bounds[0] : group_bounds[-1]],
            group_bounds - group_bounds[0],
        )
        roles, texts = (
            _escape_controls(rows[name], controls, escape) for name in ("role", "text")
        )
        data, offsets = _assemble(
            roles, texts, [control.encode() for control in controls]
        )

        is_trained = pc.is_in(rows["role"], pa.array(trained, rows["role"].type))
        trained_idx = np.flatnonzero(is_trained.to_numpy(zero_copy_only=False))
        text_offsets = offsets[group_bounds * _SEGMENTS]
        content_idx = trained_idx * _SEGMENTS + _CONTENT
        base_offsets = text_offsets[parent_indices(group_bounds)[trained_idx]]
        span_offsets = [
            offsets[content_idx] - base_offsets,
            offsets[content_idx + 1] - base_offsets,
        ]
        spans = pa.StructArray.from_arrays(span_offsets, _SPAN_TYPE.names)
        yield {
            "conv_id": rows["conv_id"].take(group_bounds[:-1]),
            "part": rows["part"].take(group_bounds[:-1]),
            "text": Texts(data, text_offsets).to_arrow(),
            "loss_spans": pa.ListArray.from_arrays(
                np.searchsorted(trained_idx, group_bounds), spans
            ),
        }


def _escape_controls(strings: pa.Array, controls: Sequence[str], escape: str) -> Texts:
    strings = pc.replace_substring(strings, escape, 2 * escape)
    for control in controls:
        strings = pc.replace_substring(
            strings, control, control[0] + escape + control[1:]
        )
    return Texts.of(strings)


def _assemble(
    roles: Texts, texts: Texts, controls: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Write all turns into one buffer and return it with the segment offsets (five per turn)."""
    sizes = np.empty((len(roles.offsets) - 1, _SEGMENTS), np.int64)
    sizes[:, 0::2] = [len(control) for control in controls]
    sizes[:, 1], sizes[:, _CONTENT] = np.diff(roles.offsets), np.diff(texts.offsets)
    offsets = sizes_to_bounds(sizes.ravel())
    starts = offsets[:-1].reshape(sizes.shape)

    data = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    for control, start in zip(controls, starts.T[0::2]):
        data[start[:, None] + np.arange(len(control))] = np.frombuffer(
            control, np.uint8
        )
    for source, segment in ((roles, 1), (texts, _CONTENT)):
        data[concat_ranges(starts[:, segment], sizes[:, segment])] = source.data
    return data, offsets
