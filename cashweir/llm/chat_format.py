"""Render conversations as training text with a loss mask, validated by round-trip parsing."""

import hashlib
from collections.abc import Collection, Iterator
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
)

from cashweir.llm.chat_grammar import ChatTemplate, Turn, unescape
from cashweir.llm.workers import (
    rows_to_batches,
    batches_to_rows,
    map_batches,
    text_column,
)
from cashweir.operators.joins import broadcast_if_small, null_safe_join
from cashweir.sources.scratch import materialize

PART_ORDER = ("conv_id", "section", "part")
PARTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(PART_ORDER, pa.int64()),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
CHAT_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

# Sentinel section that sorts turns with a null turn number last.
LAST_SECTION = 2**63 - 1


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted conversation ``text``.

    The output is parsed and compared with the input rows. Turns that conflict with the template are escaped until
    they round-trip exactly. ``loss_spans`` holds the code point offsets of the content from ``trained_roles``.

    Each conversation produces one row with ``whole`` set to true, unless it exceeds ``turns_per_part`` turns. Longer
    conversations are rendered across multiple tasks, in parts ordered by ``section`` and ``part``.

    A null role or text is treated as empty. Turns are sorted by turn number (nulls last), role and text, and are not
    deduplicated. Rows with a null ``conv_id`` form a single conversation. Other columns are ignored.
    """
    role = make_valid_utf8(coalesce(col("role").cast("string"), lit("")))
    df = turns_df.select(
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text_column().alias("text"),
    )
    long_conv_ids = materialize(
        df.groupBy("conv_id")
        .count()
        .where(col("count") > turns_per_part)
        .select("conv_id")
    )

    def render_sections(sections_df: DataFrame, whole: bool) -> DataFrame:
        sorted_df = sections_df.repartition("conv_id", "section")
        sorted_df = sorted_df.sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        render_fn = partial(_render_parts, template, trained_roles, turns_per_part)
        parts_df = map_batches(
            sorted_df.select("conv_id", "section", "role", "text"),
            render_fn,
            PARTS_SCHEMA,
        )
        return parts_df.withColumn("whole", lit(whole))

    df = df.withColumn("section", lit(0))
    if long_conv_ids.isEmpty():
        return render_sections(df, whole=True)
    long_conv_ids = broadcast_if_small(long_conv_ids)
    short_df, long_df = (
        null_safe_join(df, long_conv_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    section = coalesce(floor(col("turn") / turns_per_part), lit(LAST_SECTION))
    return render_sections(short_df, whole=True).union(
        render_sections(long_df.withColumn("section", section), whole=False)
    )


def audit_formatted_chats(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Audit the output of :func:`format_chats` using only its text and spans, returning one row per conversation.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the unescaped text in the loss spans. Hashing is sequential, so the
    parts of a long conversation are streamed through a single task in order. Unsplit conversations are not shuffled.
    """
    columns = (*PART_ORDER, "text", "loss_spans")
    whole_df = parts_df.where("whole").select(*columns)
    split_df = (
        parts_df.where(~col("whole"))
        .select(*columns)
        .repartition("conv_id")
        .sortWithinPartitions(*PART_ORDER)
    )
    digest_fn = partial(_digest_conversations, template)
    return map_batches(whole_df, digest_fn, CHAT_AUDIT_SCHEMA).union(
        map_batches(split_df, digest_fn, CHAT_AUDIT_SCHEMA)
    )


def _render_parts(
    template: ChatTemplate,
    trained_roles: Collection[str],
    turns_per_part: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    def generate_parts() -> Iterator[tuple]:
        for (conv_id, section), rows in groupby(
            batches_to_rows(batches), itemgetter(0, 1)
        ):
            part_numbers = count()
            while turns := [
                Turn(role, text) for _, _, role, text in islice(rows, turns_per_part)
            ]:
                text, parsed = template.render(turns)
                loss_spans = [
                    span for turn, span in zip(*parsed) if turn.role in trained_roles
                ]
                yield conv_id, section, next(part_numbers), text, loss_spans

    return rows_to_batches(generate_parts(), at_once=256)


def _digest_conversations(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    conversations = groupby(batches_to_rows(batches, at_once=256), itemgetter(0))
    return rows_to_batches(
        (conv_id, *_digest(template, parts)) for conv_id, parts in conversations
    )


def _digest(
    template: ChatTemplate, parts: Iterator[tuple]
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for *_, text, loss_spans in parts:
        turns = template.parse(text).turns
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in loss_spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
