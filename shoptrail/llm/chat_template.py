"""Format conversations for training, with a loss mask, and parse them back. Everything runs in the JVM.

A turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed. Text is escaped to prevent
delimiter injection: each sequence of ``<``, any number of backslashes and ``|`` gets one extra backslash. Roles
are URL-encoded. Nothing else is changed, and both encodings are reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    length,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from shoptrail.functions.numbers import floor_div
from shoptrail.llm.chat_layouts import LAYOUTS, Layout, with_turns
from shoptrail.llm.columns import eval_once, cumulative_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def format_conversations(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    positions_per_part: int | None = None,
) -> DataFrame:
    """Build one example per conversation from rows of ``conv_id``, ``position`` and a JSON ``record`` of any layout.

    An example has ``conv_id``, ``part``, the ``formatted`` text, its ``loss_spans`` and ``n_unmapped``, the number
    of records that match no layout. A span is the ``start`` and exclusive ``end`` of an assistant's text, given as
    UTF-8 byte offsets to align with a byte-level tokenizer.

    Each example is a single value, so it is built in one task. For unbounded conversations, set
    ``positions_per_part`` to split them into numbered parts that are spread across tasks; otherwise ``part`` is 0.

    Records are ordered by position, nulls last, with ties broken by their turns. Duplicate rows repeat their turns,
    and rows with a null ``conv_id`` form one conversation. Texts are never truncated, and other columns are ignored.
    """
    position = col("position")
    part = floor_div(position, positions_per_part) if positions_per_part else lit(0)
    sorted_records = sort_array(
        collect_list(struct(position.isNull(), position, "turns"))
    )
    conversations = (
        with_turns(records.select("conv_id", "position", "record"), layouts)
        .withColumn("part", part.cast("long"))
        .groupBy("conv_id", "part")
        .agg(
            flatten(sorted_records["turns"]).alias("turns"),
            count_if(col("layout").isNull()).alias("n_unmapped"),
        )
    )
    example = eval_once(transform("turns", _escape_turn), _build_example).alias(
        "example"
    )
    return conversations.select("*", example).select(
        "conv_id", "part", "example.*", "n_unmapped"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of ``role`` and ``text`` structs."""

    def parse_turn(segment: Column) -> Column:
        header = substring_index(segment, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"),
            _unescape(substr(segment, length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss spans."""

    def slice_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: substring(data, span.start + 1, span.end - span.start),
        )

    return transform(
        eval_once(formatted.cast("binary"), slice_spans),
        lambda text: _unescape(text.cast("string")),
    )


def _escape_turn(turn: Column) -> Column:
    return struct(
        concat(lit(TURN_START), url_encode(turn.role), lit("\n")).alias("head"),
        regexp_replace(turn.text, r"<(\\*+\|)", r"<\\$1").alias("body"),
        (turn.role == TRAINED_ROLE).alias("trained"),
    )


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _build_example(turns: Column) -> Column:
    def loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return when(
            turn.trained,
            struct((end - octet_length(turn.body)).alias("start"), end.alias("end")),
        )

    sizes = transform(
        turns,
        lambda turn: octet_length(turn.head) + octet_length(turn.body) + len(TURN_END),
    )
    formatted_turns = transform(
        turns, lambda turn: concat(turn.head, turn.body, lit(TURN_END))
    )
    return struct(
        array_join(formatted_turns, "").alias("formatted"),
        array_compact(zip_with(turns, cumulative_sums(sizes), loss_span)).alias(
            "loss_spans"
        ),
    )
