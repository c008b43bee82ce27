"""Format conversations as training examples, one per assistant turn, and parse them back.

The chat template renders a turn as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings in a role or text,
from this or other common templates, are escaped by inserting a backslash after their first character. If there are
already backslashes at that position, one more is added, so escaping is always reversible. Other text is unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    isnull,
    least,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from airloom.llm.columns import prefix_scan, sanitize_text
from airloom.session import get_partition_count

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
CONTROL_STRINGS = (
    START,
    SEPARATOR,
    END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)
ASSISTANT = "assistant"

_EXAMPLES_PER_PART = 16


def _control_start_pattern(backslash_pattern: str) -> str:
    """Build a regex matching the first character of any control string with ``backslash_pattern`` right after it."""
    return "|".join(
        f"{re.escape(token[0])}(?={backslash_pattern}{re.escape(token[1:])})"
        for token in CONTROL_STRINGS
    )


def escape(text: Column) -> Column:
    """Escape all control strings in the text."""
    return regexp_replace(text, _control_start_pattern(r"\\*+"), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to recover the original text."""
    return regexp_replace(text, "(" + _control_start_pattern(r"\\++") + r")\\", "$1")


def build_prefix_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant turn, with all earlier turns as context and only that reply as the target.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, and ignores other columns. Returns ``conv_id``, the
    example's ``n_turns`` and ``text``, the loss mask ``[loss_start, loss_end)`` as zero-based code point offsets,
    and ``is_whole``, which is true if the example contains every turn. With ``keep_unanswered``, a conversation that
    does not end with a reply gets an extra, complete example with an empty mask, so that no turn is dropped.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows count as separate turns. A null
    role or text is treated as empty, and rows with a null ID form one conversation. There is no truncation, so a
    conversation must fit in one row, as must its last example. Long conversations are split across tasks.
    """
    turn_struct = struct(
        isnull("turn"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    rendered = transform(
        sort_array(collect_list(turn_struct)),
        lambda turn: concat(
            lit(START), escape(turn.role), lit(SEPARATOR), escape(turn.text), lit(END)
        ),
    )
    conversations = turns.groupBy("conv_id").agg(rendered.alias("turns"))
    targets = conversations.select(
        "conv_id",
        array_join("turns", "").alias("transcript"),
        explode(array(_target_spans(col("turns"), keep_unanswered))).alias("targets"),
    )
    is_long = size("targets") > _EXAMPLES_PER_PART
    # Output size is quadratic in the number of turns, so shuffle only the transcript, at most n_partitions times.
    n_partitions = get_partition_count(turns.sparkSession)
    n_salts = least(ceil(size("targets") / _EXAMPLES_PER_PART), lit(n_partitions))
    salted = (
        targets.filter(is_long)
        .withColumn("part", explode(sequence(lit(0), n_salts - 1)))
        .withColumn(
            "targets", F.filter("targets", lambda _, i: i % n_salts == col("part"))
        )
        .repartition(n_partitions, "conv_id", "part")
        .drop("part")
    )
    examples = (
        targets.filter(~is_long)
        .unionByName(salted)
        .select("conv_id", "transcript", inline("targets"))
    )
    text = left("transcript", "end").alias("text")
    return examples.select(
        "conv_id", "n_turns", text, "loss_start", "loss_end", "is_whole"
    )


def _target_spans(turns: Column, keep_unanswered: bool) -> Column:
    """Compute the transcript end offset and loss mask span for each example in a conversation."""
    header = START + ASSISTANT + SEPARATOR

    def build_span(end: Column, i: Column) -> Column:
        is_reply = turns[i].startswith(header)
        is_whole = i == size(turns) - 1
        fields = {
            "n_turns": (i + 1).cast("long"),
            "end": end,
            "loss_start": when(
                is_reply, end - length(turns[i]) + len(header)
            ).otherwise(end),
            "loss_end": when(is_reply, end - len(END)).otherwise(end),
            "is_whole": is_whole,
        }
        span = struct(*[value.alias(name) for name, value in fields.items()])
        return when(is_reply | (is_whole & lit(keep_unanswered)), span)

    end_offsets = prefix_scan(transform(turns, lambda turn: length(turn)))
    return F.filter(transform(end_offsets, build_span), lambda span: span.isNotNull())


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of turns with unescaped ``role`` and ``text``."""
    bodies = F.filter(
        split(text, f"{re.escape(START)}|{re.escape(END)}"), lambda body: body != ""
    )
    return transform(
        transform(bodies, lambda body: split(body, re.escape(SEPARATOR))),
        lambda parts: struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        ),
    )


def extract_target_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums to verify that turns round-trip and each reply is trained on exactly once.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. It and ``n_turns`` are null
    if no example contains the full conversation. ``loss_chars`` and ``loss_sha256`` cover all target text.
    """
    turns = when(col("is_whole"), parse_turns(col("text")))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    target_text = array_join(sort_array(collect_list("reply")).text, "")
    reply = struct("n_turns", extract_target_text().alias("text"))
    return (
        examples.select(
            "conv_id",
            turns.alias("turns"),
            reply.alias("reply"),
            length("text").alias("chars"),
        )
        .groupBy("conv_id")
        .agg(
            F.max(array_size("turns")).cast("long").alias("n_turns"),
            F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
            F.sum(length("reply.text")).alias("loss_chars"),
            sha2(target_text, 256).alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"),
        )
    )
