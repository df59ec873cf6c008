"""Format conversations with a chat template and loss mask, and parse them back into turns.

A turn is ``<|im_start|>ROLE``, a newline, the text, ``<|im_end|>`` and a newline. To prevent
special-token injection, roles are percent-encoded, and in message text a backslash is inserted
after every ``<`` followed by zero or more backslashes and a ``|``. All other text is unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.expressions import null_to_empty
from wardcast.llm.reply_trees import find_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape text so that it never contains ``<|``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Format each path selected by ``reply_trees.find_best_paths`` as one conversation.

    Returns ``conv_id``, ``branch``, ``branch_score``, ``part``, ``n_parts``, ``text`` and
    ``loss_spans``. Each span holds the ``start`` and exclusive ``end`` offsets, in code points, of
    a message from one of the ``loss_roles``. A conversation is a single row (part 0) unless it
    exceeds ``turns_per_part`` turns, in which case it is split into parts so that no task collects
    an unbounded thread. A null role or text is written as an empty string.
    """
    header = F.concat(
        F.lit(TURN_START), F.url_encode(null_to_empty("role")), F.lit("\n")
    )
    turns = find_best_paths(messages, branches).withColumns(
        {
            "part": F.floor(F.col("position") / turns_per_part),
            "n_parts": F.ceil(F.col("n_turns") / turns_per_part),
            "text": F.concat(header, escape(null_to_empty("text")), F.lit(TURN_END)),
            "header_chars": F.length(header),
        }
    )
    # Exclude branch_score from these keys so the window and the groupBy share one shuffle.
    part_keys = ["conv_id", "branch", "part", "n_parts"]
    end_offset = F.sum(F.length("text")).over(
        Window.partitionBy(*part_keys).orderBy("position")
    )
    span = F.struct(
        (F.col("end") - F.length("text") + F.col("header_chars")).alias("start"),
        (F.col("end") - len(TURN_END)).alias("end"),
    )
    loss_span = F.when(F.col("role").isin(list(loss_roles)), span)
    return (
        turns.withColumn("end", end_offset)
        .groupBy(*part_keys)
        .agg(
            F.first("branch_score").alias("branch_score"),
            _concat_ordered("position", "text").alias("text"),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
        .select(
            "conv_id", "branch", "branch_score", "part", "n_parts", "text", "loss_spans"
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each loss span."""
    return F.transform(
        spans,
        lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])),
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each formatted conversation's parsed content.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` covers the text in the loss spans. Digests cannot be combined across parts, so
    this audit, unlike formatting, requires each conversation to fit in one task. Single-part
    conversations are hashed before the shuffle.
    """
    is_single_part = F.col("n_parts") == 1

    def digest_if(condition: Column, text: Column) -> Column:
        return F.when(condition, F.sha2(text, 256)).otherwise(text)

    parts = formatted.withColumn("turns", parse_turns(F.col("text"))).select(
        "conv_id",
        "branch",
        "part",
        "n_parts",
        F.size("turns").alias("n_turns"),
        F.expr(
            r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
        ).alias("said"),
        F.array_join(
            extract_masked_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("masked"),
        F.length("text").alias("chars"),
    )
    return (
        parts.withColumn("loss_chars", F.length("masked"))
        .withColumns(
            {
                name: digest_if(is_single_part, F.col(name))
                for name in ("said", "masked")
            }
        )
        .groupBy("conv_id", "branch", "n_parts")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            digest_if(~is_single_part, _concat_ordered("part", "said")).alias(
                "turns_sha256"
            ),
            F.sum("loss_chars").alias("loss_chars"),
            digest_if(~is_single_part, _concat_ordered("part", "masked")).alias(
                "loss_sha256"
            ),
            F.sum("chars").alias("formatted_chars"),
        )
        .drop("n_parts")
    )


def _concat_ordered(order_col: str, text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], ""
    )
