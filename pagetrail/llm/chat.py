"""Chat formatting by prefix-target expansion: one training example per assistant turn."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from pagetrail.session import shuffle_partitions

ASSISTANT = "assistant"
EXAMPLE_BYTES_PER_TASK = 8 * 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    These markers and the ``reserved`` strings are control strings. Any that occur in a role or text are escaped
    by inserting a backslash after the first character, even if already escaped. For example, ``</s>`` becomes
    ``<\\/s>``, which in turn becomes ``<\\\\/s>``. Other text is unchanged, and escaping is always reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need a first character that none has further on, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_start(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_start() + r"\\", "$1")

    def parse(self, example: Column) -> Column:
        """Parse a formatted example into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                substring_index(turn, self.text_start, 1), lit(len(self.turn_start) + 1)
            )
            text = substring_index(turn, self.text_start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(example, re.escape(self.turn_end)), ""), parse_turn
        )

    def _control_start(self) -> str:
        """A pattern that captures the first character of a control string, escaped or not."""
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(patterns)})"


def build_chat_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    bytes_per_task: int = EXAMPLE_BYTES_PER_TASK,
) -> DataFrame:
    """Build one training example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example's ``text`` contains the conversation's first ``n_turns`` turns, ending with the reply. Loss applies
    only to that reply: ``loss_length`` code points from the 0-based offset ``loss_start``. ``is_whole`` flags the
    example that contains the full conversation. With ``keep_unanswered``, a conversation that does not end in a
    reply also gets a full example, with an empty loss span, so no turn is dropped.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept as separate turns, rows with a null id form one conversation, and other columns are
    ignored. Empty input produces no examples.

    A conversation must fit in one row, as must its last example. Total output size is quadratic in conversation
    length, so long conversations are split across tasks that each produce about ``bytes_per_task`` bytes.
    """
    grouped_turns = _escape_turns(turns_df, template).groupBy("conv_id")
    conv_df = grouped_turns.agg(
        sort_array(collect_list("turn")).alias("turns"),
        ceil(count_if("turn.is_reply") * (F.sum("bytes") / 2 / bytes_per_task)).alias(
            "lanes"
        ),
    )
    short_df = conv_df.filter("lanes <= 1").withColumns(
        {"lanes": lit(1), "lane": lit(0)}
    )
    long_df = conv_df.filter("lanes > 1").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted_df = long_df.repartition(
        shuffle_partitions(turns_df.sparkSession), "conv_id", "lane"
    )
    return _build_lane_examples(short_df, template, keep_unanswered).unionByName(
        _build_lane_examples(salted_df, template, keep_unanswered)
    )


def _escape_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Escape each row and convert it to a sortable ``turn`` struct, with its rendered size in ``bytes``."""
    role, text = (
        template.escape(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    )
    marker_bytes = len(template.turn_start + template.text_start + template.turn_end)
    return turns_df.select("conv_id", "turn", role, text).selectExpr(
        "conv_id",
        f"struct(turn IS NULL AS unnumbered, turn AS number, role, text, role = '{ASSISTANT}' AS is_reply) AS turn",
        f"octet_length(role) + octet_length(text) + {marker_bytes} AS bytes",
    )


def _build_lane_examples(
    conv_df: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Build the examples whose target turn index hashes to each row's ``lane`` (its salt value)."""

    def render_turn(turn: Column) -> Column:
        turn_start, text_start, turn_end = map(
            lit, (template.turn_start, template.text_start, template.turn_end)
        )
        return concat(turn_start, turn["role"], text_start, turn["text"], turn_end)

    rendered_df = conv_df.withColumn("rendered", transform("turns", render_turn))
    targets_df = rendered_df.select(
        "conv_id",
        "rendered",
        "lanes",
        "lane",
        posexplode("turns").alias("before", "target"),
    )
    n_turns = col("before") + 1
    is_last_turn = n_turns == size("rendered")
    should_emit = col("target.is_reply") | (is_last_turn & lit(keep_unanswered))
    examples_df = targets_df.filter(
        should_emit & (pmod(F.hash("before"), "lanes") == col("lane"))
    ).select(
        "conv_id",
        n_turns.alias("n_turns"),
        is_last_turn.alias("is_whole"),
        concat_ws("", F.slice("rendered", 1, n_turns)).alias("text"),
        when(col("target.is_reply"), length("target.text"))
        .otherwise(0)
        .alias("loss_length"),
    )
    loss_start = length("text") - len(template.turn_end) - col("loss_length")
    return examples_df.select(
        "conv_id",
        "n_turns",
        "is_whole",
        "text",
        loss_start.alias("loss_start"),
        "loss_length",
    )
