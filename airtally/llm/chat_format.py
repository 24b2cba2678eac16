"""Format conversations as training text with a loss mask and parse them back, in pure Spark SQL."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.llm.chat_layouts import LAYOUTS, RecordLayout, normalize_turns


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, ``separator``, text, ``end`` and a newline.

    Roles and texts are escaped by doubling every backslash and inserting a backslash after the
    first character of each delimiter. This is reversible and prevents text from injecting a turn.
    """

    start: str = "### "
    separator: str = ": "
    end: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self):
        for delimiter in (self.start, self.separator, self.end):
            prefixes = tuple(delimiter[:size] for size in range(1, len(delimiter)))
            if (
                not prefixes
                or delimiter.endswith(prefixes)
                or {"\\", "\n"} & set(delimiter)
            ):
                raise ValueError(
                    f"{delimiter!r} cannot be escaped or told apart from a text"
                )

    def escape(self, text: Column, *extra_delimiters: str) -> Column:
        """Escape backslashes, ``start``, ``end`` and any ``extra_delimiters`` in ``text``."""
        patterns = (
            f"(?<={re.escape(delimiter[0])})(?={re.escape(delimiter[1:])})"
            for delimiter in (self.start, self.end, *extra_delimiters)
        )
        backslashes_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(backslashes_escaped, "|".join(patterns), r"\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

        def parse_turn(rendered_turn: Column) -> Column:
            content = F.substr(rendered_turn, F.lit(len(self.start) + 1))
            parts = F.split(content, re.escape(self.separator), 2)
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        rendered_turns = F.split(formatted, re.escape(self.end + "\n"))
        return F.transform(F.array_remove(rendered_turns, ""), parse_turn)

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by each span of the loss mask."""

        def extract_spans(data: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda span: F.substring(data, span["byte_start"] + 1, span["bytes"]),
            )

        segments = F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
        return F.transform(
            segments, lambda segment: self.unescape(segment.cast("string"))
        )


def format_conversations(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[RecordLayout] = LAYOUTS,
    part_positions: int = 10_000,
) -> DataFrame:
    """Render chat records as training text with a loss mask.

    Returns ``conv_id``, ``part``, ``formatted``, ``loss_spans`` and ``unmapped_records``.

    ``records_df`` has a ``conv_id``, a ``position`` within the conversation and a JSON ``record``
    in any of the ``layouts``; other columns are ignored. Each conversation is split into parts of
    ``part_positions`` positions so that a very long one is not collected in a single task.
    Concatenating the parts gives the full conversation. Usually there is only part 0.

    The loss mask has one span for the text of each turn of the trained role. ``start`` and
    ``chars`` are the 0-based offset and length within ``formatted`` in code points;
    ``byte_start`` and ``bytes`` are the same in UTF-8 bytes.

    A null role or text is treated as empty. Null ids form one conversation, and a null position
    sorts first, in a null part. Ties on position are broken by the turns' roles and texts, and
    duplicates are kept. Records that match no layout produce no turns and are counted in
    ``unmapped_records``. Empty input gives empty output.
    """
    part_window = Window.partitionBy("conv_id", "part")
    turns_df = (
        normalize_turns(records_df, layouts)
        .withColumn("part", F.floor(F.col("position") / part_positions))
        .withColumn(
            "record", F.row_number().over(part_window.orderBy("position", "turns"))
        )
        .select("*", F.posexplode_outer("turns").alias("place", "turn"))
    )
    running_window = part_window.orderBy("record", "place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("record", "place", "written", "span"))
    )
    return (
        _render_turns(turns_df, template, running_window)
        .groupBy("conv_id", "part")
        .agg(
            sorted_turns.alias("pieces"),
            F.count_if(F.col("layout").isNull()).alias("unmapped_records"),
        )
        .select(
            "conv_id",
            "part",
            F.array_join("pieces.written", "").alias("formatted"),
            F.array_compact("pieces.span").alias("loss_spans"),
            "unmapped_records",
        )
    )


def summarize_conversations(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and summarize formatted conversations to verify that turns and loss mask round-trip.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text, each
    followed by a newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text covered by the
    mask; and ``formatted_chars``. Hashing needs the full conversation, so parts are concatenated.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    masked_texts = template.masked_texts(formatted, F.col("loss_spans"))
    parsed_df = parts_df.withColumn("turns", template.parse(formatted)).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.length(formatted).alias("chars"),
        F.array_join(lines, "").alias("said"),
        F.array_join(masked_texts, "").alias("trained"),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "said", "trained")))
    totals = (F.sum(name).alias(name) for name in ("n_turns", "chars"))
    loss_text = F.array_join("pieces.trained", "")
    return (
        parsed_df.groupBy("conv_id")
        .agg(sorted_parts.alias("pieces"), *totals)
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join("pieces.said", ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            F.col("chars").alias("formatted_chars"),
        )
    )


def _render_turns(
    turns_df: DataFrame, template: ChatTemplate, running_window: WindowSpec
) -> DataFrame:
    """Add the rendered ``turn`` as ``written`` and, for the trained role, its loss ``span``."""
    role = template.escape(F.col("turn.role"), template.separator)
    suffix = F.lit(template.end + "\n")
    rendered = F.concat(
        F.lit(template.start), role, F.lit(template.separator), "body", suffix
    )

    def get_body_offset(length_fn: Callable[[Column | str], Column]) -> Column:
        return (
            F.sum(length_fn("written")).over(running_window)
            - length_fn(suffix)
            - length_fn("body")
        )

    span = F.struct(
        get_body_offset(F.length).alias("start"),
        F.length("body").alias("chars"),
        get_body_offset(F.octet_length).alias("byte_start"),
        F.octet_length("body").alias("bytes"),
    )
    return (
        turns_df.withColumn("body", template.escape(F.col("turn.text")))
        .withColumn("written", rendered)
        .withColumn("span", F.when(F.col("turn.role") == template.trained_role, span))
    )
