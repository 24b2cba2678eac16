"""Tests for chat layouts and formatting, using exact round trips. All turns here are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from airtally import catalog, cli
from airtally.llm import jobs
from airtally.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    summarize_conversations,
)
from airtally.llm.chat_layouts import (
    LAYOUTS,
    RecordLayout,
    FixedRoleTurn,
    normalize_turns,
)

RECORDS_SCHEMA = "conv_id long, position long, record string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
CONTROL_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "</turn>",
    "</turn",
    "<",
    ": ",
    ":",
    "\n",
    "é😀",
    "$1",
]


def create_turn_records_df(spark, turns):
    rows = [
        (conv_id, pos, json.dumps({"role": role, "text": text}))
        for conv_id, pos, role, text in turns
    ]
    return spark.createDataFrame(rows, RECORDS_SCHEMA)


def test_each_layout_is_selected_by_its_fingerprint(spark):
    messages = [
        {"role": "user", "content": "Q"},
        {"content": "A", "role": "assistant", "n": 1},
    ]
    dialogue = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    cases = [
        ({"prompt": "Q", "completion": "A"}, "prompt", EXCHANGE),
        ({"completion": "A", "meta": {"role": 1}, "prompt": "Q"}, "prompt", EXCHANGE),
        (
            {"prompt": None, "completion": "[1]"},
            "prompt",
            [("user", ""), ("assistant", "[1]")],
        ),
        ({"instruction": "Q", "output": "A"}, "instruction", EXCHANGE),
        (
            {"system": "S", "instruction": "Q", "input": "I", "output": "A"},
            "instruction",
            [("system", "S"), ("user", "Q\n\nI"), ("assistant", "A")],
        ),
        ({"messages": messages, "prompt": "Q"}, "messages", EXCHANGE),
        ({"conversations": dialogue}, "dialogue", EXCHANGE),
        ({"role": None, "text": "T"}, "turn", [("", "T")]),
        ({"messages": dialogue}, None, []),
        ({"prompt": "Q"}, None, []),
        ([1, 2], None, []),
    ]
    records = [
        *(json.dumps(record) for record, _, _ in cases),
        None,
        '{"prompt": "cut o',
    ]
    df = spark.createDataFrame(
        [(0, pos, record) for pos, record in enumerate(records)], RECORDS_SCHEMA
    )
    actual = normalize_turns(df).sort("position").collect()
    expected = [case[1:] for case in cases] + [(None, [])] * 2
    assert [(row.layout, row.turns) for row in actual] == expected
    assert actual[0].fingerprint == actual[1].fingerprint != actual[3].fingerprint


def test_supports_custom_layouts_and_rejects_duplicates(spark):
    quiz = RecordLayout(
        "quiz",
        [FixedRoleTurn("user", ["question"]), FixedRoleTurn("assistant", ["answer"])],
    )
    df = spark.createDataFrame(
        [(0, 0, '{"question": "Q", "answer": "A"}')], RECORDS_SCHEMA
    )
    assert normalize_turns(df, [quiz]).first().turns == EXCHANGE
    with pytest.raises(ValueError, match="same set of fields"):
        normalize_turns(df, [*LAYOUTS, quiz, quiz])


def test_template_delimits_turns_and_computes_assistant_loss_spans(spark):
    turns = [(1, 1, "assistant", "é \\### x</turn>"), (1, 0, "user", "Hi")]
    row = format_conversations(create_turn_records_df(spark, turns)).first()
    escaped_answer = "é \\\\#\\## x<\\/turn>"
    assert (
        row.formatted
        == f"### user: Hi</turn>\n### assistant: {escaped_answer}</turn>\n"
    )
    assert row.loss_spans == [(35, len(escaped_answer), 35, len(escaped_answer) + 1)]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "|:", "<|end|>")]
)
def test_delimiter_injection_does_not_alter_turns_or_loss_mask(spark, template):
    rng = random.Random(0)
    fragments = [*CONTROL_FRAGMENTS, template.start, template.separator, template.end]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    conversations[300] = [("assistant", "long ### text " * 200_000)]
    turns = [
        (conv_id, pos, *turn)
        for conv_id in conversations
        for pos, turn in enumerate(conversations[conv_id])
    ]
    formatted = format_conversations(
        create_turn_records_df(spark, turns), template
    ).withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "masked": template.masked_texts(F.col("formatted"), F.col("loss_spans")),
        }
    )
    rows = formatted.collect()
    assert len(rows) == len(conversations)
    for row in rows:
        assert row.turns == conversations[row.conv_id]
        assert row.masked == [text for role, text in row.turns if role == "assistant"]
        assert row.formatted.count(template.end) == len(row.turns)
        for char_start, char_length, byte_start, byte_length in row.loss_spans:
            span_bytes = row.formatted.encode()[byte_start : byte_start + byte_length]
            assert (
                row.formatted[char_start : char_start + char_length].encode()
                == span_bytes
            )


def test_handles_nulls_ties_duplicates_and_unmapped_records(spark):
    turns = [
        (None, 0, "b", None),
        (None, 0, "a", "2"),
        (None, 0, "a", "2"),
        (None, 0, None, "1"),
    ]
    malformed = spark.createDataFrame([(None, 5, "{"), (7, None, None)], RECORDS_SCHEMA)
    conflicting_columns = {
        name: F.lit("x") for name in ("turn", "part", "layout", "fields", "formatted")
    }
    records = (
        create_turn_records_df(spark, turns)
        .union(malformed)
        .withColumns(conflicting_columns)
    )
    null_id_row, unmapped_row = format_conversations(records).sort("conv_id").collect()
    expected_text = "### : 1</turn>\n### a: 2</turn>\n### a: 2</turn>\n### b: </turn>\n"
    assert null_id_row == (None, 0, expected_text, [], 1)
    assert unmapped_row == (7, None, "", [], 1)


def test_splitting_long_conversation_preserves_summary(spark):
    records = create_turn_records_df(
        spark, [(1, pos, *EXCHANGE[pos % 2]) for pos in range(-3, 50)]
    )
    parts = format_conversations(records, part_positions=10)
    unsplit_summary = summarize_conversations(format_conversations(records)).collect()
    assert parts.count() == 6
    assert summarize_conversations(parts).collect() == unsplit_summary
    assert (unsplit_summary[0].n_turns, unsplit_summary[0].loss_chars) == (53, 27)


def test_formatting_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    records = spark.sql(
        "SELECT id AS conv_id, id AS position, string(id) AS record FROM range(9)"
    )
    summarize_conversations(format_conversations(records)).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and not any(
        name in plan for name in ("Python", "Pandas", "Arrow")
    )
    assert (
        summarize_conversations(format_conversations(records.limit(0))).collect() == []
    )


def test_cli_writes_formatted_conversations(spark, sample_dir, tmp_path):
    arguments = [
        "chat_format",
        "--input",
        sample_dir,
        "--output",
        str(tmp_path),
        "--show",
        "0",
    ]
    cli.execute(
        spark, cli.build_parser(catalog.get_module_jobs(jobs)).parse_args(arguments)
    )
    summary = summarize_conversations(spark.read.parquet(f"{tmp_path}/chat_format"))
    turn_counts = (
        jobs.read_table(spark, sample_dir, "conversations").groupBy("conv_id").count()
    )
    assert dict(summary.select("conv_id", "n_turns").collect()) == dict(
        turn_counts.collect()
    )
