"""Test chat layout parsing against expected turns, and exact template round trips. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from sparksieve.llm.chat_layouts import (
    FieldTurn,
    MessageList,
    normalise_turns,
    group_turns_into_records,
)
from sparksieve.llm.chat_template import ChatTemplate, format_chats
from sparksieve.llm.corpus import TABLE_SCHEMAS, load_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support.tables import create_df, collect_rows

EXCHANGE = [("user", "q"), ("assistant", "a")]
PARTS = [{"type": "text", "text": "q"}, {"type": "image", "url": "x.png"}, "more"]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "q"},
                {"content": "a", "role": "assistant"},
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {"id": 7, "messages": [{"role": "user", "content": None, "at": {}}, {}]},
        "messages",
        [("user", ""), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"dialog": {"turns": [{"author": {"role": "tool"}, "text": "42"}]}},
        "dialog",
        [("tool", "42")],
    ),
    (
        {"completion": "a", "prompt": "q", "meta": {"messages": [1]}, "system": None},
        "prompt",
        EXCHANGE,
    ),
    (
        {"system": "s", "prompt": "q", "completion": "a"},
        "prompt",
        [("system", "s"), *EXCHANGE],
    ),
    ({"instruction": "q", "input": "", "output": "a"}, "instruction", EXCHANGE),
    (
        {"instruction": "q", "input": "x", "output": 5},
        "instruction",
        [("user", "q\n\nx"), ("assistant", "5")],
    ),
    ({"question": "q", "answer": "a"}, "question", EXCHANGE),
    ({"question": "q", "answer": "a", "prompt": "q", "completion": "a"}, None, None),
    ({"messages": {"role": "user", "content": "q"}}, None, None),
    ({"prompt": "q"}, None, None),
    ([1], None, None),
    (
        {
            "messages": [
                {"role": "user", "content": PARTS},
                {"role": "assistant", "content": '["a"]'},
            ]
        },
        "messages",
        [("user", "q\nmore"), ("assistant", '["a"]')],
    ),
]


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_detects_layout_from_record_fingerprint(spark):
    texts = [
        *[json.dumps(record) for record, *_ in RECORDS],
        None,
        "",
        '{"prompt": "cut',
    ]
    result_df = format_chats(
        with_conflicting_columns(
            create_df(spark, list(enumerate(texts)), "id int, record string")
        )
    )
    actual = collect_rows(
        result_df.orderBy("id").select("layout", "turns", "formatted", "_row")
    )
    expected = [tuple(outputs) for _, *outputs in RECORDS] + [(None, None)] * 3
    assert [
        (layout, to_role_text_pairs(turns)) for layout, turns, *_ in actual
    ] == expected
    assert all(
        (formatted is None) == (layout is None) and extra == "extra"
        for layout, _, formatted, extra in actual
    )
    assert (
        actual[0][2]
        == "<|im_start|>user\nq<|im_end|><|im_start|>assistant\na<|im_end|>"
    )


def test_supports_custom_layouts_and_rejects_duplicates(spark):
    layout = [
        FieldTurn("system", "setup.rules"),
        MessageList("log", "who", "body.text"),
    ]
    record = json.dumps(
        {"setup": {"rules": "r"}, "log": [{"who": "bot", "body": {"text": "a"}}]}
    )
    records_df = create_df(spark, [(record,)], "record string")
    turns = normalise_turns(records_df, layouts={"log": layout}).first().turns
    assert to_role_text_pairs(turns) == [("system", "r"), ("assistant", "a")]
    with pytest.raises(ValueError, match="same paths"):
        normalise_turns(records_df, layouts={"one": layout, "other": layout})


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("<s>", "</s>")])
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<|im_",
        "end|>",
        "</s>",
        "<",
        "s>",
        "[INST]",
    ]
    fragments += ["⟦2⟧", *"⟦⟧2\n😀"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    ]
    chats.append([("assistant", text or "") for text in EDGE_CASE_TEXTS])
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    formatted_df = format_chats(
        group_turns_into_records(
            create_df(spark, rows, TABLE_SCHEMAS["conversations"])
        ),
        template=template,
    )
    formatted_col = F.col("formatted")
    parsed_df = formatted_df.orderBy("conv_id").select(
        formatted_col,
        template.read_turns(formatted_col),
        template.loss_text(formatted_col, F.col("loss_spans")),
    )
    for chat, (formatted, turns, loss_text) in zip(
        chats, collect_rows(parsed_df), strict=True
    ):
        assert (
            formatted.count(template.turn_start)
            == formatted.count(template.turn_end)
            == len(chat)
            and "[INST]" not in formatted
        )
        assert to_role_text_pairs(turns) == chat and loss_text == "".join(
            text for role, text in chat if role == "assistant"
        )


def test_groups_turns_into_bounded_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in (4, 0, -1, 1, 2)]
    rows += [
        (1, None, None, None),
        (1, 0, "user", "0"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
    ]
    records_df = group_turns_into_records(
        with_conflicting_columns(
            create_df(spark, rows, TABLE_SCHEMAS["conversations"])
        ),
        turns_per_part=2,
    )
    actual = collect_rows(
        normalise_turns(records_df).orderBy("conv_id", "part").select("turns.text")
    )
    assert [texts for (texts,) in actual] == [
        ["a", "b"],
        ["-1"],
        ["0", "0", "1"],
        ["2"],
        ["4"],
        [""],
    ]


def test_parts_stay_bounded_with_skewed_turn_numbers(spark):
    skewed_turns = [(turn, f"{i % 7}") for turn in (3, None, -1) for i in range(40)]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, None)
        for turn, text in skewed_turns
    ]
    rows += [(2, 0, "user", "a"), (2, 17, "user", "b")]
    input_df = with_conflicting_columns(
        create_df(spark, rows, TABLE_SCHEMAS["conversations"])
    )
    records_df = group_turns_into_records(input_df, turns_per_part=8, max_part_rows=16)
    actual = collect_rows(
        records_df.orderBy("part").select("conv_id", "part", "record.messages.content")
    )
    assert max(len(texts) for *_, texts in actual) == 8 and not uses_python_workers(
        records_df
    )
    assert [row[1:] for row in actual if row[0] == 2] == [(0, ["a"]), (2, ["b"])]
    expected_texts = [
        text for _, text in sorted(skewed_turns, key=lambda row: (row[0] is None, *row))
    ]
    for conv_id in (1, None):
        assert [
            text
            for row_conv_id, _, texts in actual
            if row_conv_id == conv_id
            for text in texts
        ] == expected_texts


def test_formatting_does_not_use_python_workers(spark, sample_tables):
    assert not uses_python_workers(
        format_chats(
            group_turns_into_records(
                load_table(spark, sample_tables.path, "conversations")
            )
        )
    )


@pytest.mark.parametrize(
    "markers",
    [("<a>", "##"), ("<a>", ""), ("<a>", "12"), ("⟦", "</a>"), ("<a><", "</a>")],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
