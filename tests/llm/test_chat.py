import json
import random

import pytest
from pyspark.sql.functions import col

from shoptrail.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnSpec,
    count_records_by_layout,
    with_turns,
)
from shoptrail.llm.chat_template import (
    format_conversations,
    parse_turns,
    extract_trained_texts,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import with_conflicting_columns

# All chat turns in this file are synthetic test data.
SINGLE_TURN_CHAT = [("user", "q"), ("assistant", "a")]
EXAMPLES = [
    (
        {"completion": "a", "prompt": "q", "meta": {"text": 1}},
        "prompt_completion",
        SINGLE_TURN_CHAT,
    ),
    (
        {"system": "s", "prompt": "q", "completion": None},
        "prompt_completion",
        [("system", "s"), SINGLE_TURN_CHAT[0], ("assistant", "")],
    ),
    ({"instruction": "q", "input": "", "output": "a"}, "instruction", SINGLE_TURN_CHAT),
    (
        {"instruction": "q", "input": "i", "output": "a"},
        "instruction",
        [("user", "q\n\ni"), SINGLE_TURN_CHAT[1]],
    ),
    (
        {
            "messages": [
                {"role": role, "content": text, "n": 1}
                for role, text in SINGLE_TURN_CHAT * 2
            ]
        },
        "messages",
        SINGLE_TURN_CHAT * 2,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "speakers",
        SINGLE_TURN_CHAT,
    ),
    (
        {"message": {"author": {"role": "tool"}, "content": {"text": "t"}}},
        "authored_message",
        [("tool", "t")],
    ),
    ({"role": None, "text": None}, "single_turn", [("", "")]),
    ({"prompt": "no answer"}, None, []),
    ({"messages": []}, None, []),
    ([1, 2], None, []),
]


def make_records_df(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, position long, record string")


def turn_json(role, text):
    return json.dumps({"role": role, "text": text})


def collect_examples(examples_df):
    turns = parse_turns(col("formatted"))
    trained_texts = extract_trained_texts(col("formatted"), col("loss_spans"))
    return examples_df.orderBy("conv_id", "part").select(turns, trained_texts).collect()


def test_detects_layout_from_field_paths(spark):
    rows = [(0, 0, json.dumps(record)) for record, _, _ in EXAMPLES] + [
        (0, 0, None),
        (0, 0, "{broken"),
    ]
    mapped_df = with_turns(
        with_conflicting_columns(
            make_records_df(spark, rows), "value", "layout", "turns"
        )
    )
    assert (
        mapped_df.select("layout", "turns").collect()
        == [example[1:] for example in EXAMPLES] + [(None, [])] * 2
    )
    assert mapped_df.first().value == "clash"


def test_layout_counts_report_field_paths_needed_for_new_layout(spark):
    records_df = make_records_df(
        spark,
        [
            (index, 0, json.dumps({"qa": [{"ask": "q"}] * index, "id": 1}))
            for index in (1, 2)
        ],
    )
    assert count_records_by_layout(records_df).collect() == [
        (["id", "qa[].ask"], None, 2)
    ]
    extended_layouts = [
        *LAYOUTS,
        Layout("questions", (TurnSpec("ask", "user", each="qa"),)),
    ]
    assert [
        row.turns for row in with_turns(records_df, extended_layouts).collect()
    ] == [SINGLE_TURN_CHAT[:1], SINGLE_TURN_CHAT[:1] * 2]
    with pytest.raises(ValueError, match="told apart"):
        with_turns(records_df, [*LAYOUTS, Layout("twin", LAYOUTS[0].turns)])


def test_renders_chat_template_and_loss_mask(spark):
    examples_df = format_conversations(
        make_records_df(
            spark, [(1, 0, json.dumps({"prompt": "é?", "completion": "<|x"}))]
        )
    )
    assert examples_df.collect() == [
        (
            1,
            0,
            "<|im_start|>user\né?<|im_end|>\n<|im_start|>assistant\n<\\|x<|im_end|>\n",
            [(53, 57)],
            0,
        )
    ]
    assert not any(
        node in get_physical_plan(examples_df) for node in ("Python", "Arrow")
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "\n",
        "$1",
        "%2",
        "+",
        " ",
        "😀",
        "é",
        "a",
    ]

    def adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", adversarial_text()]), adversarial_text())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, position, turn_json(*turn))
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    examples_df = format_conversations(make_records_df(spark, rows))
    assert collect_examples(examples_df) == [
        (chat, [text for role, text in chat if role == "assistant"]) for chat in chats
    ]
    assert {row.formatted.count("<|") for row in examples_df.collect()} == {10}


def test_handles_nulls_ties_duplicates_and_unmapped_records(spark):
    rows = [
        (None, 0, turn_json("user", "lost")),
        (1, None, turn_json("user", "last")),
        (1, 1, turn_json("user", "b")),
        (1, 1, turn_json("assistant", None)),
        (1, 1, turn_json("user", "b")),
        (1, 2, "{}"),
        (2, 0, None),
    ]
    examples_df = format_conversations(
        with_conflicting_columns(
            make_records_df(spark, rows), "turns", "part", "formatted"
        )
    )
    assert collect_examples(examples_df) == [
        ([("user", "lost")], []),
        ([("assistant", ""), ("user", "b"), ("user", "b"), ("user", "last")], [""]),
        ([], []),
    ]
    assert [row.n_unmapped for row in examples_df.orderBy("conv_id").collect()] == [
        0,
        1,
        1,
    ]
    assert format_conversations(make_records_df(spark, [])).collect() == []


def test_formats_long_conversation_with_and_without_splitting(spark):
    chat = [("assistant", f"é{position}") for position in range(20_000)] + [
        ("user", "long " * 400_000)
    ]
    records_df = make_records_df(
        spark, [(1, position, turn_json(*turn)) for position, turn in enumerate(chat)]
    )
    assert collect_examples(format_conversations(records_df)) == [
        (chat, [text for _, text in chat[:-1]])
    ]
    parts = collect_examples(format_conversations(records_df, positions_per_part=8_000))
    assert [turns for turns, _ in parts] == [
        chat[:8_000],
        chat[8_000:16_000],
        chat[16_000:],
    ]
