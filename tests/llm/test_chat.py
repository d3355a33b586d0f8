"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from rowtrail.llm.chat import (
    PART_FIELDS,
    content_part,
    format_conversations,
    extract_trained_text,
    parse_turns,
)
from tests.llm.corpora import table
from tests.support.compare import assert_same_rows, create_df, collect_rows

PART_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>"
)
TURN_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"
CONTROLS = ["<s>", "</s>", "<|turn|>", "<|says|>", "<|image_1|>", "[INST]", "[/INST]"]


def make_text_turns(spark, rows):
    return table(spark, "conversations", rows).withColumn(
        "parts", F.array(content_part("text", text=F.col("text")))
    )


def test_control_tokens_are_escaped_and_text_round_trips(spark):
    rng = random.Random(1)
    fragments = [*CONTROLS, *"<[\\\\|/>$\n😀", "s>", "INST]", "ok"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            n // 4,
            n % 4,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(2000)
    ]
    formatted = format_conversations(
        make_text_turns(spark, rng.sample(rows, len(rows)))
    )
    parsed_columns = {
        "turns": parse_turns("formatted"),
        "trained": extract_trained_text("formatted", "loss_spans"),
    }
    results = collect_rows(formatted.withColumns(parsed_columns))
    assert len(results) == 500
    for result in results:
        turns = [row[2:] for row in rows[4 * result["conv_id"] :][:4]]
        assert [(turn["role"], turn["text"]) for turn in result["turns"]] == turns
        assert result["trained"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert [result["formatted"].count(token) for token in CONTROLS] == [
            1,
            4,
            4,
            4,
            0,
            0,
            0,
        ]


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "a.png", "width": 1000, "height": 300}
    prompt = [
        {"type": "text", "text": "Voilà 😀"},
        image,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    response = [
        {"text": "See <"},
        {"text": "|this"},
        {"type": "document", "uri": "c.pdf"},
        None,
        {"type": "video"},
    ]
    turns = create_df(
        spark,
        TURN_SCHEMA,
        [(1, 1, "assistant", response), (1, 0, "user", prompt), (1, 2, "user", None)],
    )
    (result,) = collect_rows(format_conversations(turns))
    text = result["formatted"]
    assert text == (
        "<s><|turn|>user<|says|>Voilà 😀<|image_1|><|audio_2|></s>"
        "<|turn|>assistant<|says|>See <\n|this<|document_3|><|file_4|></s><|turn|>user<|says|></s>"
    )
    assert [
        (text[a["start"] : a["end"]], a["uri"], a["turn"], a["tokens"])
        for a in result["attachments"]
    ] == [
        ("<|image_1|>", "a.png", 0, 512),
        ("<|audio_2|>", "b.wav", 0, 50),
        ("<|document_3|>", "c.pdf", 1, 600),
        ("<|file_4|>", None, 1, 1),
    ]
    assert [text[span["start"] : span["end"]] for span in result["loss_spans"]] == [
        "See <",
        "\n|this",
    ]
    template_tokens = 1 + 3 * 4
    text_tokens = 2 + 2 + 2
    assert result["n_tokens"] == template_tokens + text_tokens + 512 + 50 + 600 + 1


def test_turn_order_is_deterministic_with_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    formatted = format_conversations(
        make_text_turns(spark, [*rows, (None, 5, "assistant", long_text)])
    )
    texts = formatted.select("conv_id", parse_turns("formatted")["text"].alias("texts"))
    assert_same_rows(texts, [(1, ["", "a", "a", "b", "last"]), (None, [long_text])])
    assert format_conversations(make_text_turns(spark, [])).count() == 0


def test_splits_long_conversation_into_segments_with_one_shuffle(spark):
    turns = make_text_turns(
        spark, [(1, turn, "user", str(turn)) for turn in range(5)]
    ).repartition(2)
    formatted = format_conversations(turns, turns_per_segment=2)
    assert (
        formatted._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning")
        == 1
    )
    texts = formatted.select("segment", parse_turns("formatted")["text"].alias("texts"))
    assert_same_rows(texts, [(0, ["0", "1"]), (1, ["2", "3"]), (2, ["4"])])
