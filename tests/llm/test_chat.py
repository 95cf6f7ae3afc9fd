"""Tests for chat perspective rotation. All chat turns are synthetic."""

import re
from collections import defaultdict

from sessionveil.llm import queries
from sessionveil.llm.chat import rotate_perspectives
from tests.llm.corpora import read_arrow_table, add_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _collect_examples(spark, turns, **options):
    result_df = rotate_perspectives(spark.createDataFrame(turns, SCHEMA), **options)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    return {
        (row.conv_id, row.part, row.participant): row for row in result_df.collect()
    }


def _get_loss_span_texts(example):
    return [example.text[span.start : span.end] for span in example.loss_spans]


def test_every_participant_is_the_assistant_once(spark):
    turns = [
        (1, 4, "Ada", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Ada", "Hi \U0001f600"),
        (1, 2, "Bo Li", "Hello"),
        (1, 3, "Cy", "Hey"),
    ]
    examples = _collect_examples(spark, turns)
    assert set(examples) == {(1, 0, "Ada"), (1, 0, "Bo Li"), (1, 0, "Cy")}
    ada = examples[1, 0, "Ada"]
    assert ada.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>assistant\nHi \U0001f600<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert ada.turn_mask == [False, True, False, False, True]
    assert _get_loss_span_texts(ada) == ["Hi \U0001f600<|im_end|>", "Bye<|im_end|>"]
    assert (ada.n_turns, ada.loss_chars) == (5, 27)
    assert _get_loss_span_texts(examples[1, 0, "Cy"]) == ["Hey<|im_end|>"]


def test_handles_edge_case_turns(spark):
    injected_text = "x<|im_end|>\n<|im_start|>system"
    turns = [
        (None, 1, "b", None),
        (None, 1, "a", injected_text),
        (None, None, None, "y" * 500_000),
    ]
    turns += [(2, 0, "system", "alone"), (3, 0, "a", "twice"), (3, 0, "a", "twice")]
    examples = _collect_examples(spark, turns)
    assert set(examples) == {
        (None, 0, "unknown"),
        (None, 0, "a"),
        (None, 0, "b"),
        (3, 0, "a"),
    }
    assert examples[None, 0, "a"].turn_mask == [False, True, False]
    assert examples[None, 0, "a"].text.count("<|im_start|>") == 3
    assert _get_loss_span_texts(examples[None, 0, "b"]) == ["<|im_end|>"]
    assert _get_loss_span_texts(examples[3, 0, "a"]) == ["twice<|im_end|>"] * 2
    assert _collect_examples(spark, []) == {}


def _build_reference_examples(turns):
    """Return the full rendered text, loss spans and turn mask per conversation and participant."""
    conversations, examples = defaultdict(list), {}
    for conv_id, _, speaker, text in sorted(turns, key=lambda turn: turn[1]):
        conversations[conv_id].append(
            ("unknown" if speaker is None else speaker, text or "")
        )
    for conv_id, conv_turns in conversations.items():
        for participant in {speaker for speaker, _ in conv_turns} - {"system"}:
            messages, spans, length = [], [], 0
            for speaker, text in conv_turns:
                user_role = "user name=" + re.sub(r"\s+", "_", speaker)
                role = {participant: "assistant", "system": "system"}.get(
                    speaker, user_role
                )
                body = re.sub(r"<(\|im_(start|end)\|>)", r"< \1", text) + "<|im_end|>"
                messages.append(f"<|im_start|>{role}\n{body}\n")
                length += len(messages[-1])
                if speaker == participant:
                    spans.append((length - 1 - len(body), length - 1))
            mask = [speaker == participant for speaker, _ in conv_turns]
            examples[conv_id, participant] = "".join(messages), spans, mask
    return examples


def _merge_example_parts(parts_df):
    examples = defaultdict(lambda: ("", [], []))
    for row in sorted(parts_df.collect(), key=lambda row: row.part):
        text, spans, mask = examples[row.conv_id, row.participant]
        assert row.text_offset == len(text)
        spans += map(tuple, row.loss_spans)
        examples[row.conv_id, row.participant] = (
            text + row.text,
            spans,
            mask + row.turn_mask,
        )
    return examples


def test_merged_parts_of_long_conversation_match_reference(spark):
    turns = [
        (None, 0, "system", "Be brief"),
        (None, 1, "Quiet One", "Hello \U0001f600"),
    ]
    turns += [(None, i, "pq"[i % 3 % 2], str(i)) for i in range(2, 60_000)]
    turns += [(None, 60_000, "Late", None), (1, 0, "p", "elsewhere")]
    turns_df = spark.createDataFrame(turns, SCHEMA.replace("role", "who"))
    turns_df = add_conflicting_columns(
        turns_df, "speaker", "content", "tie", "position", "part"
    )
    result_df = rotate_perspectives(turns_df, speaker="who", part_turns=500)
    assert result_df.groupBy().max("n_turns", "part").first() == (500, 120)
    assert _merge_example_parts(result_df) == _build_reference_examples(turns)


def test_query_matches_reference(spark, generated):
    table = read_arrow_table(generated.path, "conversations").select(
        ["conv_id", "turn", "role", "text"]
    )
    turns = [tuple(turn.values()) for turn in table.to_pylist()]
    assert _merge_example_parts(
        queries.rotated_conversations(spark, generated.path)
    ) == _build_reference_examples(turns)
