"""Round-trip tests for chat rendering and parsing. All turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashweir.llm.chat_format import format_chats, audit_formatted_chats
from cashweir.llm.chat_grammar import ChatTemplate, MalformedChatError, Turn, unescape
from tests.llm.texts import EDGE_CASE_TEXTS, sha256, to_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "\n", "<|im_end|>", {}),
    ChatTemplate("[[", "]]", "\n\n"),
]
FRAGMENTS = [
    *"#\\ :\n[]<{}é",
    "### ",
    "</turn>",
    "User",
    "user",
    "assistant",
    "\\u{23}",
    "u{5c}",
    "\\u{d800}",
    "<|im_end|>",
]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@pytest.mark.parametrize("template", TEMPLATES)
@given(
    turns=st.lists(
        st.builds(Turn, adversarial_text, adversarial_text), min_size=1, max_size=4
    )
)
@settings(deadline=None, max_examples=400, database=None)
def test_arbitrary_turns_round_trip(template, turns):
    text, _ = template.render(turns)
    parsed = template.parse(text)
    assert parsed.turns == turns
    assert [unescape(text[start:end]) for start, end in parsed.spans] == [
        turn.text for turn in turns
    ]
    assert not any(
        template.opening in text[start:end] or template.closing in text[start:end]
        for start, end in parsed.spans
    )


def test_only_conflicting_content_is_escaped():
    text, _ = ChatTemplate().render(
        [Turn("user", r"C:\new #1 <b>"), Turn("assistant", "ok</turn>\n### User: more")]
    )
    assert (
        text
        == "### User: C:\\new #1 <b></turn>\n### Assistant: ok\\u{3c}/turn>\n\\u{23}## User: more</turn>\n"
    )


def test_parser_rejects_truncated_text():
    with pytest.raises(MalformedChatError):
        ChatTemplate().parse("### User: hello")


@pytest.mark.parametrize("turns_per_part", [256, 3])
def test_edge_case_conversations_round_trip_in_order(table, turns_per_part):
    conversations = {
        1: [
            (turn, ["user", "assistant"][turn % 2], text)
            for turn, text in enumerate(EDGE_CASE_TEXTS * 2, -4)
        ],
        2: [
            (0, None, "who"),
            *[(1, "assistant", "again")] * 7,
            (1, "assistant", "b"),
            (1, "user", "a"),
            (None, "tool", "last"),
        ],
        None: [(5, "assistant", "### Assistant: </turn> \\u{41}")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    expected = []
    for conv_id, numbered_turns in conversations.items():
        turns = [Turn(role or "", text or "") for _, role, text in numbered_turns]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        expected.append(
            (
                conv_id,
                len(turns),
                turns_hash,
                len(assistant_text),
                sha256(assistant_text),
                len(ChatTemplate().render(turns)[0]),
            )
        )

    parts_df = format_chats(
        table(rows, TURNS_SCHEMA), ChatTemplate(), turns_per_part=turns_per_part
    )
    assert to_sorted_tuples(
        audit_formatted_chats(parts_df, ChatTemplate()).collect()
    ) == to_sorted_tuples(expected)
    assert (
        max(len(ChatTemplate().parse(row.text).turns) for row in parts_df.collect())
        <= turns_per_part
    )


def test_empty_input(table):
    assert (
        audit_formatted_chats(
            format_chats(table([], TURNS_SCHEMA), ChatTemplate()), ChatTemplate()
        ).collect()
        == []
    )
