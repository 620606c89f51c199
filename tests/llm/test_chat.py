"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from logsluice.llm.chat_format import (
    digest_conversations,
    escape,
    format_conversations,
    parse_turns,
    turn_template,
    unescape,
)
from logsluice.llm.chat_template import ChatTemplate, Node, TemplateError
from logsluice.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, create_df

SPECIAL_TOKEN_TEXTS = st.lists(
    st.sampled_from(
        ["\\", "#", "### ", "User: ", "</turn>", "</role>", "<role>", "\n", "é", "<"]
    )
).map("".join)


def messages(*turns):
    return [{"role": role, "content": text} for role, text in turns]


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def expected_digests(rows):
    def sort_key(row):
        conv_id, turn, role, text = row
        return (
            conv_id is not None,
            conv_id or 0,
            turn is None,
            turn or 0,
            role or "",
            text or "",
        )

    for conv_id, group in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "User"]) | SPECIAL_TOKEN_TEXTS,
            SPECIAL_TOKEN_TEXTS,
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    text, spans = turn_template().render(messages(*turns))
    assert list(parse_turns(text)) == turns
    assistant_texts = [
        content for role, content in turns if role == "assistant" and content
    ]
    assert [unescape(text[start:end]) for start, end in spans] == assistant_texts
    assert not any(
        delimiter in escape(content)
        for _, content in turns
        for delimiter in ("###", "</turn>")
    )


def test_renders_supported_template_syntax():
    template = ChatTemplate(
        """{{ bos }}{# a comment #}
        {%- for m in messages %}
            {%- set said = trim(m.content) or 'nothing' %}
            {%- if loop.first %}[{% elif loop.index0 % 2 == 1 %},{% else %};{% endif %}
            {%- generation %}{{ upper(said) if m['role'] in ['a', 'b'] else said }}
            {%- endgeneration %}
            {%- for dot in ['.', '!'] %}{{ dot if loop.last and not said == 'x' else None }}
            {%- endfor %}
        {%- endfor -%} ]""",
        {"bos": "<s>"},
    )
    turns = messages(("a", " hi "), ("c", ""), ("c", "x"))
    assert template.render(turns) == (
        "<s>[HI!,nothing!;x]",
        [(4, 6), (8, 15), (17, 18)],
    )
    parts = [template.render(turns[i : i + 1], i, 3)[0] for i in range(3)]
    assert parts == ["<s>[HI!", ",nothing!", ";x]"]


def test_folds_constants_and_eliminates_dead_branches():
    source = "{% set n = 1 + 2 %}a{{ n }}"
    source += "{% if n > 5 %}{{ missing }}{% else %}{{ upper(x) }}{% endif %}"
    tree = ChatTemplate(source + wrap_in_message_loop(""), {"x": "b"}).tree
    assert tree.children == (Node("text", "a3B"), Node("turns", "m", (Node("block"),)))


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ m.content.upper() }}"),
        wrap_in_message_loop("{{ 'a' * 1000000000 }}"),
        wrap_in_message_loop("{{ '%999999999d' % 1 }}"),
        wrap_in_message_loop("{{ ''.__class__ }}"),
        wrap_in_message_loop("{{ [x for x in m] }}"),
        wrap_in_message_loop("{{ unknown }}"),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("{% if m %}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop("") + "{{ open",
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") * 2,
        "no loop",
    ],
)
def test_rejects_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


def test_field_lookup_cannot_access_python_attributes():
    with pytest.raises(KeyError):
        ChatTemplate(wrap_in_message_loop("{{ m.__class__ }}")).render(
            messages(("user", "hi"))
        )


def test_edge_case_conversations_round_trip(spark):
    rows = [
        (1, i, ["user", "assistant"][i % 2], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, None, None),
    ]
    rows += [(2, -5, "assistant", "\\"), (None, 0, "Robot: ", "x")]
    rows += [(3, 0, "assistant", "é#" * 10**6)] + [(4, 7, "assistant", "tied")] * 9
    turns_df = create_df(spark, rows, SCHEMAS["conversations"])
    turns_df = turns_df.withColumns(
        {name: lit(1) for name in ("band", "content", "first_turn")}
    )
    parts_df = format_conversations(turns_df, turn_template(), turns_per_part=4)
    digests = collect_sorted(digest_conversations(parts_df), "conv_id")
    assert [tuple(row)[:5] for row in digests] == list(expected_digests(rows))
    assert (
        digest_conversations(
            format_conversations(turns_df.limit(0), turn_template())
        ).count()
        == 0
    )


def test_long_conversation_parts_concatenate_to_full_render(spark):
    turns = [(["user", "assistant"][i % 2], f"turn {i}") for i in range(50)]
    rows = [(1, 3 * i, *turn) for i, turn in enumerate(turns)]
    template = turn_template(add_generation_prompt=True)
    turns_df = create_df(spark, rows[::-1], SCHEMAS["conversations"])
    parts = collect_sorted(
        format_conversations(turns_df, template, turns_per_part=16), "first_turn"
    )
    assert len(parts) == 10
    assert (
        "".join(part.formatted for part in parts)
        == template.render(messages(*turns))[0]
    )
