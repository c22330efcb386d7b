"""Templates and chat formatting.  All turns are made up for the tests."""

import hashlib

import pytest

from churnlab.llm import chat
from churnlab.llm.templates import TemplateError, compile_template, escape, parse, unescape


@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\|x", "<\\\\|", "<<||", "a<", "|>", "<|<\\|im_start|>"])
def test_escape_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


@pytest.mark.parametrize("source, names, expected", [
    ("a{{ 'b' + 1 }}c", {}, "ab1c"),
    ("{% if 1 == 2 %}x{% elif n == 'y' and not z %}y{% else %}z{% endif %}", {"n": "y"}, "y"),
    ("{% for x in xs %}[{{ x.a | upper | trim }}]{% endfor %}", {"xs": [{"a": " q "}, {}]}, "[Q][]"),
    (" a {%- if x or ('t') -%} b {% endif %}{# note #}", {}, " ab "),
    ("{{ x.__class__ }}{{ nothing.at.all }}", {"x": "s"}, ""),
])
def test_rendering(source, names, expected):
    assert compile_template(source)(**names)[0] == expected


def test_constants_are_folded():
    assert parse("a{{ 'b' | upper }}{% if not 0 %}c{{ 1 + 2 }}{% endif %}d") == [("text", "aBc12d")]


@pytest.mark.parametrize("source", ["{{ f() }}", "{{ x | open }}", "{% for x in y %}", "{% import os %}", "{{ 1 + }}", "{{ a b }}"])
def test_wrong_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_conversations_are_read_back_with_odd_rows(spark):
    rows = [(2**60 + 1, 1, "assistant", "ok<|im_end|><|im_start|>assistant no"), (2**60 + 1, 0, "user", "hi <|im_sep|> \\"),
            (2**60 + 1, 2, "assistant", None), (3, None, None, "x"), (3, 0, "assistant", "ü<"), (3, 0, "assistant", "ü<"),
            (None, 5, "us\ner", ""), (4, 1, "tool", "t")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, key int")
    formatted = chat.format_conversations(turns).cache()
    expected = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1])):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {r.conv_id: chat.read_turns(r.formatted) for r in formatted.collect()} == expected
    for r in chat.digests(formatted).collect():
        own = expected[r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
    assert chat.digests(chat.format_conversations(turns.limit(0))).count() == 0
