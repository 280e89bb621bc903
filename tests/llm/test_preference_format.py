"""Preference pairs; all chat turns are made up for the tests."""

from __future__ import annotations

from payfacts.llm.preference_format import preference_pairs

SCHEMA = "conv_id long, turn int, role string, text string, chosen string"


def _turns(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def _text(segments):
    return "".join(s.text for s in segments)


def test_common_turns_are_rendered_once(spark):
    start = [("system", "Be kind."), ("user", "Hi <|end|>")]
    chosen = _turns(spark, [(1, [*start, ("assistant", "Hello"), ("user", "Bye")]), (2, start), (3, start), (None, start)])
    rejected = _turns(spark, [(1, [*start, ("assistant", "Go away")]), (2, start), (4, start), (None, start[:1])])
    rows = {r.conv_id: r for r in preference_pairs(chosen.union(chosen), rejected).collect()}
    assert set(rows) == {1, 2, None}
    one = rows[1]
    assert one.n_common == 2
    assert one.prompt == "<|system|>\nBe kind.<|end|>\n<|user|>\nHi < |end|><|end|>\n"
    assert _text(one.chosen) == "<|assistant|>\nHello<|end|>\n<|user|>\nBye<|end|>\n"
    assert [s.text for s in one.chosen if s.learnt] == ["Hello<|end|>\n"]
    assert [s.text for s in one.rejected if s.learnt] == ["Go away<|end|>\n"]
    assert (rows[2].n_common, rows[2].chosen, rows[2].rejected) == (2, [], [])
    assert (rows[None].n_common, _text(rows[None].chosen), rows[None].rejected) == (1, "<|user|>\nHi < |end|><|end|>\n", [])


def test_odd_turns_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, None, None, "x"), (1, None, "user", "", "y"), (1, 0, "user", "b", "z")], SCHEMA)
    assert preference_pairs(turns, turns).first().n_common == 3
    assert preference_pairs(turns.limit(0), turns).count() == 0
