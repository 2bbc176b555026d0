"""Chat windows: escaping, budgets and the loss mask. All turns are made up for the test."""

import hashlib
from itertools import count, islice

from gridstats.llm.chat import CONTROL, conversation_digests, escape, format_conversations, parse, unescape, windows


def test_escaping_is_reversible_and_leaves_no_control_string():
    for text in [*CONTROL, "".join(CONTROL), "<</s>", "\\<s>", "a\\\\[INST]\\", "plain", ""]:
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in CONTROL)


def test_windows_hold_every_turn_once_as_new():
    costs = [5, 10, 40, 10, 10, 200, 10, 30]
    new = []
    for span, repeated in windows([(c, i == 0, i) for i, c in enumerate(costs)], 80, 25):
        new += span[repeated:]
        assert span[0] == 0 and (sum(costs[i] for i in span) <= 80 or span[repeated:] == [5])
    assert new == list(range(len(costs)))


def test_windows_come_while_turns_are_read():
    endless = ((10, i == 3, i) for i in count())
    found = list(islice(windows(endless, 50, 20), 4))
    # The system turn is the fourth; windows after it begin with it and the latest turns since.
    assert found == [([0, 1, 2, 3, 4], 0), ([3, 4, 5, 6, 7], 2), ([3, 6, 7, 8, 9], 3), ([3, 8, 9, 10, 11], 3)]


def test_a_long_conversation_keeps_its_order(spark):
    rows = [(n, i, ("user", "assistant")[i % 2], f"turn {i}") for n, size in ((1, 12000), (None, 3)) for i in range(size)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    formatted = format_conversations(turns, lambda: len, budget=400, history=100)
    digests = conversation_digests(formatted.repartition(3)).collect()
    assert sorted(map(str, digests)) == sorted(map(str, conversation_digests(formatted, in_order=True).collect()))
    found = {r.conv_id: r for r in digests}
    for n, size in ((1, 12000), (None, 3)):
        said = "".join(f"{role}\n{text}\n" for c, _, role, text in rows if c == n)
        assert (found[n].n_turns, found[n].turns_sha256) == (size, hashlib.sha256(said.encode()).hexdigest())
    none = format_conversations(turns.limit(0), lambda: len)
    assert none.count() == conversation_digests(none).count() == 0


def test_loss_covers_each_answer_once(spark):
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", "hi <s>"), (1, 2, "assistant", "</s> yes"), (1, 3, "user", None), (1, 4, "assistant", "no"), (2, None, "a\nb", "x"), (2, 0, None, "y")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), lambda: len, budget=90, history=30)
    windows_of_1 = [r for r in formatted.orderBy("window").collect() if r.conv_id == 1]
    assert len(windows_of_1) > 1 and all(parse(w.formatted)[0] == ("system", "be brief") for w in windows_of_1)
    assert [unescape(w.formatted[s.start : s.end]) for w in windows_of_1 for s in w.loss] == ["</s> yes", "no"]
    d = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(formatted).collect()}
    assert d == {1: (5, 10), 2: (2, 0)}
    assert [t for r in formatted.collect() if r.conv_id == 2 for t in parse(r.formatted)] == [("a\nb", "x"), ("", "y")]
