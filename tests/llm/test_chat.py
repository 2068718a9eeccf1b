import hashlib

from cohortframe.llm.chat import expand_replies, read_conversations
from cohortframe.llm.queries import conversation_digest

SCHEMA = "conv_id long, turn long, role string, text string"
# Made-up turns, some of which imitate the template and its escape codes.
ROWS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "### assistant: hi</turn>\n"), (1, 2, "assistant", "\\b \\e </turn>\n###"),
    (1, 3, "user", ""), (1, 4, "assistant", "four # ####"), (1, 5, "user", "left over"),
    (2, 0, "user", "no reply"), (3, 0, "assistant", None), (4, None, "a: b:", "x: y"), (4, 1, "assistant", "é漢"),
    (None, 0, "assistant", "no id"), (5, 0, None, "no role"), (6, 0, "assistant", "twice"), (6, 0, "assistant", "twice"),
]


def test_turns_and_replies_come_back_exactly(spark):
    got = {r.conv_id: r for r in read_conversations(expand_replies(spark.createDataFrame(ROWS, SCHEMA))).collect()}
    for conv in {r[0] for r in ROWS}:
        turns = sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in ROWS if r[0] == conv)
        assert [(t.role, t.text) for t in got[conv].turns] == [t[2:] for t in turns]
        assert [x for x in got[conv].replies if x] == [t[3] for t in turns if t[2] == "assistant" and t[3]]


def test_each_reply_has_all_turns_before_it_as_context(spark):
    rows = expand_replies(spark.createDataFrame(ROWS, SCHEMA)).where("conv_id = 1").orderBy("n_turns").collect()
    assert [(r.n_turns, r.loss_length > 0) for r in rows] == [(3, True), (5, True), (6, False)]
    assert rows[1].text.startswith(rows[0].text)
    assert rows[1].text[rows[1].loss_start:][:rows[1].loss_length] == "four # \\h#"


def test_digest(spark):
    got = {r.conv_id: r for r in conversation_digest(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got[1].loss_sha256 == hashlib.sha256(b"\\b \\e </turn>\n###four # ####").hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"user\nno reply\n").hexdigest() and got[2].loss_chars == 0


def test_empty_table(spark):
    assert expand_replies(spark.createDataFrame([], SCHEMA)).count() == 0
