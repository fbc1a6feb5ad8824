"""Chat layouts and round trips on records that the tests make up."""

import hashlib
import random
from collections import defaultdict

from demandcast.llm import chat

PIECES = ["</turn>\n", "<turn user>\n", "\\", "<\\turn", "<\\\\/turn>", "<", ">\n", "plain é", "\n", "$1", "<turn", "😀", " "]


def test_conversations_survive_the_round_trip(spark):
    rng = random.Random(1)
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 7)):
            text = None if rng.random() < 0.1 else "".join(rng.choice(PIECES) for _ in range(rng.randrange(9)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "a>b\n<turn", None]), text))
    rows += [rows[0], (None, None, "user", "no id"), (500, 0, "user", "long </turn> " * 20_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as messages", "'x' as prompt")
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn, role, text or ""))
    got = {r.conv_id: r for r in chat.conversation_digests(table.repartition(4)).collect()}
    assert set(got) == set(by_conv)
    for conv, turns in by_conv.items():
        turns.sort(key=lambda t: (t[0] or 0, t[1] or "", t[2]))
        whole = "".join(f"{role or ''}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        row = got[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_each_layout_gives_the_same_turns(spark):
    turns = [("user", "Hello"), ("assistant", "Hi")]
    tables = [
        spark.sql("SELECT 1 AS id, array(named_struct('role', 'user', 'content', 'Hello'), named_struct('role', 'assistant', 'content', 'Hi')) AS messages"),
        spark.sql("SELECT 2 AS id, array(named_struct('from', 'human', 'value', 'Hello'), named_struct('from', 'gpt', 'value', 'Hi')) AS conversations"),
        spark.sql("SELECT 3 AS id, 'Hello' AS prompt, 'Hi' AS completion, 7 AS score"),
        spark.sql("SELECT 4 AS id, 'Hello' AS prompt, 'Hi' AS response"),
        spark.sql("SELECT 5 AS id, 'Hello' AS instruction, 'Hi' AS output"),
    ]
    mixed = tables[0]
    for table in tables[1:]:
        mixed = mixed.unionByName(table, allowMissingColumns=True)
    for table in [*tables, mixed]:
        for row in chat.canonical_turns(table, "id").collect():
            assert [tuple(t) for t in row.turns] == turns, row.id
    odd = spark.sql("SELECT 6 AS id, 'Sum' AS instruction, '1 2' AS input, '3' AS output UNION ALL SELECT 7, 'only', NULL, NULL")
    got = {r.id: r.turns for r in chat.canonical_turns(odd, "id").collect()}
    assert [t.text for t in got[6]] == ["Sum\n\n1 2", "3"]
    assert got[7] is None


def test_filled_fields_decide_where_layouts_share_a_schema(spark):
    # Made-up records, read into one schema as JSON lines would be.
    kind = "id int, messages array<struct<role: string, text: string, content: string, name: string>>, instruction string, input string, output string"
    turn = lambda role=None, text=None, content=None, name=None: (role, text, content, name)
    rows = [
        (1, [turn("user", "Hello"), turn("assistant", "Hi")], None, None, None),
        (2, [turn("user", content="Hello"), turn("assistant", content="Hi", name="Bo")], None, None, None),
        (3, None, "Hello", "", "Hi"),
        (4, None, "Hello", None, "Hi"),
        (5, [turn("user"), turn("assistant")], None, None, None),
        (6, [], None, None, None),
        (7, [turn("user", "both", "filled")], None, None, None),
        (8, None, None, None, None),
    ]
    got = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(spark.createDataFrame(rows, kind), "id").collect()}
    said = [("user", "Hello"), ("assistant", "Hi")]
    assert [got[n] for n in (1, 2, 3, 4)] == [said] * 4
    assert got[5] == [("user", ""), ("assistant", "")]
    assert (got[6], got[7], got[8]) == ([], None, None)
