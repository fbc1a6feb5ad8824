"""Repaired conversations against every possible way to repair them; all chats are made up."""

import hashlib
import itertools
import random
import re

from demandcast.llm import turn_repair

ROLES = ["user", "assistant", "system", "tool", ""]
TEXTS = ["One.", "Two!", "Three", " \n", "", "Fünf?\t"]


def faults_of(turns):
    found = []
    for at, (role, text) in enumerate(turns):
        if not re.search(r"[^\x20\x09-\x0D]", text):
            found.append("blank")
        elif (role, text) in turns[:at]:
            found.append("duplicate")
        else:
            last = re.findall(r"[^\x20\x09-\x0D]", text)[-1]
            found.append("" if last in ".!?" else "truncated")
    return found


def all_repairs(turns):
    """(cost, audit, repaired turns) of every repair with at most two insertions."""
    faults = faults_of(turns)
    choices = []
    for (role, text), fault in zip(turns, faults):
        extra = 5 if fault == "truncated" else 0
        own = [(2, "D", None)]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", (role, text))] * bool(role)
            own += [(extra + 1, "R", (r, text)) for r in ("user", "assistant")]
        choices.append(own)
    inserted = [(5, "I", ("user", "")), (5, "I", ("assistant", ""))]
    for count in range(3):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), count):
            slots = []
            for at in range(len(turns) + 1):
                slots += [inserted] * places.count(at) + choices[at : at + 1]
            for edits in itertools.product(*slots):
                left = [turn for _, _, turn in edits if turn]
                if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in left)):
                    yield sum(e[0] for e in edits), "".join(e[1] for e in edits), left


def test_repairs_are_the_cheapest_and_first_by_letter(spark):
    rng = random.Random(5)
    chats = {n: [(rng.choice(ROLES[: 3 + n % 3]), rng.choice(TEXTS)) for _ in range(n % 5)] for n in range(120)}
    chats[200] = [("user", "Hi."), ("assistant", "Yes."), ("assistant", "No."), ("user", "Ok")]
    rows = [(conv, turn * 2, *said) for conv, turns in chats.items() for turn, said in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS present", "2 AS audit")
    ids = spark.createDataFrame([(c,) for c in chats] * 2, "conv_id long")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(table.repartition(3), conversations=ids, with_turns=True).collect()}
    assert set(got) == set(chats)
    for conv, turns in chats.items():
        row, faults = got[conv], faults_of(turns)
        cost, audit, left = min(all_repairs(turns), key=lambda repair: repair[:2])
        assert (row.cost, row.audit, [tuple(t) for t in row.turns]) == (cost, audit, left), turns
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(turns)]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert row.gaps == max(0, len(turns) - 1)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()


def test_odd_rows_have_defined_results(spark):
    schema = "conv_id string, turn int, role string, text string"
    rows = [
        ("a", None, "assistant", "Late."), ("a", None, None, "Who?"), ("a", 3, "user", None), ("a", 3, "user", None),
        (None, 1, "user", "no id"), ("long", 0, "user", "é" * 1_000_000 + "."), ("long", 9, "assistant", "x. " * 300_000),
    ]
    got = {r.conv_id: r for r in turn_repair.repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"a", "long"}
    assert (got["a"].audit, got["a"].cost, got["a"].gaps, got["a"].blank) == ("RKDD", 5, 0, 2)
    assert (got["long"].audit, got["long"].gaps, got["long"].cost) == ("KK", 8, 0)
    empty = turn_repair.repair_conversations(spark.createDataFrame([], schema))
    assert empty.count() == 0


def test_long_conversations_are_searched_in_reasonable_time():
    rng = random.Random(2)
    turns = [("-" if rng.random() < 0.9 else rng.choice("bdt")) + ("ua"[n % 2] if rng.random() < 0.95 else rng.choice("uas")) for n in range(3000)]
    edits, cost = turn_repair.cheapest_edits(tuple(turns))
    assert len(edits) >= 3000 and cost > 0
    # The same by the cost of every prefix, as a check on long inputs.
    best = {0: 0}
    for turn in turns:
        for _ in range(2):
            for state, spent in list(best.items()):
                after = turn_repair._AFTER[state][turn_repair._MISSING[state]]
                best[after] = min(best.get(after, 1 << 60), spent + 5)
        new = {}
        for state, spent in best.items():
            for _, price, at, after in turn_repair._moves((turn,), 0, state):
                if at:
                    new[after] = min(new.get(after, 1 << 60), spent + price)
        best = new
    for state, spent in list(best.items()):
        after = turn_repair._AFTER[state][turn_repair._MISSING[state]]
        best[after] = min(best.get(after, 1 << 60), spent + 5)
    assert cost == min(best.get(0, 1 << 60), best.get(3, 1 << 60))
