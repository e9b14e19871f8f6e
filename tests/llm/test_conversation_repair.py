"""Conversation repair against trying out every edit. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from cabmetrics.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, fault string, reading int"
INSERTS = [part for size in range(3) for part in itertools.product(["user", "assistant"], repeat=size)]


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        if not text.strip(" \t\n\x0b\x0c\r"):
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if text.rstrip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def best_of_all_edits(rows):
    """Try every way to keep, change or delete each turn and to insert up to two anywhere."""
    options = []
    for (role, text), fault in zip(rows, faults(rows)):
        choices = [("D", 3, [])]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            choices += [("K", extra, [(role, text)]), *[("R", 2 + extra, [(new, text)]) for new in ("user", "assistant")]]
        options += [[("I" * len(new), 2 * len(new), [(r, "") for r in new]) for new in INSERTS], choices]
    options.append([("I" * len(new), 2 * len(new), [(r, "") for r in new]) for new in INSERTS])
    best = None
    for combination in itertools.product(*options):
        result = [turn for _, _, turns in combination for turn in turns]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in result)):
            found = sum(cost for _, cost, _ in combination), "".join(letter for letter, _, _ in combination), result
            best = found if best is None or found[:2] < best[:2] else best
    return best


def test_cheapest_edits_match_trying_them_all(spark):
    draw = random.Random(5)
    conversations = {
        i: [(draw.choice(["user", "assistant", "user", "assistant", "system", "tool"]), draw.choice(["One.", "Two!", "Three?", "cut off", "also cut", " \n"])) for _ in range(i % 4)]
        for i in range(60)
    }
    rows = [(i, turn, role, text, "x", "x", 7) for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 3]], "conv_id bigint")
    found = {r.conv_id: r for r in repair_report(table, ids).collect()}
    assert set(found) == set(conversations)
    for i, turns in conversations.items():
        cost, audit, result = best_of_all_edits(turns)
        assert (found[i].cost, found[i].audit) == (cost, audit), turns
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
        assert [found[i][name] for name in ("blank", "duplicate", "truncated")] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]
    kept = repair_conversations(table).where("edit <> 'D'").orderBy("conv_id", "position").collect()
    for i, turns in conversations.items():
        assert [(r.role, r.text) for r in kept if r.conv_id == i] == best_of_all_edits(turns)[2]


def row_by_row(rows):
    """Cost and letters of long conversations, one turn after another."""
    following = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    plans = {"": (0, ""), "s": (4, "II"), "u": (2, "I"), "a": (0, "")}
    for (role, _), fault in reversed(list(zip(rows, faults(rows)))):
        used = {}
        for state, (cost, letters) in plans.items():
            new = "a" if state == "u" else "u"
            choices = [(cost + 3, "D" + letters)]
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                choices.append((plans[new][0] + 2 + extra, "R" + plans[new][1]))
                if (state, role[0]) in following:
                    cost, letters = plans[following[state, role[0]]]
                    choices.append((cost + extra, "K" + letters))
            used[state] = min(choices)
        for _ in range(3):
            for state in used:
                cost, letters = used["a" if state == "u" else "u"]
                used[state] = min(used[state], (cost + 2, "I" + letters))
        plans = used
    return plans[""]


@pytest.mark.parametrize("seed", range(3))
def test_long_runs(spark, seed):
    draw = random.Random(seed)
    turns = []
    for run in range(12):
        role, end = draw.choice(["user", "assistant", "system"]), draw.choice([".", ""])
        turns += [(role, f"run {run} turn {i}{end}") for i in range(draw.choice([1, 2, 37, 300]))]
    table = spark.createDataFrame([(1, i, role, text, None, None, None) for i, (role, text) in enumerate(turns)], SCHEMA)
    found = repair_report(table).first()
    assert (found.cost, found.audit) == row_by_row(turns)


def test_odd_rows(spark):
    rows = [
        (None, None, None, None), (None, 5, "user", "Hi."), (None, 9, "assistant", "Hello."),
        (1, None, "user", "First."), (1, 3, "assistant", "Then."), (1, 3, "assistant", "Then."), (1, 7, "", "No role."),
        (2, 0, "user", "long " * 200_000 + "."), (2, 1, "assistant", "Yes."),
    ]
    table = spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)
    found = {r.conv_id: r for r in repair_report(table).collect()}
    assert (found[None].gaps, found[None].blank, found[None].illegal, found[None].audit) == (3, 1, 1, "DKK")
    assert (found[1].gaps, found[1].duplicate, found[1].illegal, found[1].cost, found[1].audit) == (3, 1, 2, 6, "KKDD")
    assert (found[2].cost, found[2].audit) == (0, "KK")
    assert repair_report(table.where("false")).collect() == repair_conversations(table.where("false")).collect() == []
