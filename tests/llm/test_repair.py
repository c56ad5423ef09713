import itertools
import random
import re

from termweave.llm.repair import repaired_conversations

INSERTS = ["", "u", "a", "ua", "au"]
FULL = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Tries every edit of every turn, with up to two new turns at every place."""
    found = faults(turns)
    choices = []
    for (role, text), fault in zip(turns, found):
        stay = 5 if fault == "truncated" else 0
        edits = [(2, "D", None)]
        if fault not in ("blank", "duplicate"):
            edits += [(stay, "K", (role, text))] + [(1 + stay, "R", (r, text)) for r in FULL.values()]
        choices += [[(5 * len(x), "I" * len(x), [(FULL[c], "") for c in x]) for x in INSERTS], [(c, e, [t] if t else []) for c, e, t in edits]]
    choices.append([(5 * len(x), "I" * len(x), [(FULL[c], "") for c in x]) for x in INSERTS])
    best = None
    for way in itertools.product(*choices):
        cost, audit = sum(w[0] for w in way), "".join(w[1] for w in way)
        if best is not None and (cost, audit) >= best[:2]:
            continue
        result = [t for w in way for t in w[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in result)):
            best = cost, audit, result
    return best


def test_repairs_agree_with_trying_every_edit(spark):
    draw = random.Random(3)
    # made-up turns for the test
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Hi.", "Why?", "Cut off", " \n", "", "Well! ", "No."]
    given = {c: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 4))] for c in range(150)}
    rows = [(c, 3 * i, role, text, i) for c, turns in given.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    got = {r["conv_id"]: r for r in repaired_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")).collect()}
    assert got.keys() == given.keys()
    for c, turns in given.items():
        r, found = got[c], faults(turns)
        assert (r["cost"], r["audit"], [tuple(t) for t in r["repaired"]]) == cheapest(turns), turns
        assert [r[k] for k in ("blank", "duplicate", "truncated")] == [found.count(k) for k in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in turns]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r["gaps"] == 2 * (len(turns) - 1)


def test_null_values_repeated_numbers_and_long_conversations(spark):
    rows = [("n", None, "user", "First."), ("n", 4, "assistant", "Second."), ("n", 4, "user", "Third."), ("n", 7, None, None), (None, None, "user", "Alone.")]
    rows += [("long", i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(5001)]
    got = {r["conv_id"]: r for r in repaired_conversations(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()}
    assert (got["n"]["gaps"], got["n"]["audit"], got["n"]["blank"]) == (2, "KKDD", 1)
    assert (got[None]["gaps"], got[None]["audit"], got[None]["cost"]) == (0, "D", 2)
    # It starts with an assistant turn, which goes.
    assert (got["long"]["cost"], got["long"]["audit"]) == (2, "D" + "K" * 5000)


def test_no_conversations(spark):
    assert repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
