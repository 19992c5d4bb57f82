"""Conversation repair, web archives and spelling variants against brute-force versions.

All turns, pages and words here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridegrid.llm import dialogue, spelling, warc

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and audit by trying all edits of every turn, from each state, keeping the best."""
    best = {"": (0, "")}
    for turn in [*turns, None]:
        for _ in range(3):  # insertions in front of the turn
            for state, (cost, audit) in list(best.items()):
                for role in set(AFTER[state]) & set("ua"):
                    best[role] = min(best.get(role, (999, "")), (cost + 3, audit + "I"))
        if turn is None:
            return min(best[s] for s in ("", "a") if s in best)
        after = {}
        for state, (cost, audit) in best.items():
            ways = [(state, cost + 4, "D")]
            if turn != "-":
                extra = 3 if turn.isupper() else 0
                ways += [(r, cost + extra + (0 if edit == "K" else 3), edit) for r in AFTER[state]
                         for edit in "KR" if (r == turn.lower() if edit == "K" else r != "s")]
            for to, price, edit in ways:
                after[to] = min(after.get(to, (999, "")), (price, audit + edit))
        best = after


def test_search_finds_the_cheapest_edits():
    pick = random.Random(3)
    for n in [*range(12)] * 25:
        turns = "".join(pick.choice("uuuaaasxUAS-") for _ in range(n))
        for piece in (3, 64):
            cost, moves = dialogue.repair(turns, piece)
            assert (cost, moves.translate(dialogue.AUDIT)) == cheapest(turns), turns


def test_long_conversation_of_one_role():
    cost, moves = dialogue.repair("ua" * 3000 + "u" * 500)
    assert cost == 3 * 250 and moves.count("K") == 6250  # every second of the last turns changes its role


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "cut of"), (2, 5, "assistant", " \n"),
    (3, None, None, None), (3, 2, "tool", "Ran."), (None, 7, "user", "Who am I?"), (4, 0, "assistant", ""),
    (5, 1, "user", "Same number."), (5, 1, "user", "Same number."), (5, 1, "assistant", "Yes."),
]


def test_conversations_are_repaired(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit("old"))
    got = {r.conv_id: r for r in dialogue.repair_conversations(df.repartition(3)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}
    assert (got[1].cost, got[1].audit, got[1].illegal) == (0, "KKK", 0)
    assert got[1].repaired == "system:Be kind.\nuser:Hello?\nassistant:Hi!"
    assert (got[2].gaps, got[2].blank, got[2].duplicate, got[2].truncated, got[2].illegal) == (2, 1, 1, 1, 2)
    assert (got[2].cost, got[2].audit, got[2].repaired) == (11, "KDKD", "user:One.\nassistant:cut of")
    assert (got[3].blank, got[3].gaps, got[3].audit, got[3].repaired) == (1, 0, "DD", "")
    assert (got[None].audit, got[None].repaired) == ("KI", "user:Who am I?\nassistant:")
    assert (got[4].audit, got[4].repaired) == ("D", "")
    assert (got[5].duplicate, got[5].gaps, got[5].repaired.count("Same")) == (1, 0, 1)
    assert dialogue.repair_conversations(df.limit(0)).count() == 0


def test_archives_hold_every_page(spark, tmp_path):
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello"
    bodies = ["<p>é</p>" * 400, "<p>é</p>" * 400, "short", "short", None, "", quoted, "x\r\n\r\n" + quoted + "\r\n\r\nrest",
              "ends with a line end\r\n", "\r\n\r\n\r\n", "\r\n\r\n" + quoted + "\r\n\r\n", "z" * 200_000 + "\r\n\r\ny",
              "\r\r\n\r\n\n", "<p>é</p>" * 400]
    pages = [(i, None if i == 2 else f"http://a.example/{i}\r\nX: y", b) for i, b in enumerate(bodies)]
    pages += [(None, "http://no.id/", "text"), (3, "http://a.example/3", "short")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("old"))
    warc.write_archive(df.repartition(3), str(tmp_path / "a"), compression="none")
    warc.write_archive(df.repartition(3), str(tmp_path / "b"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split, name in (("1000", "a"), (before, "b")):  # records that span many splits, and compressed files
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            got = warc.read_archive(spark, str(tmp_path / name)).collect()
            want = Counter()
            for page_id, _, body in pages:
                again = page_id in (0, 1)
                want[f"<urn:page:{'' if page_id is None else page_id}>", "revisit" if again else "response",
                     "13" if again else None, None if again else body or "", len((body or "").encode()),
                     hashlib.sha1((body or "").encode()).hexdigest()] += 1
            assert Counter((r.record_id, r.record_type, r.refers_to or None, r.payload, r.payload_bytes, r.payload_digest)
                           for r in got) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    warc.write_archive(df.limit(0), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def near(a: str, b: str) -> bool:
    """One character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_pivots_are_the_rarest_apart():
    pick = random.Random(1)
    for _ in range(300):
        prefix = [(p, pick.randint(1, 9)) for p in sorted(pick.sample(range(9), pick.randint(3, 6)))]
        rarest = min(f + g for i, f in prefix for j, g in prefix if j - i >= 2)
        (i, j), often = spelling.pivots(prefix), dict(prefix)
        assert j - i >= 2 and often[i] + often[j] == rarest


def test_variants_match_all_pairs(spark):
    pick = random.Random(5)
    roots = ["".join(pick.choice("abcdéÿ") for _ in range(pick.randint(7, 10))) for _ in range(60)] + ["aaaaaaa", "abababab"]
    words = Counter()
    for w in roots:
        words[w] += pick.choice([2, 30, 400])
        for _ in range(5):
            i, c = pick.randrange(len(w)), pick.choice("abcdéÿ")
            words[pick.choice([w[:i] + w[i + 1:], w[:i] + c + w[i:], w[:i] + c + w[i + 1:]])] += pick.choice([1, 2, 3, 20])
    words |= Counter({"chained": 500, "chainet": 40, "chbinet": 3})
    texts = [(f"{w.upper() if w.isascii() else w}, 1" * n, "old") for w, n in words.items()] + [(None, None), ("", "")]
    df = spark.createDataFrame(texts, "text string, word string").repartition(3)
    counts = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    want, form = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
        want[w] = n, len(others), form[w]
    got = {r.word: r for r in spelling.spelling_variants(df).collect()}
    assert {w: (r.n, r.n_near, r.form) for w, r in got.items()} == want
    for w, r in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert r.root == root and r.form_n == (counts[r.form] if r.form else None)
    assert any(r.form and r.root != r.form for r in got.values())
    assert spelling.spelling_variants(df.limit(0)).count() == 0
