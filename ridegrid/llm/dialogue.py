"""Repair of damaged conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn and then user and
assistant in turns. ``repair_conversations`` finds blank, repeated and cut-off
turns and edits each conversation into a sound one: keep a turn, change its role,
delete it, or insert an empty one. Blank and repeated turns have to go.

Every turn becomes one letter, so the search sees short texts only. It is
iterative-deepening A*: a depth-first search that tries edits in ASCII order and
turns back where cost plus the least cost to come exceeds a bound, which grows
until a search succeeds; the first path found is the cheapest, and of the
cheapest the first in ASCII order. States that failed are remembered with the
budget they failed with.

Long conversations are searched in pieces of ``PIECE`` turns, from every state a
piece can start in to every state it can end in, and the pieces are chained. So
the work grows with the number of turns.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.session import ship_package

PIECE = 64
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
# What may follow: nothing said yet, after system, after user, after assistant.
BEGIN, AFTER = "", {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ENDS = ("", "a")
FAR = float("inf")

# Moves, one letter each: D deletes, K keeps; U and A change the role to user or
# assistant; u and a insert such a turn.
AUDIT = str.maketrans("UAua", "RRII")


def _edits(turn: str | None, state: str):
    """(move, cost, next state, turns used) in the ASCII order of the audit's letters D, I, K, R.

    ``turn`` is the role's initial, upper-case if cut off; ``-`` has to be
    deleted, None stands for the end.
    """
    follows = AFTER[state]
    if turn is not None:
        yield "D", DELETE, state, 1
    for role in "ua":
        if role in follows:
            yield role, INSERT, follows[role], 0
    if turn is None or turn == "-":
        return
    extra = CUT_OFF if turn.isupper() else 0
    if turn.lower() in follows:
        yield "K", extra, follows[turn.lower()], 1
    for role in "ua":
        if role in follows:
            yield role.upper(), REROLE + extra, follows[role], 1


@lru_cache(maxsize=4096)
def search(turns: str, start: str, end: str) -> tuple[float, str]:
    """Cost and moves of the cheapest edits that lead from state ``start`` to ``end``."""
    least = [0] * (len(turns) + 1)  # no edit of the turns to come is cheaper
    for i in range(len(turns) - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE if turns[i] == "-" else CUT_OFF if turns[i].isupper() else 0)
    if start == end and end in (BEGIN, "s"):
        return DELETE * len(turns), "D" * len(turns)  # all other edits lead away
    if end == BEGIN or end == "s" and (start != BEGIN or "s" not in turns.lower()):
        return FAR, ""  # only a system turn that is kept leads to "s", and nothing to the beginning
    if end == "s":
        least = [max(x, DELETE * (len(turns) - i - 1)) for i, x in enumerate(least)]
    bound = least[0]
    while True:
        failed: dict[tuple[int, str], int] = {}
        beyond = FAR
        # one entry per step of the path: place, state, cost so far, edits still to try
        path, moves = [(0, start, 0, _edits(turns[0] if turns else None, start))], []
        while path:
            i, state, cost, edits = path[-1]
            for move, price, after, used in edits:
                at, total = i + used, cost + price
                if total + least[at] > bound:
                    beyond = min(beyond, total + least[at])
                elif failed.get((at, after), -1) < bound - total:
                    moves.append(move)
                    if at == len(turns) and after == end:
                        return total, "".join(moves)
                    path.append((at, after, total, _edits(turns[at] if at < len(turns) else None, after)))
                    break
            else:
                failed[i, state] = max(failed.get((i, state), -1), bound - cost)
                path.pop()
                if moves:
                    moves.pop()
        bound = beyond


def repair(turns: str, piece: int = PIECE) -> tuple[int, str]:
    """Cost and moves that make a conversation sound; ``turns`` holds a letter per turn."""
    best = {BEGIN: (0, "", "")}
    for i in range(0, len(turns), piece):
        step = {}
        for start, (cost, audit, moves) in best.items():
            for end in AFTER:
                price, more = search(turns[i:i + piece], start, end)
                if price < FAR:
                    way = cost + price, audit + more.translate(AUDIT), moves + more
                    step[end] = min(step.get(end, way), way)
        best = step
    cost, _, moves = min(best[end] for end in ENDS if end in best)
    return cost, moves


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text), a null one included.

    Turns are taken by number, null first, and equal numbers by role and text. A
    null role or text counts as one space. A turn is ``blank`` without a character
    other than ASCII white space, ``duplicate`` if role and text came earlier,
    ``truncated`` if its last such character ends no sentence; the first that holds
    counts. Returns these counts, ``gaps`` (numbers missing between the first and
    the last), ``illegal`` (neighbours whose roles may not follow each other),
    ``cost``, ``audit`` (an edit's initial each: Delete, Insert, Keep, Rerole) and
    ``repaired``, lines of ``role:text``. Other columns are ignored; an empty table
    gives none. A conversation is one value of the result, so it has to fit memory.
    """
    ship_package(turns.sparkSession)
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", F.md5(F.col("text").cast("binary"))).orderBy("turn")
    nth = F.row_number().over(same)
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "b").when(F.col("nth") > 1, "d")
             .when(~last.isin(".", "!", "?"), "t").otherwise(""))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = (F.when(F.col("fault").isin("b", "d"), "-").when(F.col("fault") == "t", F.upper(known)).otherwise(known))
    rows = plain.withColumn("nth", nth).withColumn("fault", fault).withColumn("letter", letter).withColumn("initial", initial)
    whole = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "nth", "letter", "initial"))).alias("rows"),
        *[F.count_if(F.col("fault") == k).alias(name) for k, name in
          (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))],
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))

    @F.pandas_udf("cost long, moves string")
    def edits(letters: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([repair(x) for x in letters], columns=["cost", "moves"])

    roles = F.transform("rows", lambda r: r["initial"])
    pairs = F.zip_with(F.slice(roles, 1, F.size("rows") - 1), F.slice(roles, 2, F.size("rows")), lambda a, b: F.concat(a, b))
    found = whole.withColumn("illegal", F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long")) \
        .withColumn("edits", edits(F.array_join(F.transform("rows", lambda r: r["letter"]), "")))

    def inserted(move):
        return F.when(move == "u", "user:").otherwise("assistant:")

    def lines(row, moves):
        """A turn's line after those inserted in front of it; null if deleted."""
        own = F.right(moves, F.lit(1))
        role = F.when(own == "K", row["role"]).when(own == "U", "user").when(own == "A", "assistant")
        before = F.transform(F.filter(F.split(moves, ""), lambda m: m.isin("u", "a")), inserted)
        return F.concat(before, F.array(F.concat(role, F.lit(":"), row["text"])))

    per_turn = F.regexp_extract_all("edits.moves", F.lit("([ua]*[DKUA])"), F.lit(1))
    at_end = F.filter(F.split(F.regexp_extract("edits.moves", "([ua]*)$", 1), ""), lambda m: m != "")
    said = F.concat(F.flatten(F.zip_with("rows", per_turn, lines)), F.transform(at_end, inserted))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost",
                        F.translate("edits.moves", "UAua", "RRII").alias("audit"), F.array_join(said, "\n").alias("repaired"))
