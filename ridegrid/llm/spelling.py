"""Words of a corpus grouped with their spelling variants.

Two words are near if one inserted, deleted or replaced character leads from one
to the other. ``spelling_variants`` counts the words of all texts and finds every
near pair among them by pivotal grams:

* A word's bigrams are ordered from rare to frequent; the three rarest, and those
  as frequent as the third, are its prefix.
* Two bigrams of the prefix that do not overlap are its pivots, chosen for least
  total frequency by dynamic programming. One edit can break one of them only.
* So of two near words, the one whose prefix ends with the rarer bigram keeps a
  pivot that the other has in its prefix: the first pivot if the edit is behind it,
  else the second.
* The place of the edit tells what else both words share (``_parts``): all up to the
  first pivot and the last two letters, say, or all but the last two letters. Pairs
  that share such a part, with lengths at most one apart, are compared in full.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.columns import ASCII_LOWER, ASCII_UPPER
from ridegrid.llm.storage import stage
from ridegrid.session import ship_package

LETTERS = r"[a-zÀ-ÿ]"
LEAST_LENGTH = 7
LEAST_COUNT = 2
TIMES = 10        # how much more frequent a form is than its variant
PREFIX = 3        # bigrams that one edit can break, and one more


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): maximal runs of Latin letters of at least ``least_length``, A-Z in lower case."""
    lower = F.translate(text_col, ASCII_UPPER, ASCII_LOWER)
    runs = F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def pivots(prefix: list[tuple[int, int]]) -> list[int]:
    """Places of the two bigrams of ``prefix`` (place, frequency) that do not overlap and are rarest together."""
    best: dict[int, tuple[int, list[int]]] = {0: (0, [])}   # number chosen: frequency, places
    ended: list[tuple[int, dict]] = []                      # the same, up to each place seen
    for place, frequency in sorted(prefix):
        free = next((b for at, b in reversed(ended) if at <= place - 2), {0: (0, [])})
        best = dict(best)
        for k, (total, places) in free.items():
            if k < 2:
                way = total + frequency, [*places, place]
                best[k + 1] = min(best.get(k + 1, way), way)
        ended.append((place, best))
    return best[2][1]


def _parts(word: str, first: list[int], second: list[int]) -> set[str]:
    """What an edit leaves of ``word`` if it is behind a bigram at one of the places
    ``first``, but not among the last two letters, or in front of one at ``second``, but
    not among the first two."""
    return {f"{word[:i + 2]}>{word[-2:]}" for i in first} | {f"{word[:2]}<{word[i:]}" for i in second}


def _grams(words: DataFrame) -> DataFrame:
    """Every word with the parts it looks for (``asked``) and those it is found by (``known``), each with a length."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))
    # two letters out of 90: 8,100 bigrams at most, whatever the corpus
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    frequency = {r["gram"]: r["count"] for r in counts.collect()}
    shared = words.sparkSession.sparkContext.broadcast(frequency)

    def choose(word: str, n: int) -> tuple:
        size, often = len(word), shared.value
        placed = sorted((often[word[i:i + 2]], word[i:i + 2], i) for i in range(size - 1))
        prefix = [p for p in placed if p[:2] <= placed[PREFIX - 1][:2]]
        places = [i for _, _, i in prefix]
        first, second = pivots([(i, f) for f, _, i in prefix])
        asked = [(p, size + d) for p in _parts(word, [first], [second]) for d in (-1, 0, 1)]
        # an edit among the last or first two letters; a longer word has one more there
        asked += [(part, size + d) for part in (word[:-2] + ">", "<" + word[2:]) for d in (0, 1)]
        known = [*_parts(word, places, places), word[:-2] + ">", word[:-3] + ">", "<" + word[2:], "<" + word[3:]]
        return word, n, [{"part": p, "size": d} for p, d in asked], [{"part": p, "size": size} for p in known]

    def run(batches):
        for pdf in batches:
            yield pd.DataFrame(map(choose, pdf["word"], pdf["n"]), columns=["word", "n", "asked", "known"])

    part = "array<struct<part string, size int>>"
    return words.mapInPandas(run, f"word string, n long, asked {part}, known {part}")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of near words of ``words`` (word, n).

    Words need at least five letters, so that two bigrams fit side by side and the ends stay apart.
    """
    ship_package(words.sparkSession)
    chosen = stage(_grams(words), "word-parts")
    known = chosen.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline("known"))
    asked = chosen.select("word", "n", F.inline("asked"))
    met = asked.join(known, ["part", "size"]).where(F.levenshtein("word", "near", 1) == 1)
    pairs = met.select("word", "n", "near", "near_n")
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                        F.col("n").alias("near_n"))
    return pairs.unionByName(back).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): forms followed to the last. A form is ``TIMES`` as frequent, so chains are short."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text_col: str = "text", times: int = TIMES) -> DataFrame:
    """Every word of the texts with its usual form: (word, form, root, n, n_near, form_n).

    ``form`` is the near word that occurs most (of equals the first in code-point
    order) if it occurs at least ``times`` as often, else null; ``root`` follows forms
    to the last and is the word itself without one. Null and empty texts have no
    words, texts of any length count whole, repeated rows count again, and empty
    tables give no rows. Other columns are ignored.
    """
    words = stage(count_words(docs, text_col), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"),
                                                 F.first("n").alias("own"))
    usual = -F.col("best.rank") >= times * F.col("own")
    near = stage(near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                             F.when(usual, -F.col("best.rank")).alias("form_n")), "near-words")
    found = words.join(near, "word", "left").join(_roots(near.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
