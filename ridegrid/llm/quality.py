"""Quality rules: a table of thresholds compiled into one projection.

Every rule bounds one measure of a document. The measures and all bounds
become expressions of a single ``select``, so a corpus is judged in one scan
without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.columns import SPACE, WORD, let

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his are this at from or an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er",
    "fr": "de la le et les des en un une du est que dans qui pour au par sur pas il ce avec ne se",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
}

SYMBOLS = r"[#*$%&|<>]"
# Up to this many words, a window's hash and its position share one number.
PACKED_WORDS = 1 << 15


@dataclass(frozen=True)
class Rule:
    """Keep a document only while ``low <= measure <= high`` (None: unbounded)."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("length", "n_words", low=50),
    Rule("word_length", "mean_word_chars", low=2, high=14),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.04),
    Rule("repeated_lines", "dup_line_ratio", high=0.4),
    Rule("repeated_words", "repeat_word_ratio", high=0.5),
)


def _repeated_words(w: Column) -> Column:
    """Words inside three-word windows that occur at least twice in ``w``.

    Each window becomes one long: its hash in the high bits, its position in as
    many low bits as the text needs. Sorting these numbers puts equal windows
    side by side, and each repeated one covers three positions. In a text of
    500 words, two different windows are confused about once in 10**11 texts.
    Longer texts than ``PACKED_WORDS`` sort whole hashes with their positions.
    """
    def shift(how: str, x: Column, bits: Column) -> Column:
        return F.call_function(how, x, bits)

    def covered(v: Column) -> Column:
        bits = F.length(F.bin(F.size(v)))
        tagged = let(bits, lambda b: F.transform(
            F.slice(v, F.lit(1), F.greatest(F.size(v) - 2, F.lit(0))),
            lambda x, i: shift("shiftleft", F.xxhash64(x, F.get(v, i + 1), F.get(v, i + 2)), b)
            .bitwiseOR(i.cast("long"))))

        def positions(p: Column) -> Column:
            s, b = p["s"], p["b"]
            twice = F.filter(s, lambda x, j: (shift("shiftright", x, b) == shift("shiftright", F.get(s, j + 1), b))
                             | (shift("shiftright", x, b) == shift("shiftright", F.get(s, j - 1), b)))
            return F.transform(twice, lambda x: x - shift("shiftleft", shift("shiftright", x, b), b))

        repeated = let(F.struct(F.sort_array(tagged).alias("s"), bits.alias("b")), positions)
        return F.size(F.array_distinct(F.flatten(
            F.transform(repeated, lambda i: F.array(i, i + 1, i + 2)))))

    def covered_long(v: Column) -> Column:
        tagged = F.transform(F.slice(v, F.lit(1), F.size(v) - 2), lambda x, i: F.struct(
            F.xxhash64(x, F.get(v, i + 1), F.get(v, i + 2)).alias("h"), i.alias("i")))
        twice = let(F.sort_array(tagged), lambda s: F.filter(s, lambda x, j: F.coalesce(
            x["h"] == F.get(s, j + 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, j - 1)["h"], F.lit(False))))
        return F.size(F.array_distinct(F.flatten(
            F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return let(F.transform(w, lambda x: F.xxhash64(x)), lambda v: F.when(
        F.size(v) <= PACKED_WORDS, covered(v)).otherwise(covered_long(v)))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _measures(text: Column, parts: Column) -> Column:
    """Counts of a text; ``parts`` is the text cut at every white-space character."""
    listed = {x for words in STOP_WORDS.values() for x in words.split()}
    stop = sorted(listed | {x.capitalize() for x in listed} | {x.upper() for x in listed})
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return let(F.array_remove(parts, ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.length(text) - F.size(parts) + 1).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: x.isin(stop))).cast("long").alias("n_stop_words")))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                  lang_col: str | None = None) -> DataFrame:
    """Add a struct column ``quality`` with all measures and the verdict.

    Fields: the counts ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words`` (words in three-word windows found at
    least twice) and ``n_stop_words``; the ratios the rules bound;
    ``failed_rules``, the names of the rules a document breaks; and ``kept``.

    A null text counts as an empty one: no words, so the length rule rejects it.
    Ratios of an empty whole are 0. Repeated rows get equal verdicts. A column
    named ``quality`` in the input is replaced, all others are passed through. Texts
    of any length are read as a whole; an empty table gives an empty one.

    ``lang_col`` names a column of language codes. Where it holds a language without
    a list in ``STOP_WORDS``, the stop-word ratio is not judged.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = let(F.split(text, SPACE), lambda parts: _measures(text, parts))

    def verdict(c: Column) -> Column:
        n = c["n_words"]
        ratios = {
            "mean_word_chars": _ratio(c["word_chars"], n),
            "symbol_ratio": _ratio(c["n_symbols"], c["word_chars"]),
            "stop_word_ratio": _ratio(c["n_stop_words"], n),
            "dup_line_ratio": _ratio(c["lines"]["n_dup_lines"], c["lines"]["n_lines"]),
            "repeat_word_ratio": _ratio(c["n_repeat_words"], n),
        }
        known = {"n_words": n, **ratios}
        broken = []
        for rule in rules:
            m = known[rule.measure]
            outside = F.lit(False)
            judged = F.lit(True)
            if lang_col and rule.measure == "stop_word_ratio":
                judged = F.coalesce(F.col(lang_col).isin(list(STOP_WORDS)), F.lit(True))
            if rule.low is not None:
                outside = outside | (m < rule.low)
            if rule.high is not None:
                outside = outside | (m > rule.high)
            broken.append(F.when(judged & outside, F.lit(rule.name)))
        plain = [c[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stop_words")]
        failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
        return let(failed, lambda f: F.struct(
            *plain, c["lines"]["n_lines"].alias("n_lines"), c["lines"]["n_dup_lines"].alias("n_dup_lines"),
            *[m.alias(name) for name, m in ratios.items()],
            f.alias("failed_rules"), (F.size(f) == 0).alias("kept")))

    return docs.withColumn("quality", let(counts, verdict))
