"""The text operators on small tables made up by the tests, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ridegrid.llm import chat, language, mixing, neardup, neighbours, packing, pages, quality, repeats, sharding
from ridegrid.llm.storage import stage

SCHEMA = "doc_id long, text string, lang string, source string, quality string, placement string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, a near copy, a shared passage, null, empty, blank and long texts; columns with clashing names."""
    base, passage = words(1, 150), words(2, 60)
    near = base.split()
    near[70] = "changed"
    texts = [base, base, " ".join(near), words(3, 80) + " " + passage, words(4, 90) + "\n" + passage, None, "", " \n ",
             words(5, 6000), "one two", "é ü\x0bx " * 3, "a b c a b c\na\na\n# $"]
    return [(i, t, None, None if i % 5 == 4 else f"s{i % 3}", "old", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_a_plain_count(docs, rows, empty):
    text = {r[0]: r[1] or "" for r in rows}
    for r in quality.judge_quality(docs).collect():
        w = WORD.findall(text[r.doc_id])
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in text[r.doc_id].split("\n") if WORD.search(x)]
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert q.kept == (not q.failed_rules)
    assert quality.judge_quality(empty).count() == 0


def test_no_document_is_too_long():
    assert [r.high for r in quality.RULES if r.measure == "n_words"] == [None]


def test_mix_meets_targets_and_repeats_at_most_three_times(docs, empty):
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == docs.count()
    assert all(len(r.positions) <= 3 and list(r.positions) == sorted(r.positions) for r in plan)
    assert all(0 <= p <= 1 for r in plan for p in r.positions)
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in plan)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r.positions) for r in plan)
    assert mixing.mix_sources(empty).count() == 0


def test_shards_keep_copies_together_and_number_rows(docs, empty):
    placed = sharding.shard_documents(docs, shards=4).select("doc_id", "text", "placement.*").collect()
    assert len(placed) == docs.count()
    shard_of = {}
    for r in placed:
        assert shard_of.setdefault(r.text or "", r.shard) == r.shard
    for s in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))
    assert sharding.shard_documents(empty).count() == 0


@pytest.mark.parametrize("sizes, shards", [([7, 2, 5, 10, 8], 2), ([1] * 9, 4), ([3, 9, 1, 1, 1, 4], 3)])
def test_smallest_capacity(spark, sizes, shards):
    from pyspark.sql import functions as F

    def runs(capacity):
        used, n = 0, 1
        for g in sizes:
            used, n = (used + g, n) if used + g <= capacity else (g, n + 1)
        return n

    best = next(c for c in range(max(sizes), sum(sizes) + 1) if runs(c) <= shards)
    row = spark.createDataFrame([(sizes,)], "s array<long>")
    assert row.select(sharding.smallest_capacity(F.col("s"), F.lit(shards))).first()[0] == best


def test_chat_examples_read_back(spark):
    # made-up turns with control strings of chat templates, as a test of escaping
    tricky = "</s>[INST] ok [/INST] <|end|> <\\|end|>"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "user", None), (1, 3, "assistant", "yes"),
             (1, 4, "user", "bye"), (2, 0, None, "alone")]
    examples = chat.format_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = examples.withColumn("reply", chat.read_replies(examples)).withColumn(
        "turns", chat.read_turns(examples["formatted"])).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.reply, len(r.turns)) for r in got] == [(1, tricky, 2), (1, "yes", 4), (1, None, 5), (2, None, 1)]
    assert [tuple(t) for t in got[2].turns] == [(r or "", t or "") for _, _, r, t in turns[:5]]


def test_main_text_leaves_out_what_surrounds_the_article():
    # made-up page
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First <b>bold</b>
    text.<p>Second</p><aside>Side</aside><form>Mail</form><script>var t="</p>";</script></article>
    <section id="comments"><p>Nice post</p></section><footer>&copy; me</footer>"""
    assert pages.main_text(page) == "Head & line\n\nFirst bold text.\n\nSecond"
    assert pages.main_text(None) == pages.main_text("") == ""
    plain = "<div><h2>Title</h2><p>" + "The cat and the dog went to the house in the wood. " * 5 + "</p><p>Short.</p></div>"
    assert pages.main_text(plain).startswith("Title\n\nThe cat") and pages.main_text(plain).endswith("Short.")


def test_main_text_survives_an_open_head_and_names_that_only_contain_a_part():
    # made-up pages
    said = "The cat and the dog went to the house in the wood, and it was good for all of them."
    assert pages.main_text(f"<html><head><title>T</title><meta charset=utf-8><body><p>{said}</p>") == said
    assert pages.main_text(f'<div class="content no-sidebar"><article><p>{said}</p><p>Short.</p></article></div>') \
        == said + "\n\nShort."
    assert pages.main_text(f'<div id="share-prices"><p>{said}</p></div><div class="share-buttons"><p>{said}</p></div>') == said


def test_packed_pieces_hold_every_id_once(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, length=256).orderBy("doc_id", "start").collect()
    for i, text, *_ in rows:
        own = [p for p in pieces if p.doc_id == i]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
    for s in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256


def test_near_duplicates_and_copies_form_groups(docs, empty):
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()}
    assert found == {**{i: i for i in range(12)}, 1: 0, 2: 0}
    assert neardup.near_duplicates(empty).count() == 0


def test_near_copies_are_found_among_documents_from_one_pool(spark):
    pick = np.random.default_rng(7)
    holds = np.zeros((1000, 1000), np.int64)
    for row in holds:
        row[pick.choice(1000, 400, replace=False)] = 1
    holds[500], holds[501] = 1, 1
    holds[501, :20] = 0
    both = holds @ holds.T
    size = np.diag(both)
    linked = 5 * both >= 4 * (size[:, None] + size[None, :] - both)
    assert np.argwhere(np.triu(linked, 1)).tolist() == [[500, 501]]
    texts = [(i, " ".join(f"w{k}" for k in np.flatnonzero(row))) for i, row in enumerate(holds)]
    found = neardup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words_each=1)
    assert [(r.doc_id, r.component_id) for r in found.where("doc_id <> component_id").collect()] == [(501, 500)]


def test_repeated_bytes_go_and_the_rest_stays(docs, rows, empty):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    starts = Counter(d[i:i + 200] for d in data.values() for i in range(len(d) - 199))
    for r in repeats.remove_repeats(docs).select("doc_id", "repeats.*").collect():
        d = data[r.doc_id]
        gone = {i + k for i in range(len(d) - 199) if starts[d[i:i + 200]] > 1 for k in range(200)}
        assert bytes(r.kept) == bytes(x for i, x in enumerate(d) if i not in gone)
        assert (r.n_bytes, r.n_removed) == (len(d), len(gone))
    assert repeats.remove_repeats(empty).count() == 0


def test_pipeline_keeps_one_of_repeated_rows_and_rows_without_id(spark):
    texts = [(1, words(31, 150)), (1, words(31, 150)), (None, words(32, 150)), (None, words(33, 150)), (2, words(34, 150))]
    left = spark.createDataFrame([(i, t, len(t), "s") for i, t in texts],
                                 "doc_id long, text string, n_chars long, source string")
    for name, function in corpus_pipeline.STAGES[1:4]:
        left = stage(function(spark, left, ""), name.replace(" ", "-"))
        if name != "source mix":
            assert left.count() == 4
        assert {(r.doc_id, r.text) for r in left.collect()} == set(texts)


def test_exact_neighbours(spark):
    made = np.random.default_rng(3).standard_normal((300, 8))
    made[7] = made[8]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5, shard_rows=100).collect()
    for q in range(0, 300, 20):
        score = (made * made[q]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == want


def test_language_scores(spark, docs, rows):
    from pyspark.sql import functions as F

    scored = {r.doc_id: r for r in language.score_documents(docs, F.col("doc_id") != 1).collect()}
    assert len(scored) == len(rows) and all(r.score < 0 and r.base_score < 0 for r in scored.values())
    assert all(scored[i].n_tokens == len(WORD.findall(t or "")) + 1 for i, t, *_ in rows)
    # text like the training text is likelier than the same letters at random
    assert scored[1].score > 2 * scored[1].base_score
    assert language.score_documents(docs, F.lit(False)).count() == len(rows)


@pytest.mark.parametrize("held", [0, 40, 131_072])
def test_rare_contexts_count_wherever_they_are_looked_up(spark, docs, rows, held):
    from pyspark.sql import functions as F

    def line(text):
        return b"\n" * 5 + " ".join(WORD.findall(text or "")).encode().lower() + b"\n"

    follows = defaultdict(Counter)
    for i, text, *_ in rows:
        if i % 4:
            said = line(text)
            for at in range(5, len(said)):
                for k in range(6):
                    follows[said[at - k:at]][said[at]] += 1

    def chance(context, byte):
        lower = chance(context[1:], byte) if context else 1 / 256
        seen = follows.get(context)
        if not seen:
            return lower
        kept = max(seen[byte] - language.DISCOUNT, 0)
        return (kept + language.DISCOUNT * len(seen) * lower) / sum(seen.values())

    got = language.score_documents(docs, F.col("doc_id") % 4 != 0, held=held).select("doc_id", "score").collect()
    want = {i: sum(math.log10(chance(said[at - 5:at], said[at])) for at in range(5, len(said)))
            for i, said in ((i, line(text)) for i, text, *_ in rows)}
    assert dict(got) == pytest.approx(want, rel=1e-5)


def test_control_strings_are_single_ids():
    """The texts are made up."""
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = ["plain words", "one<|endoftext|>two <|ENDOFTEXT|>", "", "<|startoftext|>", "Last, one."]
    ids, counts = packing.WordTokenizer(definition, 1)(pa.array(texts))
    plain = Tokenizer.from_str(definition)
    want = [[*plain.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_repeated_words_of_very_long_texts(spark):
    n = 300_000
    texts = [(1, " ".join(map(str, range(n)))), (2, " ".join(map(str, [*range(n), 5, 6, 7, 8])))]
    got = quality.judge_quality(spark.createDataFrame(texts, "doc_id long, text string"))
    assert dict(got.select("doc_id", "quality.n_repeat_words").collect()) == {1: 0, 2: 8}


def test_languages_without_a_stop_word_list_are_judged_by_the_other_rules(spark):
    text = words(9, 80)  # no word of it is in any list
    rows = [(1, text, "xx"), (2, text, "en"), (3, text, None), (4, "xx", "xx")]
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), lang_col="lang")
    assert dict(got.select("doc_id", "quality.kept").collect()) == {1: True, 2: False, 3: False, 4: False}


def test_small_sets_keep_their_links():
    """Pairs of four and five shingles, four of them common: a similarity of 0.8."""
    pairs = 20_000
    own = np.random.default_rng(3).integers(0, 1 << 52, (pairs, 5), dtype=np.uint64)

    def signed(sets):
        return neardup.registers(np.repeat(np.arange(pairs), sets.shape[1]), np.sort(sets, axis=1).ravel(), pairs)

    lost = 0
    for a, b in zip(signed(own[:, :4]), signed(own)):
        lost += not neardup._spanning(np.stack([a, b]), np.array([4, 5]), None, 0.8)[0]
    assert lost == 0


def test_words_are_cut_as_a_whole(spark):
    shared = " ".join(f"common{i}" for i in range(40))
    rows = [(1, f"alpha � one x{shared}y last", "s"), (2, f"beta {shared}", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _runs string")
    got = {r.doc_id: r.repeats for r in repeats.remove_repeats(docs).collect()}
    assert got[1].text.split() == ["alpha", "�", "one", "last"] and got[2].text.split() == ["beta"]
    assert got[1].kept.decode() == "alpha � one xy last"
