"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchwright.llm import (
    language, line_templates, mixing, near_duplicates, order_minhash, packing, quality, sentence_spans, toxicity, vector_search,
)

DOCS = "doc_id long, text string, source string, n string"
SYLLABLES = "ba ke li mo nu pra ste vio zan dor fel gim".split()


def prose(seed: int, words: int) -> str:
    """Invented sentences."""
    draw = random.Random(seed)
    made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(made))


def odd_rows() -> list[tuple]:
    """Null, empty, blank, very long, repeated and id-less rows, with a column whose name an operator might use itself."""
    return [(1, None, None, "a"), (2, "", "x", None), (3, " \n\t ", "x", "b"), (4, prose(4, 30000), "y", "c"), (5, "short", "y", "d"),
            (5, "short", "y", "d"), (None, prose(9, 40), "y", "e"), (7, "ß İ 漢字 é don't 12.5%", None, "f")]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_returns_every_id_once(spark, tokenizer_file):
    from tokenizers import Tokenizer

    rows = odd_rows() + [(i, prose(i, i * 7), "z", "") for i in range(10, 90)]
    rows += [(200, "<|endoftext|>", "z", ""), (201, f"end<|endoftext|> of <|startoftext|>{prose(1, 9)} <|endoftext", "z", "")]
    whole = Tokenizer.from_file(tokenizer_file)
    want = collections.Counter(tuple(whole.encode(t or "", add_special_tokens=False).ids + [2]) for _, t, _, _ in rows)
    pieces = packing.pack_documents(spark.createDataFrame(rows, DOCS).coalesce(2), tokenizer_file, window=256).collect()
    once = [p for p in pieces if p.doc_id not in (5, None)]
    got = collections.defaultdict(dict)
    for p in once:
        got[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4")
    joined = [tuple(np.concatenate([parts[s] for s in sorted(parts)]).tolist()) for parts in got.values()]
    assert not collections.Counter(joined) - want and len(joined) == len(rows) - 3
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_mixing_brings_sources_to_their_shares(spark):
    rows = [(i, "t", "large" if i % 10 else None, "") for i in range(20000)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, evenness=0.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["large"] == pytest.approx(10000, rel=0.05) and counts[None] == pytest.approx(10000, rel=0.05)
    copies = [r["count"] for r in mixed.where("source is null").groupBy("doc_id").count().collect()]
    assert np.var(copies + [0] * (2000 - len(copies))) == pytest.approx(5, rel=0.2)
    assert mixed.columns == docs.columns and mixing.mix_sources(docs.where("false")).count() == 0
    large = spark.range(2000).select(mixing.poisson_count(F.xxhash64("id"), F.lit(1300.0)).alias("n")).agg(F.avg("n"), F.stddev("n")).first()
    assert large[0] == pytest.approx(1300, abs=4) and large[1] == pytest.approx(1300 ** 0.5, rel=0.1)


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    rows = [r[:2] for r in odd_rows() if r[0] not in (5, None)]
    for group in range(6):
        base = prose(100 + group, 150).split()
        for copy in range(25):
            words = base.copy()
            for _ in range(copy % 9):
                words[draw.randrange(len(words))] = "edit" + str(draw.random())
            rows.append((1000 - 30 * group - copy, " ".join(words)))
    sets = {i: near_sets(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_near_duplicates_on_both_sides_of_4096_bytes(spark):
    words = (prose(7, 2000)[:4000].rsplit(" ", 1)[0]).split()
    short, long = " ".join(words), " ".join(words + prose(8, 40).split())
    assert len(short) < 4096 < len(long)
    rows = [(1, short), (2, long), (3, "x" * 5000), (4, "x" * 4999 + "y"), (5, "x" * 5000)]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 3}


def test_windows_close_one_by_one_at_the_limit():
    windows, closed = packing.Windows(100, 0, most_open=5), []
    for i in range(200):
        rows = list(windows.add(i, bytes(4 * (51 + i % 40))))
        closed.append(len({r[5] for r in rows}))
        assert windows.counts.sum() < 5
    assert max(closed) <= 1 and sum(closed) > 50


def near_sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_recurring_lines_are_dropped_and_copies_left_whole(spark):
    rows = [(10 + i, f"{prose(i, 60)}\nPage {i} of the printed catalogue\n{prose(i + 500, 40)}", "s", "") for i in range(30)]
    rows += [(100 + i, prose(900, 60) + "\n" + prose(901, 50), "s", "") for i in range(12)]
    docs = spark.createDataFrame(rows + odd_rows(), DOCS)
    left = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert all(left[10 + i].text == rows[i][1].replace(f"Page {i} of the printed catalogue\n", "") for i in range(30))
    assert all(left[100 + i].text == rows[30][1] for i in range(12))
    assert left[1].text is None and left[2].text == "" and left[4].text == odd_rows()[3][1] and left[7].n == "f"
    assert line_templates.drop_recurring_lines(docs.where("false")).count() == 0


def test_notices_are_dropped_from_short_texts_and_from_copies(spark):
    notice = prose(902, 40)
    rows = [(i, f"{notice}\n{prose(i, 12)}") for i in range(12)]
    rows += [(100 + i, f"{notice}\n{prose(903, 60)}\n{prose(904, 50)} {prose(i, 2)}") for i in range(15)]
    left = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {i: text.removeprefix(notice + "\n") for i, text in rows}


def test_templates_that_begin_alike_are_told_apart(spark):
    # Made-up notices with a word as their field; all have as many words and the same first three.
    kinds = ["This page was printed by {} for members of the club", "This page was last changed when {} moved to another server",
             "This page was translated from {} with help of our readers"]
    rows = [(20 * k + i, f"{prose(i + 40 * k, 60)}\n{kind.format('name' + SYLLABLES[i % 12] + SYLLABLES[i // 12])}")
            for k, kind in enumerate(kinds) for i in range(14)]
    assert len({len(kind.split()) for kind in kinds}) == 1
    left = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {i: text.split("\n")[0] for i, text in rows}


def test_notices_are_found_among_other_lines_of_their_node(spark):
    # Made-up notices: half of them share their field's word with a hundred other lines that begin alike.
    def name(i):
        return "name" + SYLLABLES[i % 12] + SYLLABLES[i // 12 % 12]

    rows = [(i, f"{prose(i, 60)}\nThis page was {'made' if i < 6 else name(i)} for members of the club") for i in range(12)]
    rows += [(100 + i, f"{prose(i + 20, 60)}\nThis page was made {' '.join(name(i + 29 * k) + 'abcde'[k] + name(i * 7) for k in range(5))}")
             for i in range(100)]
    left = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {i: text.split("\n")[0] if i < 12 else text for i, text in rows}


def test_repeated_passages_stay_once(spark):
    passage = prose(77, 63)
    rows = [(10 + i, f"{prose(i, 36)} {passage} {prose(i + 50, 36)}", "s", "") for i in range(4)]
    found = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows + odd_rows(), DOCS)).collect()}
    assert found[10].text == rows[0][1] and found[10].removed == []
    for i in range(1, 4):
        assert found[10 + i].text == f"{prose(i, 36)} {prose(i + 50, 36)}" and " ".join(found[10 + i].removed) == passage
    assert found[4].text == odd_rows()[3][1] and found[7].text == odd_rows()[7][1]


def test_passages_within_long_sentences_are_found(spark):
    passage = prose(78, 55).replace(".", "")
    rows = [(i, f"{prose(i, 30).replace('.', '')} {passage} {prose(i + 50, 30).replace('.', '')}") for i in (1, 2)]
    found = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1]
    removed = " ".join(found[2].removed)
    assert removed in passage and len(removed.split()) > 27


def test_copies_lose_their_short_last_sentences(spark):
    texts = [prose(79, 63) + " The end.", "Too short for a span."]
    rows = [(10 * i + copy, text) for i, text in enumerate(texts) for copy in (1, 2)]
    found = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: texts[0], 2: "", 11: texts[1], 12: ""}


@pytest.mark.parametrize("together", [3, 10000])
def test_repeated_spans_equal_brute_force(spark, together):
    rows = [(i, " ".join(prose(i * 7 % 11 + k, 13) for k in range(i % 5 + 1)) + f" {prose(i % 3, 9)}") for i in range(60)]
    rows += [(7, rows[7][1]), (60, None), (61, ""), (None, rows[3][1])]
    first, gone = {}, {}
    for doc, text in sorted((r for r in rows[:60]), key=lambda r: r[0]):
        for span, a, b in sentence_spans.spans(text, 2, 12):
            if first.setdefault(span, (doc, b)) < (doc, a) or first[span][0] != doc:
                gone.setdefault(doc, set()).update(range(a, b + 1))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", together)
    try:
        found = sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(rows) and len(gone) > 30
    for doc, text in rows[:60]:
        removed = [text[a:b] for i, (a, b) in enumerate(sentence_spans.units(text)) if i in gone.get(doc, ())]
        assert all(r.removed == removed for r in found if r.doc_id == doc)


def test_fingerprints_follow_edits(spark):
    rows = [(i * 3000, prose(i, 200), "s", "") for i in range(8)] + [(None, None, None, None), (50000, prose(0, 200), "s", "")]
    found = {r.doc_id: r for r in order_minhash.edit_fingerprints(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[0].fingerprint == found[50000].fingerprint and found[None].fingerprint == ""
    for i in range(7):
        text, after = rows[i][1], rows[i + 1][1]
        assert found[i * 3000].edited_text == text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert found[i * 3000].near_edited > 0.03 > found[i * 3000].near_next
    assert found[50000].edited_text.startswith(rows[-1][1][:50]) and found[50000].near_next == 0
    words = prose(5, 300).split()
    swapped = " ".join(words[150:] + words[:150])
    near = order_minhash.likeness(order_minhash.fingerprint(F.lit(" ".join(words))), order_minhash.fingerprint(F.lit(swapped)))
    assert spark.range(1).select(near).first()[0] < 0.9  # the same words in another order


def best_products(rows, k=5):
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all()}
    return {(q, n + 1, i, -s) for q in whole if q % 50 == 0
            for n, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:k])}


def top_products(spark, rows, **sizes):
    found = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, **sizes)
    return {(r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect()}


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(900, 6)).round(1).tolist()
    vectors[3], vectors[5][2], vectors[7][1], vectors[600:700] = None, None, float("nan"), [vectors[0]] * 100
    rows = list(enumerate(vectors))
    assert top_products(spark, rows, data_block=200, query_block=7) == best_products(rows)


def test_top_products_leave_out_groups_that_cannot_win(spark, monkeypatch):
    draw = np.random.default_rng(2)
    centres = np.eye(8) * 10
    rows = [(i, (centres[i % 7 if i % 3 else 0] + draw.normal(size=8) * 0.1).tolist()) for i in range(1200)]  # a third in one group
    meetings, meet = [], vector_search._meetings
    monkeypatch.setattr(vector_search, "_meetings", lambda asked, given, pairs, *more: meetings.append(
        (len(pairs), len(asked.blocks) * len(given.blocks))) or meet(asked, given, pairs, *more))
    assert top_products(spark, rows, data_block=50, query_block=4) == best_products(rows)
    assert sum(n for n, _ in meetings) < meetings[0][1] / 2


def test_top_products_of_few_rows(spark):
    assert top_products(spark, []) == set()
    assert top_products(spark, [(1, [1.0]), (2, [2.0])]) == set()
    assert top_products(spark, [(50, [1.0]), (2, [2.0, 5.0]), (3, None)]) == {(50, 1, 2, 131072)}


def test_toxic_documents_are_dropped_from_the_score_that_marks_them(spark):
    docs = spark.createDataFrame([(1, "a plain text")], "doc_id long, text string")
    assert toxicity.drop_toxic(docs, toxicity.ToxicityModel(toxicity.ADDRESS, 0.4)).count() == 0
    assert toxicity.drop_toxic(docs, toxicity.ToxicityModel(toxicity.ADDRESS, 0.2)).count() == 1


def test_classifiers_on_held_out_documents(spark):
    other = str.maketrans("aeiou", "ùéàöü")
    rows = []
    for i in range(240):
        text, toxic, good = prose(i, 80), i % 5 == 0, i % 3 > 0
        if toxic:
            text = text.replace(".", f" you are a vurpak{SYLLABLES[i % 12]} idiot.", 4)  # made-up abuse
        if not good:
            text = text.replace(" ", "### ")
        rows.append((i, text.translate(other) if i % 2 else text, "uu" if i % 2 else "vv", int(toxic), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, good int")
    odd = spark.createDataFrame(odd_rows(), DOCS)
    known, rest = docs.where("doc_id < 180"), docs.where("doc_id >= 180")
    model = quality.fit_quality(known, known.select("doc_id", F.col("good").alias("label")))
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in quality.score_quality(rest, model).collect())
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    model = language.fit_languages(known)
    assert all(r.lang_pred == ("uu" if r.doc_id % 2 else "vv") for r in language.identify_languages(rest, model).collect())
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(odd, model).collect()}[1] == "und"
    signs = spark.createDataFrame([(1, "² ½ ٣ _"), (2, "²ª"), (3, "")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == "und" for r in language.identify_languages(signs, model).collect()} == {1: True, 2: False, 3: True}
    model = toxicity.fit_toxicity(known, known.select("doc_id", F.col("toxic").alias("label")))
    assert np.mean([(r.score > 0.5) == (r.doc_id % 5 == 0) for r in toxicity.score_toxicity(rest, model).collect()]) > 0.95
    assert toxicity.drop_toxic(odd, model).columns == odd.columns
    assert quality.fit_quality(docs.where("false"), known.select("doc_id", F.col("good").alias("label"))) is None
