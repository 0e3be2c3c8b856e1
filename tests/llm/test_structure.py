"""Suffix blocks, collocations and conversation repair against brute-force versions, on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import random
import re

import pandas as pd
import pyarrow as pa
import pytest

from batchwright.llm import collocations, conversations, suffix_blocks

SYLLABLES = "ba ke li mo nu pra ste vio zan dor fel gim".split()


def prose(seed: int, words: int, syllables: int = 4) -> str:
    """Invented sentences."""
    draw = random.Random(seed)
    made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, syllables))) for _ in range(words)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(made))


def without_earlier(rows: list[tuple], length: int = 50) -> collections.Counter:
    first, found = {}, collections.Counter()
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - length + 1 if i is not None else 0):
            first[t[p:p + length]] = min(i, first.get(t[p:p + length], i))
    for i, t in texts:
        gone = [False] * len(t)
        for p in range(len(t) - length + 1):
            earlier = first.get(t[p:p + length])
            if earlier is not None and (i is None or earlier < i):
                gone[p:p + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        found[i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)] += 1
    return found


@pytest.mark.parametrize("block_bytes", [1 << 23, 3000])
def test_earlier_strings_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(suffix_blocks, "BLOCK_BYTES", block_bytes)
    shared, long = prose(1, 60), prose(2, 4000)
    rows = [(1, None), (2, ""), (3, "x" * 49), (4, "x" * 200), (5, "x" * 50), (6, long), (7, f"é{long[5000:9000]}ß {shared}"),
            (8, f"{shared[3:]} 漢字 {shared[:80]}"), (9, shared), (9, shared), (9, shared[7:]), (10, shared), (None, shared), (None, prose(3, 20)),
            (None, prose(3, 20)), (-4, f"{shared[20:75]}{shared[:49]}"), (1 << 60, long[1:])]
    rows += [(i, f"{prose(i, 9)} {shared[i:i + 60]} {prose(i + 1, 3)}") for i in range(20, 60)]
    docs = spark.createDataFrame([(*r, "same") for r in rows], "doc_id long, text string, block string")
    got = suffix_blocks.remove_earlier_strings(docs).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == without_earlier(rows)
    assert suffix_blocks.remove_earlier_strings(docs.limit(0)).count() == 0


def mined(rows: list[tuple], least: int, most: int = 2000) -> list[tuple]:
    f, n = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = [p for p, a in f.items() if len(p) > 2 and a >= least]
    found = collections.defaultdict(list)
    for lang, *p in often:
        a = f[lang, *p]
        inside = [q for q in often if q[0] == lang and len(q) - 1 > len(p) and 100 * f[q] >= 80 * a
                  and any(list(q[i:i + len(p)]) == p for i in range(1, len(q)))]
        cuts = [(2000000 * a // (f[lang, *p[:k]] + f[lang, *p[k:]]), k) for k in range(1, len(p))]
        if not inside:
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(p).encode(), f[lang, *p[:k]], f[lang, *p[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for lang, each in found.items()
                  for i, (s, a, p, left, right) in enumerate(sorted(each)[:most]))


@pytest.mark.parametrize("block_bytes", [1 << 23, 5000])
def test_collocations_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block_bytes)
    rows = [(lang, prose(i, 150, 1)) for i, lang in enumerate(["en", "de", None, "und"] * 8)]
    rows += [("en", f"New\tYork  City, is {prose(i, 3)};  É New York\n") for i in range(40)] + [("fr", None), ("fr", " .,"), ("en", "")] * 2
    rows += [("en", "a a a a a a a a a a"), (None, "Über ß\x00 " * 30)]
    docs = spark.createDataFrame([(i % 50, *r, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, part string")
    got = sorted(map(tuple, collocations.collocations(docs, least=8).collect()))
    assert got == mined(rows, 8) and len(got) > 50
    assert sorted(map(tuple, collocations.collocations(docs, least=8, most=5).collect())) == mined(rows, 8, 5)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_automata_travel_in_few_bytes():
    rows = pd.DataFrame({"block": 0, "lang": "en", "text": [prose(seed, 500, 2) for seed in range(20)]})
    known = collocations._frequent(collocations._hash_counts(rows, 1), 1)
    automata = collocations._automata(rows, known, 4, 1)
    assert pa.Table.from_pandas(automata, preserve_index=False).nbytes < 18 * automata["depths"].map(len).sum()


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """All repairs by dynamic programming over every audit, without pruning by bounds."""
    best = {("", ""): 0}  # (audit, role initials) -> cost

    def with_inserts(ways):
        for _ in range(4):
            for (audit, roles), cost in list(ways.items()):
                for r in "ua":
                    key = audit + "I", roles + r
                    if re.fullmatch(r"s?(ua)*u?", key[1]) and cost + 3 < ways.get(key, 99):
                        ways[key] = cost + 3
        return ways

    best = with_inserts(best)
    for initial, fault in rows:
        ways = {}
        for (audit, roles), cost in best.items():
            steps = [("D", "", 4)]
            if fault in ("", "truncated"):
                steps += [("K", initial, 3 * (fault != "")), ("R", "u", 3 + 3 * (fault != "")), ("R", "a", 3 + 3 * (fault != ""))]
            for edit, role, more in steps:
                if (edit == "D" or role) and re.fullmatch(r"s?(ua)*u?", roles + role):
                    key = audit + edit, roles + role
                    ways[key] = min(cost + more, ways.get(key, 99))
        best = with_inserts(ways)
    return min((cost, audit) for (audit, roles), cost in best.items() if re.fullmatch(r"(s?(ua)+)?", roles))


def test_repairs_equal_all_repairs(monkeypatch):
    kinds = list(itertools.product("sua ", ["", "truncated", "blank"]))
    draw = random.Random(3)
    for n in range(5):
        for _ in range(1 + 40 * (n > 0)):
            rows = draw.choices(kinds, k=n)
            want = cheapest(rows)
            for stretch in (1, 2, 64):
                monkeypatch.setattr(conversations, "STRETCH", stretch)
                assert conversations.cheapest_repair(rows) == want, rows


def test_conversations_are_repaired(spark):
    # Made-up chat turns, some of them broken on purpose.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "And"),
            (2, None, None, None), (2, 3, "tool", "x?"), (None, 1, "user", "Yes."), (None, 2, "user", "No.")]
    rows += [(3, i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"{i}.") for i in range(3001)]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, cost int")
    got = {r.conv_id: r for r in conversations.repair_conversations(turns).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 8, "KKKDD")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit, got[2].repaired) == (0, 1, 8, "DD", [])
    assert (got[None].cost, got[None].audit) == (3, "KR")
    assert (got[3].cost, got[3].audit) == (3, "K" * 3001 + "I")
    assert conversations.repair_conversations(turns.limit(0)).count() == 0
