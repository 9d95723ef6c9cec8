"""Collocations against counts made in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clickgem.llm import phrase_automata as pa

SCHEMA = "phrase string, text string, n int, lang string, size int"


def plain(rows, least, top):
    counts, totals = {}, Counter()
    for _, text, _, lang, _ in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] = counts.get((lang, tuple(words[i:i + size])), 0) + 1
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    found = {}
    for (lang, p), a in frequent.items():
        if any(x == lang and len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
               for (x, q), b in frequent.items()):
            continue
        cut = []
        for k in range(1, len(p)):
            l, r = counts[lang, p[:k]], counts[lang, p[k:]]
            cut.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cut)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return sorted((lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
                  for lang, own in found.items() for i, (score, a, p, l, r) in enumerate(sorted(own)[:top]))


@pytest.mark.parametrize("least, top", [(10, 2000), (3, 7)])
def test_against_plain_counts(spark, least, top):
    """Texts of made-up words; some are null, empty, repeated, or have no language."""
    pick = random.Random(1)
    words = ["of", "the", "The", "new", "york", "été", "ÉTÉ", "x" * 300, "日本", "a|b"]
    rows = [("p", " ".join(pick.choice(words) + pick.choice(["", "", "", ".", ",", "\n", "\t"]) for _ in range(pick.randrange(60))),
             1, pick.choice(["en", "fr", None, "und"]), 2) for _ in range(150)]
    rows += [("p", None, 1, "en", 2), ("p", "", 1, None, 2), ("p", "..", 1, "xx", 2), ("p", "lone word", 1, "yy", 2)] + rows[:9]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, pa.collocations(docs, least=least, top=top).collect())) == plain(rows, least, top)


def test_no_rows(spark):
    assert pa.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_cut_between_pieces():
    text = b"one two, " * (pa.SLICE // 4)
    batch = pa.pa.RecordBatch.from_pydict({"text": [text.decode()], "lang": ["en"]})
    found = list(pa.slices(iter([batch])))
    assert len(found) == 3
    assert sum(len(w.ids) for w in found) == 2 * (pa.SLICE // 4)
    assert sum(int(w.goes_on.sum()) for w in found) == pa.SLICE // 4
