"""Phrases mined from small texts made up for the tests, against plain counting."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortwise.llm import phrase_mining


def mined_plainly(rows, smallest, most):
    counts, sizes, result = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[at:at + size]) for size in range(1, 5) for at in range(len(words) - size + 1))
    for lang, count in counts.items():
        found = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= smallest}
        inside = {phrase[at:at + size] for phrase, a in found.items() for size in range(2, len(phrase)) for at in range(len(phrase) - size + 1)
                  if 100 * a >= 80 * count[phrase[at:at + size]]}
        best = []
        for phrase in found.keys() - inside:
            score, k = min((2_000_000 * count[phrase] // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
            best.append((-score, -count[phrase], " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        result += [(lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize("chunk_words", [1, 5, 1 << 40])
def test_phrases_ranked_as_by_plain_counting(spark, monkeypatch, chunk_words):
    monkeypatch.setattr(phrase_mining, "CHUNK_WORDS", chunk_words)
    random = np.random.default_rng(7)
    words = ["tree", "River", "stone,", "Straße", "mond.", "x1", "é", "\tgreen  ", "light\n", "snow", "open", "wide"]
    texts = [" ".join(random.choice(words, random.integers(1, 60), p=np.arange(12, 0, -1) / 78)) for _ in range(60)]
    rows = [(text, ("en", "de", None, "und")[at % 4]) for at, text in enumerate(texts * 2 + ["a a a a a a a a a a a a", "one", "", " .,\n", None])]
    docs = spark.createDataFrame([(*row, "extra", 1) for row in rows], "text string, lang string, phrase string, n int").repartition(3)
    found = sorted(map(tuple, phrase_mining.mine_phrases(docs, smallest=6, most=40).collect()))
    assert found == mined_plainly(rows, 6, 40)
    assert len(found) > 60


def test_full_marks_change_no_result(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "MOST_BLOCKS", 1)
    rows = [("the old tree by the river and the old stone by the river", "en")] * 8
    found = sorted(map(tuple, phrase_mining.mine_phrases(spark.createDataFrame(rows, "text string, lang string"), smallest=8).collect()))
    assert found == mined_plainly(rows, 8, 2000)


def test_no_texts_give_no_phrases(spark):
    assert phrase_mining.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
