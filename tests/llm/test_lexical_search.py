"""Ranked search against a score of every document."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import lexical_search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(documents, items, top):
    counts = [(i, Counter(terms(text))) for i, text in documents]
    counts = [(i, own) for i, own in counts if own]
    n, total = len(counts), sum(sum(own.values()) for _, own in counts)
    holding = Counter(word for _, own in counts for word in own)
    found = set()
    for item, text in items.items():
        scores = []
        for i, own in counts:
            level = 10 + 90 * sum(own.values()) * n // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[word] + 1)))
                * (10**9 * own[word] // (1000 * own[word] + 8 * level))
                for word in set(terms(text)) if word in own), i))
        ranked = [pair for pair in sorted(scores) if pair[0] < 0][:top]
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("at_once", [lexical_search.POSTINGS_AT_ONCE, 1000])
def test_ranks_match_a_score_of_every_document(spark, tmp_path, at_once):
    chosen = random.Random(3)
    words = [f"w{int(chosen.paretovariate(0.6)) % 300}" for _ in range(500)] + ["Élan", "日本", "É"]
    texts = [None, "", "--- !", "W1 w1_w1", "w2 " * 5000] + [
        " ".join(chosen.choices(words, k=chosen.randint(1, 60))) for _ in range(300)]
    rows = [*enumerate(texts), (7, texts[7]), (8, "w1 w2"), (5000, texts[20]), (-4, texts[20])]
    items = {1: texts[20], 2: "w1", 3: "unheard", 4: None, 5: " ".join(words), 6: "élan É w9 w9"}
    index = lexical_search.build_index(
        spark.createDataFrame([(i, text, 1) for i, text in rows] + [(None, "w1", 1)],
                              "doc_id long, text string, score int").repartition(3),
        f"file://{tmp_path}/index", at_once)
    frame = spark.createDataFrame([*items.items(), (6, "w9"), (None, "w1")],
                                  "item_id long, text string")
    for top in (3, 400):
        got = [tuple(row) for row in lexical_search.search(index, frame, top).collect()]
        assert len(got) == len(set(got))
        assert set(got) == plain_search(rows, items, top)


def test_an_empty_index_finds_nothing(spark, tmp_path):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    documents = spark.createDataFrame([(1, None)], "doc_id long, text string")
    index = lexical_search.build_index(documents, f"file://{tmp_path}/index")
    assert lexical_search.search(index, items).collect() == []
    assert lexical_search.search(index, items.limit(0)).collect() == []
