"""The ranked word index, positions over steps and link labels, each against plain Python."""

import random
import unicodedata
from collections import Counter

from linkrank.operators.labels import link_label_targets
from linkrank.operators.report import rank_drift
from linkrank.operators.search import ranked_index, read_index, write_index


def plain_words(text):
    kept = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text)
    return [w.lower() for w in kept.split(" ") if w]


def test_index_equals_plain_counts(spark, tmp_path):
    rng = random.Random(9)
    words = ["the"] * 6 + ["Cat", "É", "été", "x9", "½", "日本", "don't", "_b_", "[[Link|the]]", "٣"]
    pages = [(i, f"Title {i % 7} the", " ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(400)]
    pages += [*pages[:5], (1, "Other title", "cat cat"), (2, "", "")]
    ranks = {i: rng.choice([None, 0.5, 0.5 + 1e-13, 0.25, i / 1000]) for i in range(300)}
    articles = spark.createDataFrame(pages, "page_id bigint, title string, text string")
    index = ranked_index(articles, spark.createDataFrame(list(ranks.items()), "page_id bigint, pagerank double"))

    titles, counts = set(), Counter()
    for page, title, text in set(pages):
        titles |= {(w, page) for w in plain_words(title)}
        counts.update((w, page) for w in plain_words(text))
    want = set()
    for word in {w for w, _ in titles | set(counts)}:
        found = [p for w, p in titles | set(counts) if w == word]
        found.sort(key=lambda p: (ranks.get(p) is None, -float(f"{ranks.get(p) or 0:.8e}"), p))
        want |= {(word, p, (word, p) in titles, counts[word, p], ranks.get(p), i) for i, p in enumerate(found, 1)}
    write_index(index, str(tmp_path / "index"))
    stored = read_index(spark, str(tmp_path / "index"))
    assert {tuple(r) for r in stored.collect()} == want and stored.count() == len(want)
    cat = stored.where("word = 'cat'")
    assert len(cat.inputFiles()) > 1 and cat.selectExpr("input_file_name()").distinct().count() == 1


def test_drift_equals_plain_positions(spark):
    rng = random.Random(2)
    states = [{p: rng.choice([None, 0.1, 0.2, 0.2 + 1e-14, rng.random()]) for p in range(60)} for _ in range(4)]
    states[1][3] = 0.15

    def positions(state):
        ranked = {p: float(f"{r:.8e}") for p, r in state.items() if r is not None}
        return {p: 1 + sum(other > r for other in ranked.values()) for p, r in ranked.items()}
    want = set()
    for step in range(1, 4):
        before, now = positions(states[step - 1]), positions(states[step])
        moved = {p: before[p] - now[p] for p in before.keys() & now.keys() if before[p] != now[p]}
        want |= {(step, p, before[p], now[p], d, 1 + sum(abs(x) > abs(d) for x in moved.values())) for p, d in moved.items()}
    rows = [(i, p, r) for i, state in enumerate(states) for p, r in state.items()] + [(1, 3, 0.0), (1, 3, None)]
    got = rank_drift(spark.createDataFrame(rows, "step int, page_id bigint, pagerank double")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_labels_lead_to_their_pages(spark):
    links = [(1, ["Mercury (planet)|Mercury", " Mercury ", "Mercury (planet)#Orbit| Mercury", "|x", "#top", "Nowhere|Mercury"]),
             (1, ["Mercury"]), (2, ["Mercury|Mercury", "Mercury|a|b", "Mercury| "])]
    titles = [(10, "Mercury"), (11, "Mercury (planet)"), (12, "Mercury"), (10, "Mercury")]
    got = link_label_targets(spark.createDataFrame(links, "page_id bigint, raw_links array<string>"),
                             spark.createDataFrame(titles, "page_id bigint, title string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("Mercury", 10, 3, 2, 3 / 8), ("Mercury", 11, 2, 1, 2 / 8), ("Mercury", 12, 3, 2, 3 / 8), ("a|b", 10, 1, 1, 0.5), ("a|b", 12, 1, 1, 0.5)]
