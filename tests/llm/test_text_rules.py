"""Quality rules, licence scans and URL filters against plain-Python versions."""

import random
import re

from linkrank.llm.licenses import TEMPLATES, scan_licenses
from linkrank.llm.quality import judge_quality, keep_good_texts
from linkrank.llm.urls import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_measures_equal_the_plain_ones(documents):
    rng = random.Random(3)
    alphabet = ["a", "B", "é", "word", "*", "#x", "\n", " ", "\t", "\u00a0", "한"]
    texts = [None, "", " \n", "a", "a b c", "a a a a", "a b c\na b c\n\na b c"]
    texts += ["".join(rng.choice(alphabet) + rng.choice(["", " "]) for _ in range(rng.randrange(200))) for _ in range(60)]
    got = judge_quality(documents(*enumerate(texts))).collect()
    for row in got:
        want = plain_measures(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)


def test_prose_stays_and_junk_goes(documents):
    rng = random.Random(4)
    prose = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    rows = [(1, prose, "s"), (2, prose.replace(" ", " *** "), "s"), (3, prose.upper().replace(" ", "!! "), "s"), (4, None, "s")]
    docs = documents(*rows)
    assert [r.doc_id for r in judge_quality(docs).where("kept").collect()] == [1]
    assert [tuple(r) for r in keep_good_texts(docs).collect()] == [(1, prose, "s", None)]
    assert keep_good_texts(documents().limit(0)).count() == 0


def test_licence_notices(documents):
    rows = [(1, "Some prose here.\nReleased under the MIT license\nMore prose."), (2, "Licensed under CC BY-NC 4.0."),
            (3, "We talked about the license of a driver."), (4, None), (5, ""),
            (6, "Licensed under the Apache License, Version 2.0.\nThis work is licensed under the GNU General Public "
                "License, version 3.")]
    got = {r.doc_id: r for r in scan_licenses(documents(*rows)).collect()}
    assert {i: r.licenses for i, r in got.items()} == {
        1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], 5: [], 6: ["Apache-2.0", "GPL-3.0"]}
    assert got[1].matched_text == "Released under the MIT license" and got[1].dice == 1.0


def test_licence_notices_inside_other_words(documents):
    """Made-up texts around common notices."""
    full = {name: text for name, text in TEMPLATES if len(text) > 900}
    gpl = "This work is licensed under the GNU General Public License, version"
    rows = [(1, "You may copy the code as you like. Licensed under the MIT License. Have fun with it, and write to us."),
            (2, f"/* Copyright 2020 Some One. {full['MIT']} */ int main() {{ return 0; }}"), (3, f"First words. {gpl} 2. Last words."),
            (4, f"First words. {gpl} 3. And more: {gpl} 2. Last words."), (5, "We are licensed under the laws of the land.")]
    got = {r.doc_id: r for r in scan_licenses(documents(*rows)).collect()}
    assert {i: r.licenses for i, r in got.items()} == {1: ["MIT"], 2: ["MIT"], 3: ["GPL-2.0"], 4: ["GPL-2.0", "GPL-3.0"], 5: []}
    assert got[1].matched_text == "Licensed under the MIT License" and got[1].dice == 1.0


def test_one_word_can_make_another_licence(documents):
    """Made-up notices that differ in a word or two."""
    cc, gnu = "This work is licensed under a Creative Commons Attribution{} 4.0 International License.", "licensed under the GNU {}, version {}."
    texts = {
        cc.format(""): ["CC-BY-4.0"], cc.format("-NonCommercial"): ["CC-BY-NC-4.0"], cc.format("-ShareAlike"): ["CC-BY-SA-4.0"],
        cc.format("-NoDerivatives"): ["CC-BY-ND-4.0"], cc.format("-NonCommercial-ShareAlike"): ["CC-BY-NC-SA-4.0"],
        cc.format("").replace("4.0", "3.0"): [], "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "This work is " + gnu.format("Lesser General Public License", 3): ["LGPL-3.0"],
        "This work is " + gnu.format("Affero General Public License", "3.0"): ["AGPL-3.0"],
        "This work is not " + gnu.format("General Public License", 3): [], "It is not released under the MIT License.": [],
        "This work is " + gnu.format("General Public License", 4): []}
    texts |= {text: [name] for name, text in TEMPLATES}
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(*enumerate(texts))).collect()}
    assert got == dict(enumerate(texts.values()))


def test_notices_equal_a_plain_search(documents):
    """Made-up prose with notices, some with a word changed, against a comparison of every window."""
    rng = random.Random(6)
    known = [(name, text) for name, text in TEMPLATES if len(text) < 90 and "not" not in text][:12]

    def pairs(text):
        words = re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())
        return list(zip(words, words[1:], strict=False))
    rows, want = [], {}
    for i in range(150):
        words = rng.choices("some other words of prose that say little".split(), k=30)
        name, notice = rng.choice(known)
        notice = notice.split()
        if i % 3 == 0:
            notice[rng.randrange(len(notice))] = "zebra"
        at = rng.randrange(30)
        text = " ".join([*words[:at], *notice, *words[at:]])
        rows.append((i, text))
        own = pairs(text)
        want[i] = set()
        for other, template in known:
            t = set(pairs(template))
            windows = (set(own[k:k + len(t)]) for k in range(len(own)))
            if max(2 * len(w & t) / (len(w) + len(t)) for w in windows) >= 0.85 and other == name:
                want[i].add(other)
    got = {r.doc_id: set(r.licenses) for r in scan_licenses(documents(*rows), templates=tuple(known)).collect()}
    close = [i for i in got if got[i] != want[i]]
    # a changed word may be the decisive one, and then only the plain search finds the notice
    assert all(i % 3 == 0 and not got[i] for i in close) and len(close) < 15


def test_long_lines_of_few_bigrams_are_compared(documents):
    """A made-up notice with one of its words repeated many times."""
    docs = documents((1, f"one two three four{' four' * 500} five six seven eight"))
    got = scan_licenses(docs, templates=(("X", "one two three four five six seven eight"),)).first()
    assert got.licenses == ["X"] and round(got.dice, 3) == round(14 / 15, 3)


def test_rules_and_parts_of_urls(spark):
    urls = {1: ("https://Example.com/en/1?q", "example.com", "/en/1", "example.com/en/", "block"),
            2: ("http://a.www.example.com/en/#x", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
            3: ("x://b.com/", "b.com", "/", "com/", "allow"), 4: ("https://b.NET/es/", "b.net", "/es/", "net/es/", "block"),
            5: ("https://b.com", "b.com", "", None, None), 6: ("no scheme", "", "", None, None), 7: (None, "", "", None, None)}
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id bigint, url string")
    for row in judge_urls(pages).collect():
        _, host, path, rule, verdict = urls[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ([verdict] if verdict else ["allow", "block"])


def test_model_judges_unseen_urls(spark):
    """Made-up sites: pages below /ads/ are blocked."""
    rng = random.Random(1)
    rows = [(f"http://{rng.randrange(10 ** 6)}.org/{'ads' if i % 2 else 'text'}/{rng.randrange(10 ** 4)}",
             "block" if i % 2 else "allow") for i in range(400)]
    labelled = spark.createDataFrame(rows[:300], "url string, verdict string")
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(rows[300:])], "page_id bigint, url string")
    got = judge_urls(pages, rules=(), labelled=labelled).collect()
    assert sum(r.verdict == rows[300 + r.page_id][1] for r in got) >= 95


def test_model_learns_both_verdicts_from_a_sorted_table(spark):
    """Made-up sites in order of verdict, the first with thousands of pages and repeated URLs."""
    rows = [(i, f"http://shop{i % 7}.com/text/{i % 6000}") for i in range(12_000)]
    rows += [(20_000 + i, f"http://shop{i % 7}.net/es/ads/{i}") for i in range(300)]
    rows += [(30_000 + i, f"http://shop{i % 7}.org/es/ads/{7 * i}") for i in range(50)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string").coalesce(1)
    got = judge_urls(pages).where("rule IS NULL").collect()
    assert len(got) == 50 and sum(r.verdict == "block" for r in got) >= 45
