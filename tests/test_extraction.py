"""Page extraction: hand-made edge cases and a plain-Python model of the
rules compared with the Spark operators on whole dumps."""

import os
import unicodedata
from collections import Counter

import pytest
import regex

from linkrank.operators import extract as X
from linkrank.sources.tables import read_table
from tests.wiki_samples import page


def _links(spark, text, normalize=False):
    raw = spark.createDataFrame([(page("P", 0, 1, text),)], "html string")
    info = X.extract_page_info(X.read_page_lines(raw), normalize=normalize).collect()
    return info[0].outlinks if info else None


@pytest.mark.parametrize("text, want", [
    ("[[A]] [[A]]", ["A", "A"]),
    ("[[A|b]] [[A#c]] [[#c]]", []),
    ("[[ A  B ]]", ["A B"]),
    ("[[]] [[ ]]", ["", ""]),
    ("[[File:x|see [[A]] and [[B]]]]", ["B"]),
    ("#REDIRECT [[A]] [[B]]", ["B"]),
    ("#REDIRECT   [[A]]", []),
    ("#redirect [[A]]", ["A"]),
    ("#REDIRECT[[A]]", ["A"]),
    ("[[서울]] [[Café]] [[A_B]] [[A-B]] [[A.B]]", ["서울", "Café"]),
    ("[[[A]]]", []),
    ("[[A", []),
    ("[[&#233;t&#xE9;]] [[A&amp;B]]", ["été"]),
    ("[[\U0001F600]] [[x\U00010400]]", []),
])
def test_link_cases(spark, text, want):
    assert _links(spark, text) == want


def test_normalized_links(spark):
    assert _links(spark, "[[A|b]] [[A#c]] [[#c]]", normalize=True) == ["A", "A"]


def _fields(spark, lines):
    raw = spark.createDataFrame([(x,) for x in lines], "html string")
    return X.extract_page_fields(X.read_page_lines(raw)).collect()


def test_page_variations(spark):
    rows = _fields(spark, [
        None, "", "\t<page>",
        "<page><title>A</title><id>5</id><text>[[A]]</text></page>",
        "<page><title>A</title><ns>x</ns><id>5</id><text>[[A]]</text></page>",
        "<page><title>A</title><ns> 0 </ns><id>5</id><text>[[A]]</text></page>",
        "<page><title>A</title><ns>0</ns><id>x</id><text>[[A]]</text></page>",
        "<page><title>A</title><ns>0</ns><id>2147483648</id><text>[[A]]</text></page>",
        "<page><title>A</title><ns>0</ns><revision><id>77</id><text>[[A]]</text></revision></page>",
        "<page><ns>0</ns><id>6</id><text>[[A]]</text></page>",
        "<page><title>A &amp; B</title><ns>0</ns><id>7</id><text>[[A]]</text></page>",
        "<page><title>Caf&#233;</title><ns>0</ns><id>8</id><text>[[A]]</text></page>",
        "<page><title>Q</title><ns>0</ns><id>9</id><text>[[A]]<b>q</b>[[B]]</text></page>",
        '<page><title>S</title><ns>0</ns><id>10</id><text xml:space="preserve" /></page>',
        "<page><title>C</title><ns>0</ns><id>11</id><text>[[A]] cut",
        "<page><TITLE> Up  per </TITLE><NS>+0</NS><ID>-12</ID><TEXT>x</TEXT></page>",
    ])
    assert len(rows) == 13
    by_title = {r.title: r for r in rows}
    assert [r.ns for r in rows[:3]] == [-1, -1, -1]
    assert rows[3].page_id == -1 and rows[4].page_id == -1
    assert rows[5].page_id == 77
    assert by_title[""].page_id == 6
    assert by_title["A & B"].page_id == 7
    assert by_title["Café"].page_id == 8
    assert by_title["Q"].text == "[[A]]"
    assert by_title["S"].text == ""
    assert by_title["C"].text == "[[A]] cut"
    assert by_title["Up per"].ns == 0 and by_title["Up per"].page_id == -12


def test_articles_and_linked(spark):
    lines = [
        "<page><title>A &amp; B</title><ns>0</ns><id>7</id><text>[[A]]</text></page>",
        "<page><title>Caf&#233;</title><ns>0</ns><id>8</id><text>[[A]]</text></page>",
        "<page><ns>0</ns><id>6</id><text>[[A]]</text></page>",
        '<page><title>S</title><ns>0</ns><id>10</id><text xml:space="preserve" /></page>',
        "<page><title>T</title><ns>0</ns><id>12</id><text>[[A]]\t[[B]]</text></page>",
    ]
    raw = spark.createDataFrame([(x,) for x in lines], "html string")
    linked = {r.page_id: r.outlinks for r in X.linked_pages(X.read_page_lines(raw)).collect()}
    assert linked == {8: ["A"], 6: ["A"], 12: ["A"]}


def test_quarantine_reasons(spark):
    lines = [None, "", "<page><title>A</title><id>1</id><text>[[A]]</text></page>",
             "<page><title>A</title><ns>1</ns><id>2</id><text>[[A]]</text></page>",
             "<page><title>A:B</title><ns>0</ns><id>3</id><text>[[A]]</text></page>",
             "<page><title>A</title><ns>0</ns><id>4</id><text>none</text></page>",
             "<page><title>A</title><ns>0</ns><id>5</id><text>[[A]]</text></page>"]
    raw = spark.createDataFrame([(x,) for x in lines], "html string")
    got = [r.reason for r in X.quarantine_rejected_pages(raw).collect()]
    assert sorted(got) == sorted(["empty", "empty", "bad_namespace", "not_article", "bad_title", "no_links"])


# ---------------------------------------------------------------- model

ELEMENT = r"(?i)<{tag}(?:[ \t\n\x0b\f\r][^>]*)?(?:/>|(?<!/)>([^<]*))"
ENTITY = regex.compile(r"&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&(?:lt|gt|quot|apos|amp);|[^&]+|&")
NAMED = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def _element(line, tag):
    m = regex.search(ELEMENT.format(tag=tag), line)
    return (m.group(1) or "") if m else ""


def _decode(s):
    out = []
    for t in ENTITY.findall(s):
        if t in NAMED:
            out.append(NAMED[t])
        elif t.startswith("&#"):
            body = t[2:-1]
            cp = int(body[1:], 16) if body[:1] in "xX" else int(body)
            out.append(chr(cp) if 1 <= cp <= 0x10FFFF and not 0xD800 <= cp <= 0xDFFF else t)
        else:
            out.append(t)
    return "".join(out)


def _fold(s):
    return regex.sub(r"[ \t\n\f\r]+", " ", s)


def _trim(s):
    return regex.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", s)


def _int32(s):
    if regex.fullmatch(r"[+-]?[0-9]+", s) and -2**31 <= int(s) < 2**31:
        return int(s)
    return -1


def _clean(s):
    return all(c == " " or (ord(c) <= 0xFFFF and (unicodedata.category(c).startswith("L")
                                                  or unicodedata.category(c) == "Nd")) for c in s)


def model_page_info(html):
    if html is None:
        return None
    line = html.split("\t", 1)[0]
    if line == "":
        return None
    ns = _int32(_element(line, "ns"))
    pid = _int32(_element(line, "id"))
    title = _trim(_fold(_decode(_element(line, "title"))))
    text = _fold(_decode(_element(line, "text")))
    if ns != 0 or not _clean(title):
        return None
    text = regex.sub(r"(?s)#REDIRECT \[\[.*?\]\]", " ", text)
    links = [_trim(x) for x in regex.findall(r"(?s)\[\[(.*?)\]\]", text)]
    links = [x for x in links if _clean(x)]
    return (pid, title, tuple(links), len(links))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_info_matches_model(spark, data_dir, folder):
    raw = read_table(spark, os.path.join(data_dir, folder), "wiki_pages")
    want = Counter()
    for r in raw.collect():
        m = model_page_info(r.html)
        if m is not None:
            want[m] += 1
    got = Counter((r.page_id, r.title, tuple(r.outlinks), r.outlinks_count)
                  for r in X.extract_page_info(X.read_page_lines(raw)).collect())
    assert got == want
