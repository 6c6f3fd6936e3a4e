"""Fill-in-middle forms compared with cuts found by a regular expression."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from linkrank.llm.fillmiddle import fill_in_middle, restored_text

ODD = [None, "", "a", "é", "ab", "a1", "@[`{", "𝒳y\u0000z", "one two", "has <S> inside", "<P", "S>", "한국어 text", "x" * 40,
       "\x7f\x80߿ࠀ￿\U00010000", "A" * 7 + "é", "word " * 5000]


def plain_form(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form = "spm" if h4 % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output, text


def test_forms_equal_plain_cuts_and_can_be_undone(documents):
    rng = random.Random(3)
    texts = ODD * 8 + ["".join(rng.choices("abZ é\n9𝒳<", k=rng.randrange(80))) for _ in range(500)]
    docs = dict(enumerate(texts))
    got = fill_in_middle(documents(*docs.items())).withColumn("text", restored_text(F.col("output"), F.col("form")))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == {i: plain_form(i, t) for i, t in docs.items()}


def test_repeated_rows_and_empty_tables(documents):
    got = [tuple(r) for r in fill_in_middle(documents((5, "a b c d"), (5, "a b c d"), (None, "a b"), (None, "a b"))).collect()]
    assert len(got) == 4 and len(set(got)) == 2
    assert fill_in_middle(documents().limit(0)).count() == 0
