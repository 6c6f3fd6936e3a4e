"""Import of XML exports whose pages span lines and file splits."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import extract as X
from linkrank.plans.extraction import import_xml_export
from linkrank.plans.ranking import rank_text_dump

HEADER = "<mediawiki>\n  <siteinfo>\n    <sitename>made up</sitename>\n  </siteinfo>\n"


def page(page_id, title, text):
    return (f"  <page>\n    <title>{title}</title>\n    <ns>0</ns>\n    <id>{page_id}</id>\n    <revision>\n      <id>9</id>\n"
            f"      <minor />\n      {text}\n    </revision>\n  </page>\n")


@pytest.fixture()
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_pages_over_many_lines_and_splits(spark, tmp_path, small_splits):
    long = "\n".join(f"line {i}\t[[P10]]" for i in range(5000))  # longer than several splits
    (tmp_path / "a.xml").write_text(
        HEADER + page(1, "One", f'<text xml:space="preserve">{long}</text>') + page(2, "Two", '<text bytes="0" />')
        + "".join(page(i, f"P{i}", f"<text>see [[One]] {'x' * (i % 97)}</text>") for i in range(10, 600)) + "</mediawiki>\n")
    (tmp_path / "b.xml").write_text(
        HEADER + page(3, "A &amp; B", "<text>  \n </text>") + page(4, "Tags", "<text>&lt;br />\n &lt;/page> > \n</text>")
        + page(5, "Cut short", "<text>never</text>").split("</text>")[0])
    got = {r.page_id: r for r in import_xml_export(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert sorted(got) == [1, 2, 3, 4, *range(10, 600)]
    assert got[1].text == long.replace("\n", " ").replace("\t", " ")
    assert (got[2].title, got[2].text, got[3].title, got[3].text) == ("Two", "", "A & B", " ")
    assert got[4].text == "<br /> </page> > "
    assert not any(c in r.html for r in got.values() for c in "\t\n\r")
    assert got[10].html == ("<page><title>P10</title><ns>0</ns><id>10</id><revision><id>9</id><minor />"
                            f"<text>see [[One]] {'x' * 10}</text></revision></page>")
    assert rank_text_dump(spark, str(tmp_path / "out" / "pages")).count() > 0


def test_imported_lines_read_like_any_dump(spark, tmp_path):
    (tmp_path / "a.xml").write_text(HEADER + page(7, "Seven", "<text>to [[Seven]]</text>") + "</mediawiki>")
    lines = import_xml_export(spark, str(tmp_path), str(tmp_path / "out")).select(F.col("html"))
    assert [(r.page_id, r.outlinks) for r in X.linked_pages(lines).collect()] == [(7, ["Seven"])]
