"""Column expressions for page text: element values, entities, whitespace,
trimming, number parsing and the clean-title test.

All of them are Spark built-in expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.functions import patterns as P


def element_text(html: Column, tag: str) -> Column:
    """Raw text of the first ``<tag>`` element; '' when missing or self-closing."""
    return F.regexp_extract(html, P.ELEMENT.format(tag=tag), 1)


def _codepoint_to_string(cp: Column) -> Column:
    """The one-character string of a Unicode code point (UTF-32 bytes decoded)."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def _decode_token(tok: Column) -> Column:
    hexval = F.regexp_extract(tok, r"\A&#[xX]([0-9a-fA-F]+);\z", 1)
    decval = F.regexp_extract(tok, r"\A&#([0-9]+);\z", 1)
    cp = F.when(F.length(hexval) > 0,
                F.when(F.length(F.ltrim(hexval, F.lit("0"))) <= 6,
                       F.conv(hexval, 16, 10).try_cast("long")))
    cp = F.when(F.length(decval) > 0,
                F.when(F.length(F.ltrim(decval, F.lit("0"))) <= 7, decval.try_cast("long"))
                ).otherwise(cp)
    valid = (cp >= 1) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    named = None
    for ent, ch in P.NAMED_ENTITIES:
        named = (F.when(tok == ent, F.lit(ch)) if named is None
                 else named.when(tok == ent, F.lit(ch)))
    return named.when(valid, _codepoint_to_string(cp)).otherwise(tok)


def decode_entities(s: Column) -> Column:
    """Decode XML entities once: the five named ones and numeric ``&#N;`` /
    ``&#xH;``.  Values without '&' pass through untouched; values without a
    numeric entity take a cheap replace chain with '&amp;' last, so '&amp;lt;'
    becomes '&lt;'."""
    chain = s
    for ent, ch in P.NAMED_ENTITIES:
        chain = F.replace(chain, F.lit(ent), F.lit(ch))
    tokens = F.regexp_extract_all(s, F.lit(P.ENTITY_TOKEN), 0)
    full = F.array_join(F.transform(tokens, _decode_token), "")
    return (F.when(~s.contains("&"), s)
            .when(~s.contains("&#"), chain)
            .otherwise(full))


def fold_spaces(s: Column) -> Column:
    """Replace each run of space, tab, LF, FF and CR by one space."""
    return F.regexp_replace(s, P.SPACES, " ")


def trim_low(s: Column) -> Column:
    """Trim leading and trailing characters up to U+0020 (Spark's trim keeps tabs)."""
    return F.regexp_replace(s, P.TRIM, "")


def parse_int32(raw: Column) -> Column:
    """A signed 32-bit integer written with ASCII digits only, else -1."""
    return F.coalesce(F.when(raw.rlike(P.INTEGER), raw.try_cast("int")), F.lit(-1))


def is_clean_title(s: Column) -> Column:
    """True when every character is a letter, a decimal digit or U+0020 and
    none is above U+FFFF; the empty string passes."""
    return s.rlike(P.ALNUM)


def clean_links(raw_links: Column) -> Column:
    """Trim every link body and keep only clean ones, in order."""
    return F.filter(F.transform(raw_links, trim_low), is_clean_title)


def normalized_links(raw_links: Column) -> Column:
    """Drop same-page '#' links, cut the rest to their target title (before the
    first '|' then the first '#'), trim, then keep clean ones."""
    kept = F.filter(raw_links, lambda x: ~x.startswith("#"))
    cut = F.transform(kept, lambda x: trim_low(F.substring_index(F.substring_index(x, "|", 1), "#", 1)))
    return F.filter(cut, is_clean_title)


def strip_redirect_markers(text: Column) -> Column:
    """Replace every '#REDIRECT [[...]]' by one space."""
    return F.regexp_replace(text, P.REDIRECT, " ")


def link_bodies(text: Column) -> Column:
    """Bodies of all non-overlapping '[[...]]' matches, in order."""
    return F.regexp_extract_all(text, F.lit(P.LINK), 1)
