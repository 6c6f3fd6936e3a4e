"""Java regular expressions used by the page extraction.

These values fix the extraction rules: which element text is read, what counts
as whitespace and as a clean title or link, and what a redirect or a link
looks like.  They run inside Spark's ``regexp_*`` and ``rlike`` expressions.
"""

# First element named TAG (case-insensitive, attributes allowed); group 1 is
# the text after its '>' up to the next '<'.  A self-closing element has no
# group 1.
ELEMENT = r"(?i)<{tag}(?:\s[^>]*)?(?:/>|(?<!/)>([^<]*))"

# Whitespace runs folded to one space: space, tab, LF, FF, CR.
SPACES = r"[ \t\n\f\r]+"

# Leading or trailing characters up to U+0020.
TRIM = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# A whole value made of an optional sign and ASCII digits.
INTEGER = r"\A[+-]?[0-9]+\z"

# Only Unicode letters, decimal digits and U+0020, nothing above U+FFFF; the
# empty string matches.
ALNUM = r"\A[[\p{L}\p{Nd} ]&&[\x{0}-\x{FFFF}]]*\z"

# A redirect marker and its target, shortest match, case-sensitive.
REDIRECT = r"(?s)#REDIRECT \[\[.*?\]\]"

# A double-bracket link; group 1 is its body, shortest match, no nesting.
LINK = r"(?s)\[\[(.*?)\]\]"

# A redirect page: trimmed text starting with #REDIRECT in any case, optional
# spaces, then a link whose body is group 1.
REDIRECT_PAGE = r"(?is)\A[\x00-\x20]*#REDIRECT *\[\[(.*?)\]\]"

# Pieces of a string for entity decoding: numeric and the five XML named
# entities, runs without '&', and a lone '&'.
ENTITY_TOKEN = r"&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&(?:lt|gt|quot|apos|amp);|[^&]+|&"

# The five XML named entities and their characters.
NAMED_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]

# A decimal or E-notation number, as stored for ranks.
DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# A stored link list: '{' then '(integer)' items separated by commas then '}'.
LINK_BAG = r"\A\{\([+-]?[0-9]+\)(?:,\([+-]?[0-9]+\))*\}\z"

# The body of a category link; group 1 is the category's name.
CATEGORY = r"(?is)\Acategory:(.*)\z"
