"""Extract JSON-LD blocks from HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    regexp_extract_all,
    substr,
    transform,
)

# Unicode whitespace and the byte-order mark.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

_MEDIA_TYPE = r"application/ld\+json"
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_JSONLD_TAG = (
    rf"script(?=[\s/])(?:[\s/]++|(?!type[\s/>=]){_ATTRIBUTE})*+"
    rf"""type\s*=\s*(?:"{_MEDIA_TYPE}"|'{_MEDIA_TYPE}'|{_MEDIA_TYPE}(?=[\s>])){_ATTRIBUTES}"""
)

# Patterns that can follow '<'. The block capture includes the preceding '>' to distinguish empty from unmatched.
_COMMENT = r"!(?=--).*?(?:-->|\z)"
_JSONLD_BLOCK = rf"{_JSONLD_TAG}(>(?:[^<]++|<(?!/script[\s/>]))*+)"
_RAW_TEXT = (
    rf"(script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}(?:[^<]++|<(?!/\2[\s/>]))*+"
)
_OTHER_TAG = rf"[a-z][^\s/>]*+{_ATTRIBUTES}"

# Scan the page in a single pass. Other markup is also consumed to avoid false matches inside it.
_MARKUP = f"(?is)<(?:{_COMMENT}|{_JSONLD_BLOCK}|{_RAW_TEXT}|{_OTHER_TAG})"


def extract_jsonld_blocks(html: Column) -> Column:
    """The trimmed text of each script element of type application/ld+json, in page order."""
    captures = array_remove(regexp_extract_all(html, lit(_MARKUP), 1), "")
    return transform(
        captures, lambda capture: btrim(substr(capture, lit(2)), lit(_WHITESPACE))
    )
