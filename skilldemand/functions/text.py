"""Text rules: skill normalisation and the search-term pattern."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace stripped from both ends of a skill or search term: the Unicode
# White_Space characters plus the four separators U+001C to U+001F.
_SPACES = [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_EDGE_SPACE = "".join(map(chr, _SPACES))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_EDGE_SPACE))


def skill_key(text: Column) -> Column:
    """Normalised skill identity: stripped and lower-cased (Unicode case mapping)."""
    return F.lower(strip(text))


def like_pattern(term: Column) -> Column:
    """LIKE pattern for a 'contains' search.

    The term is stripped and lower-cased. % and _ keep their wildcard meaning;
    a backslash is an ordinary character, so it is doubled to escape itself.
    """
    cleaned = F.lower(strip(term))
    escaped = F.replace(cleaned, F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def is_blank(text: Column) -> Column:
    return F.coalesce(F.length(strip(text)) == 0, F.lit(True))
