"""Text expressions."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | (F.ltrim(text, F.lit(WHITE_SPACE)) == "")


def strip_tags(html: Column) -> Column:
    """Remove every span from ``<`` to the next ``>``, preserving entities and the text between tags."""
    # Match and keep an unclosed trailing tag in one step, so that a long run of unmatched "<" takes linear time.
    stripped_with_tail = F.regexp_replace(html, r"<[^>]*+>|(<[^>]*+\z)", "$1")
    return (
        F.when(html.endswith(">"), F.regexp_replace(html, "<[^>]*+>", ""))
        .when(html.contains(">"), stripped_with_tail)
        .otherwise(html)
    )


def find_whole_words(text: Column, words: Sequence[str]) -> Column:
    """Return the distinct ``words`` found in the text, ignoring case, with no adjacent letter, digit or underscore."""
    alternatives = "|".join(
        re.escape(word.lower()) for word in sorted(words, key=len, reverse=True)
    )
    pattern = f"(?<!{_WORD_CHARACTER})({alternatives})(?!{_WORD_CHARACTER})"
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(pattern)))


def string_array_literal(*values: str) -> Column:
    """Build an ``array<string>`` literal, which may be empty."""
    return F.array(*map(F.lit, values)).cast("array<string>")


def safe_folder_name(text: Column) -> Column:
    """Return a filesystem-safe name: the value with "/" replaced by "." if it is short and safe, otherwise its hash."""
    readable_name = F.when(
        text.rlike(r"\A[A-Za-z0-9_/-]{1,64}\z"), F.translate(text, "/", ".")
    )
    return F.coalesce(readable_name, F.concat(F.lit("~"), F.md5(text)), F.lit("~null"))
