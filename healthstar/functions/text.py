"""Text column expressions used by cleaning: NA tokens, title case, sentinels, zipcodes.

All are built from Spark's built-in functions, so they run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from healthstar.schema import CATEGORY_SENTINELS, MISSING_ZIPCODE, NA_TOKENS, UNKNOWN_CATEGORY

# A cased character has the Unicode Lowercase, Uppercase or Titlecase property; a word is a
# maximal run of cased characters.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_RUNS = rf"[{_CASED}]+|[^{_CASED}]+"
_STARTS_CASED = rf"^[{_CASED}]"
# Inserted before each word that follows an uncased character so that ``initcap``, which
# starts words only after spaces, starts one there too; removed again afterwards.
_WORD_MARK = "\uE000 "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_na_tokens(c: Column | str, tokens: list[str] = NA_TOKENS) -> Column:
    """Null when the whole text is one of the NA tokens (or already null); else the text."""
    c = _col(c)
    return F.when(~c.isin(tokens), c)


def title_case(c: Column | str) -> Column:
    """Title-case text, starting a new word after every uncased character.

    Each run of cased letters gets its first letter in title case and the rest in lower case;
    other characters are kept. So "mama rosa's" becomes "Mama Rosa'S" and "coffee/tea"
    becomes "Coffee/Tea". Unlike ``initcap`` alone, words also restart after digits,
    apostrophes, slashes and hyphens. Null stays null.

    The work is one ``regexp_replace``, ``initcap`` and ``replace``, all compiled into the
    stage's generated code. Text that already holds the private-use marker character takes a
    slower exact path that splits it into runs.
    """
    c = _col(c)
    marked = F.regexp_replace(c, rf"([^{_CASED}])(?=[{_CASED}])", "$1" + _WORD_MARK)
    fast = F.replace(F.initcap(marked), F.lit(_WORD_MARK), F.lit(""))
    return F.when(F.contains(c, F.lit(_WORD_MARK[0])), _title_case_by_runs(c)).otherwise(fast)


def _title_case_by_runs(c: Column) -> Column:
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 0)
    return F.array_join(
        F.transform(runs, lambda r: F.when(r.rlike(_STARTS_CASED), F.initcap(r)).otherwise(r)),
        "",
    )


def replace_sentinels(
    c: Column | str,
    sentinels: list[str] = CATEGORY_SENTINELS,
    value: str = UNKNOWN_CATEGORY,
) -> Column:
    """Replace null or an exact sentinel text with ``value``."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(sentinels), F.lit(value)).otherwise(c)


def normalize_zipcode(c: Column | str, default: str = MISSING_ZIPCODE) -> Column:
    """Null becomes ``default``; otherwise every literal ".0" is removed, nothing else."""
    return F.coalesce(F.replace(_col(c), F.lit(".0"), F.lit("")), F.lit(default))


def rtrim_length(c: Column | str) -> Column:
    """Character count after removing trailing spaces, as a VARCHAR limit counts it."""
    return F.char_length(F.rtrim(_col(c)))
