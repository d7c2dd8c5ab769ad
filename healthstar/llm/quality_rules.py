"""Judge texts by a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE = r"[ \t-\r]"
SYMBOLS = "[#*$%&|<>]"

# Frequent words of running text in English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for on are with as be at by this from or an a "
    "le la les de des et en un une du que qui est pour dans sur par au pas avec "
    "der die das und ist den von zu mit sich auf für im nicht ein eine dem "
    "el los las y se del con una su por lo no es para"
).split()

STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")

# What may stand around a word that is looked up among the stop words.
PUNCTUATION = ".,;:!?¿¡…'\"`´()[]{}<>«»‹›“”„‘’‚*_~-–—/|"

# Measures that fail a text at once: least and greatest value allowed, None for no limit.
BASE_RULES = {"n_words": (50, None), "repeated_share": (None, 0.5)}

# The other measures, each for one word or line of the text.
OTHER_RULES = {
    "mean_word_chars": (2.5, 12.0),
    "symbols_per_word": (None, 0.1),
    "duplicate_line_share": (None, 0.5),
}

# Only for texts in a language that the stop words cover.
LANGUAGE_RULES = {"stop_word_share": (0.08, None)}


def _broken(rules: dict[str, tuple[float | None, float | None]]) -> Column:
    limits = [F.col(m) < low for m, (low, _) in rules.items() if low is not None]
    limits += [F.col(m) > high for m, (_, high) in rules.items() if high is not None]
    return reduce(lambda a, b: a | b, limits)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and shares that the rules judge; see ``judge`` for their definitions."""
    body = F.coalesce(F.col(text), F.lit(""))
    bare = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACES, body)
    d = docs.withColumn("_words", F.filter(F.split(body, SPACE + "+"), lambda w: w != ""))
    d = d.withColumns({"n_words": F.size("_words").cast("long"), "word_chars": F.length(bare).cast("long")})
    d = d.withColumn("_bits", F.length(F.bin("n_words")))
    d = d.withColumn("_place", F.expr("shiftleft(1L, _bits) - 1"))
    window = F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("n_words") - 3, F.lit(0)).cast("int")),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
        .bitwiseAND(F.bitwise_not("_place"))
        .bitwiseOR(i.cast("long")),
    )
    # Each number holds a window's hash and, in as few bits as the text needs, its place, so that
    # sorting brings equal windows together.
    d = d.withColumn("_windows", F.sort_array(window))

    def equals(number: Column, i: Column) -> Column:
        other = F.get("_windows", i)
        return F.coalesce(number.bitwiseXOR(other).bitwiseAND(F.bitwise_not("_place")) == 0, F.lit(False))

    twice = F.filter("_windows", lambda x, i: equals(x, i - 1) | equals(x, i + 1))
    d = d.withColumn("_twice", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("_place")))))
    covered = F.aggregate(
        F.transform("_twice", lambda p, i: F.least(F.coalesce(F.get("_twice", i + 1) - p, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    d = d.withColumns(
        {
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
            "_lines": lines,
            "n_repeat_words": covered,
            "_stops": F.size(F.filter("_words", lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)).isin(STOP_WORDS))),
        }
    )
    n = F.greatest("n_words", F.lit(1))
    d = d.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    return d.withColumns(
        {
            "repeated_share": F.col("n_repeat_words") / n,
            "mean_word_chars": F.col("word_chars") / n,
            "symbols_per_word": F.col("n_symbols") / n,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)),
            "stop_word_share": F.col("_stops") / n,
        }
    ).drop("_words", "_bits", "_place", "_windows", "_twice", "_lines", "_stops")


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


def judge(docs: DataFrame, text: str = "text", language: str | None = None) -> DataFrame:
    """``docs`` with the measures of each text and ``kept``, whether it breaks no rule.

    Words are divided at ASCII white space. ``word_chars`` are the characters in words,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words in three-word windows that the text holds twice
    or more. ``base_failed`` tells whether a text breaks the rules on length or repetition. Null and
    empty texts have no words and fail. ``language`` names a column of language codes: texts in a
    language without stop words here need none; an unknown language counts as covered. Columns of the added names are replaced.
    """
    given = [c for c in docs.columns if c not in MEASURES]
    measured = measure(docs.select(*given), text)
    covered = F.lit(True)
    if language:
        code = F.lower(F.regexp_extract(F.col(language), "^[A-Za-z]+", 0))
        covered = F.coalesce(code.isin("", *STOP_WORD_LANGUAGES), F.lit(True))
    broken = _broken(OTHER_RULES) | (covered & _broken(LANGUAGE_RULES))
    judged = measured.withColumn("base_failed", _broken(BASE_RULES)).withColumn("kept", ~F.col("base_failed") & ~broken)
    # Inlined from a struct, as a later filter on one of them would otherwise move below and compute all measures anew.
    return judged.select(*given, F.inline(F.array(F.struct(*MEASURES))))
