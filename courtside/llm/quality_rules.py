"""Quality rules: a table of thresholds, compiled into one projection.

``RULES`` lists ratios with the lowest and highest value of a usable text.  The
base rules come first: at least MIN_WORDS words, and at most MAX_REPEATED of the
words in passages of five words that the text holds more than once.

Everything is a Spark expression; no user function runs.  A null text has no
words and fails.  Two five-word windows count as equal if their 64-bit hashes are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.words import char_count, word_list

MIN_WORDS = 10
MAX_REPEATED = 0.2
WINDOW = 5
SYMBOLS = "#*$%&|<>"

# Frequent function words by language.
STOP_WORDS = {
    "en": ["the", "and", "of", "to", "in", "that", "is", "was", "it", "for", "with", "as", "on", "be", "at", "by", "this"],
    "fr": ["le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "est", "pour", "dans", "en", "au"],
    "de": ["der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "dem", "nicht", "auf", "in", "des"],
    "es": ["el", "la", "los", "las", "de", "que", "y", "en", "un", "una", "por", "con", "del", "se", "no", "es", "su", "para"],
}
ANY_CASE = sorted({form for words in STOP_WORDS.values() for word in words for form in (word, word.capitalize(), word.upper())})


@dataclass(frozen=True)
class Rule:
    """The ratio ``part / whole`` must lie between ``low`` and ``high`` once ``whole`` is ``least`` or more."""

    name: str
    part: str
    whole: str
    low: float = 0.0
    high: float = float("inf")
    least: int = 1


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", low=2, high=20),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.2),
    Rule("exclamations_per_word", "n_exclamations", "n_words", high=0.5),
    Rule("stop_word_share", "n_stop_words", "n_listed_words", low=0.01, least=50),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", high=0.5),
    Rule("ellipsis_line_share", "n_ellipsis_lines", "n_lines", high=0.5),
)


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words within windows of five that occur more than once in ``words``.

    Each step is a column of its own, as its lambda reads the step before at
    several places.  Texts without a repeated window, most of them, stop early.
    """
    window = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                         lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))
    rows = rows.withColumn("windows", F.when(F.size("words") >= WINDOW, window).otherwise(F.array().cast("array<bigint>")))
    ranked = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    rows = rows.withColumn("ranked", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ranked))
    twice = F.filter("ranked", lambda x, i: (x.hash == F.get("ranked", i - 1).hash) | (x.hash == F.get("ranked", i + 1).hash))
    rows = rows.withColumn("places", F.sort_array(F.transform(twice, lambda x: x.place)))
    fresh = F.transform("places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW))))
    words = F.coalesce(F.aggregate(fresh, F.lit(0), lambda total, n: total + n), F.lit(0))
    return rows.withColumn("n_repeat_words", words)


def judge(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES, lang_column: str | None = None) -> DataFrame:
    """Return ``doc`` (the row as a struct), ``measures``, ``base_failed``, ``failed`` (names of failed rules) and ``kept``.

    Stop words are asked of texts in a language with a list only; no text fails for want of a list or of a known language."""
    lang = F.lit(None).cast("string") if lang_column is None else F.lower(F.substring(lang_column, 1, 2))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       F.coalesce(text_column, F.lit("")).alias("body"), word_list(F.col(text_column)).alias("words"),
                       F.coalesce(lang.isin(list(STOP_WORDS)), F.lit(False)).alias("listed"))
    rows = rows.withColumn("lines", F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": char_count(F.col("body"), SYMBOLS),
        "n_exclamations": char_count(F.col("body"), "!"),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(ANY_CASE))),
        "n_listed_words": F.when(F.col("listed"), F.size("words")).otherwise(0),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_ellipsis_lines": F.size(F.filter("lines", lambda line: line.endswith("...") | line.endswith("…"))),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    measures = F.struct(*(value.cast("long").alias(name) for name, value in counts.items()))
    # A generator's output can be filtered on without Spark computing the measures a second time.
    rows = _with_repeats(rows).select("doc", F.explode(F.array(measures)).alias("measures"))

    def fails(rule: Rule) -> Column:
        part, whole = F.col(f"measures.{rule.part}"), F.col(f"measures.{rule.whole}")
        outside = ~F.try_divide(part, whole).between(rule.low, rule.high)
        return F.when((whole >= rule.least) & outside, F.lit(rule.name))

    few = F.col("measures.n_words") < MIN_WORDS
    repeats = 100 * F.col("measures.n_repeat_words") > round(100 * MAX_REPEATED) * F.col("measures.n_words")
    return rows.select("doc", "measures", (few | repeats).alias("base_failed"),
                       F.array_compact(F.array(*map(fails, rules))).alias("failed")).select(
        "*", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"))
