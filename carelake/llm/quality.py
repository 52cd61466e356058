"""Document quality rules, evaluated as one projection of built-in expressions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.columns import words_of

SYMBOLS = "#*$%&|<>"
# Frequent function words of these languages: English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "a", "al", "an", "and", "are", "as", "at", "au", "auf", "avec", "be", "by", "como", "con", "dans", "das", "de", "del",
    "dem", "den", "der", "des", "die", "du", "ein", "eine", "el", "elle", "en", "es", "est", "et", "for", "from", "für",
    "he", "il", "in", "is", "ist", "it", "la", "las", "le", "les", "los", "mit", "más", "nicht", "of", "on", "or", "par",
    "para", "pas", "por", "pour", "que", "qui", "se", "sein", "sich", "sie", "su", "sur", "that", "the", "this", "to",
    "un", "una", "und", "une", "von", "was", "with", "you", "zu",
)


class Rule(NamedTuple):
    """A text is kept only if ``measure``, a SQL expression, lies from ``least`` to ``most``.

    A null measure, such as a ratio over nothing, passes.
    """
    name: str
    measure: str
    least: float
    most: float


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", 2, 14),
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", 0, 0.1),
    # A few words may well do without any of these, as do all texts in other languages.
    Rule("stop_words_per_word", "if(n_words >= 25 and has_stop_words, n_stop_words / n_words, null)", 0.02, 1),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0, 0.4),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where the optimizer moves the whole expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(keys: Column, width: int) -> Column:
    """How many words lie in windows of ``width`` words whose key occurs again in ``keys``, the keys of all windows."""
    rest = lambda values: F.slice(values, F.lit(2), F.size(keys))
    places = F.sequence(F.lit(1), F.size(keys))
    ordered = F.array_sort(F.zip_with(keys, places, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
    # Of sorted windows, those that equal a neighbour occur again.
    repeated = _let(ordered, lambda o: F.flatten(F.zip_with(o, rest(o), lambda x, y: F.when(
        x["k"] == y["k"], F.array(x["i"], y["i"])).otherwise(F.array().cast("array<int>")))))
    covered = _let(F.array_sort(F.array_distinct(repeated)), lambda starts: F.aggregate(
        F.zip_with(starts, rest(starts), lambda x, y: F.least(F.lit(width), F.coalesce(y - x, F.lit(width)))),
        F.lit(0), lambda total, step: total + step))
    # Most texts repeat no window; telling so needs no sorting.
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(covered)


def _window_keys(words: Column, width: int) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - width)
    return F.when(F.size(words) < width, F.array().cast("array<bigint>")).otherwise(F.transform(
        starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])))


def measure(docs: DataFrame, width: int = 5) -> DataFrame:
    """``docs`` with the counts that rules refer to; a null text has no words or lines.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_stop_words``,
    ``has_stop_words`` (whether the text is in a language whose stop words are known: its
    column ``lang``, if there is one, is null or names such a language, and its letters are Latin),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (of these, equal to an earlier one)
    and ``n_repeat_words`` (words in ``width``-word windows that the text has more than
    once; windows are compared by a 64-bit hash).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")
    of_words = _let(words_of(F.col("text")), lambda words: F.struct(
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        F.octet_length(F.array_join(words, "")).alias("word_bytes"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        _let(_window_keys(words, width), lambda keys: _repeated_words(keys, width)).alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    known = F.lit(True)
    if "lang" in docs.columns:
        known = F.coalesce(F.lower(F.substring("lang", 1, 2)).isin(*STOP_WORD_LANGUAGES), F.lit(True))
    # Letters of other scripts take two bytes or more; of Latin ones, only those with accents do.
    latin = F.col("_words.word_bytes") * 4 <= F.col("_words.word_chars") * 5
    counted = docs.withColumns({"_words": of_words, "_lines": of_lines})
    return counted.withColumns({
        **{n: F.col(f"_words.{n}").cast("long") for n in ("n_words", "word_chars", "n_stop_words", "n_repeat_words")},
        **{n: F.col(f"_lines.{n}").cast("long") for n in ("n_lines", "n_dup_lines")},
        "has_stop_words": known & latin,
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
    }).drop("_words", "_lines")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """``docs`` with their measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated``
    percent of the words in repeated windows. ``kept``: neither that nor any of ``rules``
    fails. Columns of these names are replaced.
    """
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    passed = [F.coalesce(F.expr(r.measure).between(r.least, r.most), F.lit(True)) for r in rules]
    kept = ~F.col("base_failed")
    for p in passed:
        kept = kept & p
    return measure(docs).withColumn("base_failed", failed).withColumn("kept", kept)
