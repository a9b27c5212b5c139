"""Quality rules: one table of thresholds compiled into a native Spark projection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# Frequent function words of the languages that have a list here.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on",
           "are", "this", "or", "from", "at", "an"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "qui", "dans", "pour", "pas",
           "sur", "est", "par"),
    "de": ("der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "ist", "nicht", "ein", "eine", "dem",
           "auf", "in", "des"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por", "con", "no", "una", "su",
           "para", "es", "lo"),
}


@dataclass(frozen=True)
class Rule:
    """A document passes when ``minimum <= measure / per <= maximum``.

    ``measure`` and ``per`` name counts: n_words, word_chars, n_symbols, n_stop_words,
    n_lines, n_dup_lines or n_repeat_words. A missing bound is open, and a ratio to zero
    words or lines passes. A rule with ``listed_only`` passes every text whose language has
    no list of stop words, or is not known.
    """

    name: str
    measure: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None
    listed_only: bool = False


# The base rules decide ``base_failed``; the others decide the rest of the verdict.
BASE_RULES = (
    Rule("enough words", "n_words", minimum=50),
    Rule("words in repeated three-word windows", "n_repeat_words", per="n_words", maximum=0.5),
)
RULES = (
    Rule("mean word length", "word_chars", per="n_words", minimum=2, maximum=20),
    Rule("symbols per word", "n_symbols", per="n_words", maximum=0.1),
    Rule("share of stop words", "n_stop_words", per="n_words", minimum=0.05, listed_only=True),
    Rule("share of repeated lines", "n_dup_lines", per="n_lines", maximum=0.5),
)


def compile_rules(rules: Sequence[Rule], counts: Column, is_listed: Column) -> Column:
    """One boolean expression over a struct of counts: true when every rule holds.
    ``is_listed`` says whether the text's language has a list of stop words."""
    passed = F.lit(True)
    for rule in rules:
        held = F.lit(True)
        value = counts[rule.measure]
        if rule.per:
            value = F.try_divide(value, counts[rule.per])
        if rule.minimum is not None:
            held = held & F.coalesce(value >= rule.minimum, F.lit(True))
        if rule.maximum is not None:
            held = held & F.coalesce(value <= rule.maximum, F.lit(True))
        passed = passed & (held | ~is_listed if rule.listed_only else held)
    return passed


def _bound(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    A column that lambdas refer to could be put in its place by the optimizer, and then be
    computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a three-word window occurring twice or more.

    Windows are compared by 64-bit hashes. Equal ones become neighbours by sorting,
    so the cost is n log n for a text of n words.
    """
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(windows: Column) -> Column:
        repeated = F.filter(windows, lambda x, j: (x["h"] == F.get(windows, j - 1)["h"])
                            | (x["h"] == F.get(windows, j + 1)["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(
            repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def count(h: Column) -> Column:
        positions = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            _bound(F.sort_array(positions), covered))

    return F.when(F.size(words) < 4, 0).otherwise(_bound(hashes, count))


def judge_text(text: Column, lang: Column, stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
               base_rules: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES) -> Column:
    """Counts and verdict of a text as one struct: the counts that rules may name,
    ``base_failed`` and ``kept``. A null text counts as an empty one. Words on the list of
    any language count as stop words."""
    listed = sorted({w for words in stop_words.values() for w in words})
    is_listed = F.coalesce(lang.isin(*stop_words), F.lit(False))
    body = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(body, WORD_GAP), "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*listed))).cast("long").alias("n_stop_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"),
                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    symbols = (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long")
    parts = F.struct(_bound(words, of_words).alias("w"), _bound(lines, of_lines).alias("l"),
                     symbols.alias("n_symbols"))

    def counted(p: Column) -> Column:
        names = ("n_words", "word_chars", "n_repeat_words", "n_stop_words")
        return F.struct(*[p["w"][n].alias(n) for n in names], p["n_symbols"].alias("n_symbols"),
                        *[p["l"][n].alias(n) for n in ("n_lines", "n_dup_lines")])

    def judged(c: Column) -> Column:
        base = compile_rules(base_rules, c, is_listed)
        names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")
        return F.struct(*[c[n].alias(n) for n in names], (~base).alias("base_failed"),
                        (base & compile_rules(rules, c, is_listed)).alias("kept"))

    return _bound(_bound(parts, counted), judged)


def _language(docs: DataFrame, lang: str) -> Column:
    return F.col(f"`{lang}`") if lang in docs.columns else F.lit(None).cast("string")


def measure_quality(docs: DataFrame, text: str = "text", lang: str = "lang", **options) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its counts and verdict (see ``judge_text``).

    A null or empty text has no words, so every count is 0 and it fails the base rules.
    Repeated rows are judged alike; an empty table gives an empty result. Input columns
    stay inside ``row``, so their names cannot clash with the counts. ``lang`` names the column
    with the language codes; documents in other languages than those with stop words, or
    without a language, are judged by the other rules.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       judge_text(F.col(f"`{text}`"), _language(docs, lang), **options).alias("judged"))
    return rows.select("row", "judged.*")


def drop_low_quality(docs: DataFrame, text: str = "text", lang: str = "lang", **options) -> DataFrame:
    """The rows of ``docs`` that pass every rule."""
    return docs.filter(judge_text(F.col(f"`{text}`"), _language(docs, lang), **options)["kept"])
