"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Every metric is a column expression over the whole text, so the filter runs as a plain projection:
no shuffle, no user functions, nothing kept between rows. A document passes if every metric lies
within the limits of its rule. A null text counts as a text without words; it fails the length rule.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with be by as this are at from "
    "der die und in den von zu das mit sich auf des für ist nicht dem im ein als eine "
    "de la le et les des en un du une que pour est qui par dans sur au pas avec "
    "de la que el en y los se del las por un no con su una es para al lo"
).split()


class Rule(NamedTuple):
    """Limits of one metric; None leaves that side open."""

    metric: str
    least: float | None
    most: float | None


#: Rules that every document has to meet whatever its language.
BASE_RULES = (Rule("n_words", 20, None), Rule("repeated_percent", None, 30))

#: Rules on the kind of text. A metric is null where a text has no words; null passes.
TEXT_RULES = (
    Rule("mean_word_chars", 2, 20),
    Rule("symbols_per_word", None, 0.5),
    Rule("shouts_per_word", None, 0.3),
    Rule("stutters_per_word", None, 0.3),
    Rule("stop_word_ratio", 0.06, None),
    Rule("duplicate_line_ratio", None, 0.5),
)


def words_of(text: Column) -> Column:
    """The runs of characters other than space and the ASCII line and tab controls."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")


def _tail(values: Column, skip: int) -> Column:
    return F.slice(values, F.lit(skip + 1), F.greatest(F.size(values) - skip, F.lit(0)))


def _joined(names: Column, step: int) -> Column:
    """Names of spans twice as long: each name hashed with the one ``step`` positions later."""
    head = F.slice(names, F.lit(1), F.greatest(F.size(names) - step, F.lit(0)))
    return F.zip_with(head, _tail(names, step), lambda a, b: F.xxhash64(a, b))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it or a filter is moved."""
    return F.transform(F.array(value), body)[0]


def text_metrics(text: Column) -> Column:
    """A struct of counts and ratios of one text.

    ``n_repeat_words`` counts the words covered by ``WINDOW``-word windows found at least twice in the
    text, the first one included; windows are compared by 64-bit names within their document.
    """
    value = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    removed = lambda chars: F.length(value) - F.length(F.translate(value, chars, ""))

    def counted(parts: Column) -> Column:
        words, size = parts["words"], F.size(parts["words"])
        return F.struct(
            size.cast("long").alias("n_words"),
            F.length(F.translate(value, BLANKS, "")).cast("long").alias("word_chars"),
            removed(SYMBOLS).cast("long").alias("n_symbols"),
            removed("!").alias("n_shouts"),
            F.size(parts["lines"]).alias("n_lines"),
            (F.size(parts["lines"]) - F.size(F.array_distinct(parts["lines"]))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("n_stop"),
            F.size(F.filter(F.zip_with(words, _tail(words, 1), lambda a, b: a == b), lambda same: same)).alias("n_stutters"),
            _let(_let(F.transform(words, lambda w: F.xxhash64(w)), lambda n: _let(_joined(n, 1), lambda n: _let(_joined(n, 2), lambda n: _joined(n, 4)))), _repeated_words).cast("long").alias("n_repeat_words"),
        )

    def rated(counts: Column) -> Column:
        per_word = lambda name: F.try_divide(counts[name], counts["n_words"])
        return F.struct(
            *[counts[x].alias(x) for x in COUNTS],
            per_word("word_chars").alias("mean_word_chars"),
            per_word("n_symbols").alias("symbols_per_word"),
            per_word("n_shouts").alias("shouts_per_word"),
            per_word("n_stutters").alias("stutters_per_word"),
            per_word("n_stop").alias("stop_word_ratio"),
            F.try_divide(counts["n_dup_lines"], counts["n_lines"]).alias("duplicate_line_ratio"),
            F.try_divide(100 * counts["n_repeat_words"], counts["n_words"]).alias("repeated_percent"),
        )

    return _let(_let(F.struct(words_of(text).alias("words"), lines.alias("lines")), counted), rated)


def _repeated_words(windows: Column) -> Column:
    """How many words the windows cover whose name occurs twice or more. Most texts have none to sort."""
    placed = F.sort_array(F.transform(windows, lambda name, at: F.struct(name.alias("name"), at.alias("at"))))
    pairs = lambda p: F.filter(F.zip_with(p, _tail(p, 1), lambda a, b: F.when(a["name"] == b["name"], F.array(a["at"], b["at"]))), lambda x: x.isNotNull())
    steps = lambda s: F.zip_with(s, _tail(s, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = lambda s: F.aggregate(steps(s), F.lit(0), lambda total, x: total + x)
    starts = _let(placed, lambda p: F.array_sort(F.array_distinct(F.flatten(pairs(p)))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(starts, covered)).otherwise(0)


def passes(rules: tuple[Rule, ...], metrics: Column) -> Column:
    """The rules as one condition; a metric that is null passes."""
    met = F.lit(True)
    for rule in rules:
        value = metrics[rule.metric]
        if rule.least is not None:
            met = met & F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            met = met & F.coalesce(value <= rule.most, F.lit(True))
    return met


def verdict(text: Column, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = TEXT_RULES) -> Column:
    """A struct of the ``metrics`` of a text, ``base_failed`` and ``kept``."""
    return _let(text_metrics(text), lambda m: F.struct(
        m.alias("metrics"), (~passes(base, m)).alias("base_failed"), (passes(base, m) & passes(rules, m)).alias("kept"),
    ))
