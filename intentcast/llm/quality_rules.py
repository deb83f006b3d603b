"""Threshold-based quality rules, compiled into a single projection of built-in expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from intentcast.llm.frames import with_struct_fields
from intentcast.llm.words import WORD_PATTERN

REPEAT_WINDOW = 5

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at are this from have not or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
    "fr": "de la le et les des en un du une que est pour qui dans à par sur au pas avec",
}


@dataclass(frozen=True)
class QualityRule:
    """A rule requiring `measure`, or the ratio `measure / per`, to lie in [low, high].

    `measure` and `per` name metrics from `evaluate_quality`. Ratios are unreliable for short texts,
    so they are checked only when the denominator `per` is at least `since`.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    since: int = 1

    def broken_by(self, metrics: Column) -> Column:
        """Return whether a struct of metrics violates the rule. Values equal to a threshold pass."""
        value = metrics[self.measure]
        if self.per:
            value = when(
                metrics[self.per] >= max(1, self.since), value / metrics[self.per]
            )
        low, high = (lit(bound).cast("double") for bound in (self.low, self.high))
        return coalesce((value < low) | (value > high), lit(False))


BASE_RULES = (
    QualityRule("length", "n_words", low=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", high=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=2.5, high=12, since=25),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("wordless_tokens", "n_wordless", per="n_words", high=0.4, since=25),
    QualityRule("capitals", "n_capitals", per="word_chars", high=0.5),
    QualityRule("stutter", "n_stutters", per="n_words", high=0.4),
    QualityRule("stop_words", "n_stop_words", per="n_words", low=0.02, since=50),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.3, since=10),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9, since=5),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3, since=5),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add the metrics below, `failed_rules` (names, in rule order) and a `kept` flag to each row.

    Words are separated by ASCII whitespace. Lines without words are ignored.

    - `n_words`, `word_chars`: word count and total word length in code points.
    - `n_symbols`, `n_capitals`: characters in `#*$%&|<>`, and uppercase letters.
    - `n_wordless`, `n_stutters`: words without a letter, and words that repeat the previous word.
    - `n_stop_words`: words whose lowercase form is in `stop_words` (default: all of `STOP_WORDS`).
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
    - `n_lines`, `n_dup_lines`: line count, and lines that duplicate an earlier line.
    - `n_bullet_lines`, `n_ellipsis_lines`: lines that start with a bullet or end in an ellipsis.

    Each text is evaluated independently and in full, in O(n log n) time and without a shuffle, so
    duplicate rows get identical results. Null text is treated as empty, with all metrics 0.
    Existing columns are preserved unless they share a name with an output column, in which case
    they are overwritten. Empty input gives empty output.
    """
    if stop_words is None:
        stop_words = " ".join(STOP_WORDS.values()).split()
    text = coalesce(col(text_col).cast("string"), lit(""))
    tokenized = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    metric_fns = _get_metric_functions(text, sorted(set(stop_words)))
    unknown_metrics = {name for rule in rules for name in (rule.measure, rule.per)} - {
        *metric_fns,
        None,
    }
    if unknown_metrics:
        raise ValueError(
            f"no such counts: {sorted(unknown_metrics)}; choose from {list(metric_fns)}"
        )

    def compute_metrics(tokens: Column) -> Column:
        words, lines = tokens["words"], tokens["lines"]
        return struct(
            *(
                fn(words, lines).cast("long").alias(name)
                for name, fn in metric_fns.items()
            )
        )

    def apply_rules(metrics: Column) -> Column:
        violations = array(
            *(when(rule.broken_by(metrics), rule.name) for rule in rules)
        )
        failed_rules = F.filter(
            violations.cast("array<string>"), lambda name: name.isNotNull()
        )
        result_cols = failed_rules.alias("failed_rules"), (
            size(failed_rules) == 0
        ).alias("kept")
        return struct(*(metrics[name].alias(name) for name in metric_fns), *result_cols)

    # Explode a single-element array so predicate pushdown cannot duplicate the computation.
    return with_struct_fields(
        docs,
        explode(
            transform(array(_evaluate_once(tokenized, compute_metrics)), apply_rules)
        ),
    )


def _get_metric_functions(
    text: Column, stop_words: list[str]
) -> dict[str, Callable[..., Column]]:
    """Map each metric name to a function of the word and line arrays."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_matching_items(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    max_stop_word_bytes = max((len(word.encode()) for word in stop_words), default=0)

    def is_stop_word(word: Column) -> Column:
        return (octet_length(word) <= max_stop_word_bytes) & lower(word).isin(
            stop_words
        )

    return {
        "n_words": lambda words, _: size(words),
        "word_chars": lambda words, _: length(array_join(words, "")),
        "n_symbols": lambda *_: count_matches(r"[#*$%&|<>]"),
        "n_capitals": lambda *_: count_matches(r"\p{Lu}"),
        "n_wordless": lambda words, _: size(words)
        - count_matching_items(words, r"\p{L}"),
        "n_stutters": lambda words, _: size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_stop_words": lambda words, _: size(F.filter(words, is_stop_word)),
        "n_repeat_words": lambda words, _: _count_words_in_repeated_ngrams(words),
        "n_lines": lambda _, lines: size(lines),
        "n_dup_lines": lambda _, lines: size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": lambda _, lines: count_matching_items(
            lines, r"^\s*[-*•‣◦]\s"
        ),
        "n_ellipsis_lines": lambda _, lines: size(F.filter(lines, _ends_with_ellipsis)),
    }


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent."""
    positions = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram = get(sorted_entries, i - 1)["window"]
            next_ngram = get(sorted_entries, i + 1)["window"]
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        entries = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        all_unique = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_unique, 0).otherwise(
            _evaluate_once(
                _evaluate_once(sort_array(entries), find_duplicate_starts),
                count_covered_words,
            )
        )

    ngrams = transform(
        positions, lambda i: concat_ws(" ", F.slice(words, i, REPEAT_WINDOW))
    )
    return when(
        size(words) > REPEAT_WINDOW, _evaluate_once(ngrams, count_repeated_words)
    ).otherwise(0)


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once even if `fn` uses it repeatedly or in a loop."""
    return transform(array(value), fn)[0]
