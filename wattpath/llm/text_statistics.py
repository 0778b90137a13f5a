"""Word, line and repetition statistics of a whole text, as one expression of built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    A named column would not do: the optimizer may inline it into a filter or a lambda, and it would
    then be computed again for every use or every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_statistics(text: Column) -> Column:
    """A struct of counts, all 0 for a null text. Words end at ASCII white space.

    * ``n_words``, and ``word_chars``: the code points in them.
    * ``n_symbols``: characters of ``#*$%&|<>``. ``n_capitals``, ``n_digits``, ``n_exclamations``.
    * ``n_lines`` with a word, and ``n_dup_lines``: those of them that equal an earlier line.
    * ``n_repeat_words``: words in windows of eight that occur twice or more, the first included.
    * ``n_echo_words``: words that equal the word before them.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))

    def statistics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_echo_words": F.size(
                F.filter(words, lambda word, at: word == F.get(words, at - 1))
            ),
            "n_capitals": count(r"\p{Lu}"),
            "n_digits": count("0-9"),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: statistics(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows to find the repeated ones, unless their hashes prove that there is none."""
    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), n_windows)
    hashes = F.transform(
        starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW_WORDS))
    )

    def window(at: Column) -> Column:
        joined = F.concat_ws(" ", F.slice(words, at, WINDOW_WORDS))
        return F.struct(joined.alias("words"), at.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(this: Column, at: Column) -> Column:
            before, after = (F.get(ordered, at + step)["words"] for step in (-1, 1))
            return (this["words"] == before) | (this["words"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        gains = F.transform(
            found,
            lambda start, at: F.least(
                start - F.get(found, at - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    exact = let(
        let(F.sort_array(F.transform(starts, window)), repeated_starts), covered
    )
    all_differ = F.size(F.array_distinct(hashes)) == n_windows
    return F.when(n_windows < 2, 0).when(all_differ, 0).otherwise(exact)
