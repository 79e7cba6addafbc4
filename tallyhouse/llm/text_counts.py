"""Counts that show junk in a text, made of built-in expressions that work within one row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import evaluate_once, column, with_struct_fields

_REPEAT_NGRAM_SIZE = 3


def _count_characters(text: Column, characters: str) -> Column:
    return length(array_join(regexp_extract_all(text, lit(f"[{characters}]+"), 0), ""))


def _filter_adjacent_duplicates(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    """The elements of a sorted array that have the key of a neighbor."""

    def keep_twins(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, at: key(item).isin(
                key(get(items, at - 1)), key(get(items, at + 1))
            ),
        )

    return evaluate_once(ordered, keep_twins)


def _count_repeated_words(words: Column) -> Column:
    """The number of words inside three-word windows that occur more than once.

    Windows are first sorted as numbers, a hash above a position. Only those with equal hashes are compared as text.
    """

    def hashed(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(
                    *(words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE))
                ),
                32,
            )
            + start
        )

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, _REPEAT_NGRAM_SIZE), " ").alias(
                "text"
            ),
            start.alias("start"),
        )

    def covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, at: least(
                get(starts, at + 1) - start, lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    numbers = sort_array(
        transform(sequence(lit(0), size(words) - _REPEAT_NGRAM_SIZE), hashed)
    )
    suspects = _filter_adjacent_duplicates(
        numbers, lambda number: shiftright(number, 32)
    )
    repeats = _filter_adjacent_duplicates(
        sort_array(transform(suspects, spelled)), lambda window: window["text"]
    )
    return when(
        size(words) > _REPEAT_NGRAM_SIZE,
        evaluate_once(sort_array(repeats["start"]), covered),
    ).otherwise(0)


def _count_repeated_lines(text: Column) -> Column:
    filled = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return evaluate_once(
        filled, lambda lines: size(lines) - size(array_distinct(lines))
    )


def with_text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add these counts over each whole text. Words are runs of anything but ASCII white space; null counts as empty.

    - `n_words`, and `word_chars`: the code points in them.
    - `n_symbols`, `n_capitals` and `n_digits`: characters among `#*$%&|<>`, upper-case letters, and 0-9.
    - `n_dup_lines`: lines with a word that equal an earlier line.
    - `n_repeat_words`: words inside any three-word window that occurs twice or more, its first occurrence included.

    Columns of these names are replaced.
    """
    content = coalesce(column(text), lit(""))

    def count(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters(content, "#*$%&|<>"),
            "n_capitals": _count_characters(content, r"\p{Lu}"),
            "n_digits": _count_characters(content, "0-9"),
            "n_dup_lines": _count_repeated_lines(content),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return with_struct_fields(
        df, evaluate_once(regexp_extract_all(content, lit(r"\S+"), 0), count)
    )
