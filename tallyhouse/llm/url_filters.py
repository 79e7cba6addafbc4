"""URL allowlist and blocklist filtering that matches all wildcard rules in a single pass over each URL.

The rules are bit-packed into a Shift-And automaton (Baeza-Yates and Gonnet, 1992) that spans as many 64-bit words as
needed. Each input byte costs a few operations per word, and no pattern can cause backtracking.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, regexp_replace

from tallyhouse.llm.bounds import batch_by_size
from tallyhouse.llm.columns import column, unique_column_name, with_arrow_columns
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.urls import canonicalize_url, split_url
from tallyhouse.sources.scratch import materialize

VERDICTS = ("block", "allow")
# An automaton uses 64 bytes of memory per state bit, and a rule needs about one bit per character.
MAX_AUTOMATON_BITS = 1 << 20

# The automaton's input is `.host#path?query#`. No component can contain the separator, and no wildcard matches it.
_SEPARATOR = "#"
_ALL_BYTES = frozenset(range(256))
_NON_SEPARATOR_BYTES = _ALL_BYTES - {ord(_SEPARATOR)}
_UTF8_CONTINUATION_BYTES = frozenset(range(0x80, 0xC0))
_GLOB_ELEMENT_PATTERN = re.compile(r"\[(!?)([ -\\^-~]+)\]|.", re.DOTALL)
# Approximate limit on the state size for one batch of URLs, in 64-bit words.
_STATE_WORDS = 1 << 18


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path and query start with `path`.

    In `host` and `path`, `*` matches any sequence of characters, `?` matches one character, and `[a-f]` or `[!a-f]`
    matches one character in or outside an ASCII set. Use `[?]` to match the start of the query. A trailing `$` in
    `path` anchors the match to the end of the URL.
    """

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule name shown in the output."""
        return self.host + self.path


def _compile_glob(glob: str) -> Iterator[tuple[frozenset[int], bool]]:
    """Compile a glob into steps, each a set of accepted bytes and whether it matches zero or more times."""
    for element in _GLOB_ELEMENT_PATTERN.finditer(glob):
        ranges = re.findall(r"(.)(?:-(.))?", element[2] or "")
        byte_set = _NON_SEPARATOR_BYTES & {
            byte
            for low, high in ranges
            for byte in range(ord(low), ord(high or low) + 1)
        }
        if element[0] == "*":
            yield _NON_SEPARATOR_BYTES, True
        elif element[0] == "?" or element[1]:
            yield from (
                (_NON_SEPARATOR_BYTES - _UTF8_CONTINUATION_BYTES - byte_set, False),
                (_UTF8_CONTINUATION_BYTES, True),
            )
        elif ranges:
            yield byte_set, False
        else:
            yield from ((frozenset([byte]), False) for byte in element[0].encode())


def _compile_rule(rule: UrlRule) -> list[tuple[frozenset[int], bool]]:
    host = rule.host.encode().lower().decode()
    return [
        *_compile_glob(f"*.{host}{_SEPARATOR}"),
        *_compile_glob(re.sub(r"\$\Z", _SEPARATOR, rule.path)),
        (_ALL_BYTES, True),
    ]


class WildcardAutomaton:
    """A Shift-And automaton with one start bit per rule and one state bit per byte position in its pattern."""

    def __init__(self, rules: Sequence[UrlRule]):
        compiled_rules = [_compile_rule(rule) for rule in rules]
        self._words = (
            sum(
                1 + sum(not repeats for _, repeats in steps) for steps in compiled_rules
            )
            // 64
            + 1
        )
        self._advances, self._stays = np.zeros((2, 256, self._words), np.uint64)
        self._starts, self._ends = np.zeros((2, self._words), np.uint64)
        bit, end_bits = -1, []
        for steps in compiled_rules:
            bit += 1
            self._starts[bit // 64] |= 1 << bit % 64
            for byte_set, repeats in steps:
                bit += not repeats
                (self._stays if repeats else self._advances)[
                    list(byte_set), bit // 64
                ] |= (1 << bit % 64)
            self._ends[bit // 64] |= 1 << bit % 64
            end_bits.append(bit)
        self._end_bits = np.array(end_bits)

    def first_matches(self, inputs: RaggedArray) -> np.ndarray:
        """Return the index of the first matching rule for each input, or -1 if none matches."""
        longest_first = np.argsort(-inputs.lengths())
        matches = np.empty(len(longest_first), np.int64)
        for batch in np.array_split(
            longest_first, len(longest_first) * self._words // _STATE_WORDS + 1
        ):
            accepting_states = self._run(inputs.take(batch)) & self._ends
            word_index = np.argmax(accepting_states != 0, axis=1)
            bits = accepting_states[np.arange(len(batch)), word_index]
            lowest_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            matches[batch] = np.where(
                bits != 0, np.searchsorted(self._end_bits, lowest_bit), -1
            )
        return matches

    def _run(self, inputs: RaggedArray) -> np.ndarray:
        """Return each input's final state. Inputs must be sorted longest first so the active rows form a prefix."""
        lengths = inputs.lengths()
        states = np.tile(self._starts, (len(lengths), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            state = states[:num_active]
            byte = inputs.values[inputs.offsets[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stays[byte]
            state |= shifted & self._advances[byte]
        return states


def _apply_first_matching_rule(
    df: DataFrame, match_input: Column, ranked_rules: Sequence[UrlRule]
) -> DataFrame:
    """Set `rule` and `verdict` from the first matching rule for rows where `rule` is still null."""
    automaton = WildcardAutomaton(ranked_rules)
    names = pa.array([rule.name for rule in ranked_rules])
    verdicts = pa.array([rule.verdict for rule in ranked_rules])

    def match_batch(
        inputs: pa.Array, previous_names: pa.Array, previous_verdicts: pa.Array
    ) -> list[pa.Array]:
        matches = automaton.first_matches(RaggedArray.of_bytes(inputs))
        indices = pa.array(
            matches, mask=(matches < 0) | np.asarray(previous_names.is_valid())
        )
        return [
            pc.coalesce(names.take(indices), previous_names),
            pc.coalesce(verdicts.take(indices), previous_verdicts),
        ]

    return with_arrow_columns(
        df,
        [match_input, col("rule"), col("verdict")],
        match_batch,
        "rule string, verdict string",
    )


def apply_url_rules(
    df: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    default: str = "allow",
    canonical: bool = True,
    max_bits: int = MAX_AUTOMATON_BITS,
) -> DataFrame:
    """Add each URL's `host` and `path`, the longest matching `rule`, and that rule's `verdict` or the default.

    Ties in length go to block rules, then to the first rule listed. Rules match against the full canonical URL without
    its port, so equivalent URLs can't bypass them. With `canonical=False`, only the case of the host is normalized.
    A null URL or one without `://` has an empty host and path. Each row is evaluated independently, even duplicates.
    Existing columns with the four output names are overwritten, and empty input produces empty output.

    Rules that exceed `max_bits` are split across additional automata, each of which requires a separate pass.
    """
    if not {default, *(rule.verdict for rule in rules)} <= set(VERDICTS):
        raise ValueError(f"a verdict is one of {VERDICTS}")
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), VERDICTS.index(rule.verdict))
    )
    temp_column = unique_column_name(df, "judged_url")
    host, path, query = split_url(col(temp_column))
    host = regexp_replace(host, r":\d*\z", "") if canonical else host
    urls_df = df.withColumn(
        temp_column,
        canonicalize_url(column(url_column)) if canonical else column(url_column),
    )
    match_input = concat(
        lit("."), "host", lit(_SEPARATOR), "path", query, lit(_SEPARATOR)
    )
    default_columns = {"rule": expr("string(NULL)"), "verdict": lit(default)}
    result_df = urls_df.withColumns({"host": host, "path": path, **default_columns})
    for batch_index, rule_batch in enumerate(
        batch_by_size(ranked_rules, lambda rule: len(rule.name.encode()) + 3, max_bits)
    ):
        result_df = _apply_first_matching_rule(
            materialize(result_df) if batch_index else result_df,
            match_input,
            rule_batch,
        )
    return result_df.drop(temp_column)
