"""Separate the author's original text from `>`-quoted text in emails and forum posts."""

import re
from itertools import groupby
from typing import NamedTuple

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*+>)*")
# Matches the end of an attribution line such as "On Monday, Kim wrote:" in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb\b[^:]{0,200}|a écrit|escribió) ?:\s*+\Z"
)
_SENTENCE_BREAK_PATTERN = re.compile(r"(?<=[.!?])\s")
_WORD_PATTERN = re.compile(r"\w+")


class Passage(NamedTuple):
    """A sentence normalized to case-folded words, with its quote depth."""

    depth: int
    words: str


def _parse_lines(text: str) -> list[tuple[int, str]]:
    """Return each line's quote depth and unprefixed content, dropping attribution lines that precede a deeper quote."""
    lines, next_depth = [], 0
    for line in reversed(re.split(r"\r?\n", text)):
        prefix = _QUOTE_PREFIX_PATTERN.match(line)[0]
        depth = prefix.count(">")
        content = line[len(prefix) :]
        if not (depth < next_depth and _ATTRIBUTION_PATTERN.search(content)):
            lines.append((depth, content))
        if content.strip():
            next_depth = depth
    return lines[::-1]


def split_message(text: str | None) -> tuple[str, list[Passage]]:
    """Return a message's unquoted paragraphs and the distinct sentences at each quote depth.

    Lines are joined before sentence splitting, so a quote still matches after being rewrapped or trimmed.
    """
    unquoted_paragraphs, passages = [], {}
    for (depth, has_content), lines in groupby(
        _parse_lines(text or ""), lambda line: (line[0], bool(line[1].strip()))
    ):
        paragraph = "\n".join(content for _, content in lines)
        if has_content and not depth:
            unquoted_paragraphs.append(paragraph)
        for sentence in _SENTENCE_BREAK_PATTERN.split(paragraph.casefold()):
            if words := " ".join(_WORD_PATTERN.findall(sentence)):
                passages[Passage(depth, words)] = None
    return "\n\n".join(unquoted_paragraphs), list(passages)
