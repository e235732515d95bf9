"""The pre-tokens of byte-level BPE tokenizers, split as the tokenizer's own library does.

Libraries differ in the Unicode version behind their character classes, and Python's own
classes differ from both.  The classes are therefore asked from the library itself, once,
and written into a pattern for Python's regular expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable
from itertools import groupby

#: Contractions, words, numbers, other marks, and white space up to the last before a word.
PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}


#: Characters beyond this one are rare, and make Python's classes slow where they are listed.
COMMON = 0xFFFF


def classes(matching: Callable[[str, str], str]) -> dict[str, str]:
    """The characters of each class; `matching(kind, text)` gives those that a library finds in a text."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    return {name: matching(kind, every) for name, kind in CLASSES.items()}


def splitter(characters: dict[str, str]) -> Callable[[str], list[str]]:
    """A function that splits a text into its pre-tokens, given the characters of each class."""
    ranges = {name: _ranges(members) for name, members in characters.items()}
    common = {name: _ranges([c for c in members if ord(c) <= COMMON]) for name, members in characters.items()}
    rare = re.compile(f"[{chr(COMMON + 1)}-{chr(sys.maxunicode)}]").search
    split, split_common = (re.compile(PATTERN.format(**inside)).findall for inside in (ranges, common))
    return lambda text: split(text) if rare(text) else split_common(text)


def _ranges(characters: Iterable[str]) -> str:
    """Sorted characters as the inside of a character class."""
    runs = [list(run) for _, run in groupby(enumerate(map(ord, characters)), lambda pair: pair[1] - pair[0])]
    return "".join(f"\\U{run[0][1]:08x}-\\U{run[-1][1]:08x}" for run in runs)
