"""Utilities for converting text to code point arrays and hashing them."""

import sys
from functools import cache

import numpy as np
import regex


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def members(character_class: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match a regex character class."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = codepoints.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(codepoints), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        table[match.start() : match.end()] = True
    return table


@cache
def lower_case() -> np.ndarray:
    """Build a lowercase lookup table by code point. Unlike ``str.lower``, it preserves offsets."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(members(r"[\p{Lu}\p{Lt}]"))
    table[uppercase] = [ord(chr(codepoint).lower()[0]) for codepoint in uppercase]
    return table


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
