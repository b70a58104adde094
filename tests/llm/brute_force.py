"""Plain single-machine versions of the text operators, to compare results with."""

from __future__ import annotations

import re
from collections import Counter

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]


def leaks(texts: dict, items: dict, width: int = 10) -> dict:
    """(number of hit words, sorted items) of each text."""
    wanted: dict[tuple, set] = {}
    for item, text in items.items():
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        for window in windows(words, min(width, len(words))) if words else []:
            wanted.setdefault(window, set()).add(str(item))
    out = {}
    for key, text in texts.items():
        words, hit, found = ALPHANUMERIC.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in wanted}:
            for i, window in enumerate(windows(words, size)):
                if window in wanted:
                    hit |= set(range(i, i + size))
                    found |= wanted[window]
        out[key] = (len(hit), sorted(found))
    return out


def without_repeats(texts: dict, width: int = 35) -> dict:
    """Words of each text that are in no repeated window."""
    count = Counter(w for text in texts.values() for w in windows(SPACED.findall(text or ""), width))
    out = {}
    for key, text in texts.items():
        words, hit = SPACED.findall(text or ""), set()
        for i, window in enumerate(windows(words, width)):
            if count[window] > 1:
                hit |= set(range(i, i + width))
        out[key] = [word for i, word in enumerate(words) if i not in hit]
    return out


def near_groups(texts: dict, width: int = 5) -> dict:
    """Smallest key reachable over pairs of texts with a similarity of 0.75 or more."""
    sets = {}
    for key, text in texts.items():
        words = SPACED.findall((text or "").translate(LOWER))
        sets[key] = set(windows(words, min(width, len(words)))) if words else set()
    root = {key: key for key in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {key: low if r == high else r for key, r in root.items()}
    return root


def repeat_words(text: str | None, width: int = 8) -> int:
    words = SPACED.findall(text or "")
    count, hit = Counter(windows(words, width)), set()
    for i, window in enumerate(windows(words, width)):
        if count[window] > 1:
            hit |= set(range(i, i + width))
    return len(hit)
