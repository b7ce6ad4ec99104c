"""Plain versions of shared rules, one text at a time."""

import re


def words(text, lower=True):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in found] if lower else found


def shingles(text, k=5):
    w = words(text)
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()
