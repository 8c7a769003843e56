"""Secrets and text statistics against plain character scans, on random texts and secrets made up for the test."""

import random
import string

from clickworth.llm.quality import STATISTICS, text_statistics
from clickworth.llm.secrets import find_secrets

SPACES = " \t\n\x0b\x0c\r"
VALUE = set(string.ascii_letters + string.digits + "+/_.=-")


def _stretch(text, at, allowed):
    end = at
    while end < len(text) and text[end] in allowed:
        end += 1
    return end


def _assignment(text, at):
    """End and value length of ``name = value`` starting at ``at``, or None."""
    for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
        if text[at:at + len(name)].translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) == name:
            i = at + len(name)
            i += text[i:i + 1] in ("'", '"')
            i = _stretch(text, i, " ")
            if text[i:i + 1] not in (":", "="):
                return None
            i = _stretch(text, i + 1, " ")
            i += text[i:i + 1] in ("'", '"')
            end = _stretch(text, i, VALUE)
            return (end, end - i) if end > i else None
    return None


def plain_secrets(text):
    found, at = [], 0
    while at < len(text):
        hit = _assignment(text, at)
        if hit and hit[1] >= 8:
            found.append((at, 0, "assign", hit[0]))
        at = hit[0] if hit else at + 1
    at = 0
    while (at := text.find("AKIA", at)) >= 0:
        end = _stretch(text, at + 4, string.ascii_uppercase + string.digits)
        if end - at >= 16:
            found.append((at, 1, "access", end))
        at = end
    at = 0
    while at < len(text):
        end = _stretch(text, at, "0123456789abcdef")
        if end - at >= 32:
            found.append((at, 2, "hex", end))
        at = max(end, at + 1)
    return sorted(found)


def test_secrets_match_a_plain_scan():
    rng = random.Random(8)
    parts = ["password", "PassWd", "secret", "ſecret", "toKen", "token", "api_key", "APIkey", "api__key", '"', "'", " ", "  ", "\t",
             ":", "=", "==", "AKIA", "AKIA" + "Q7" * 6, "abcdef01" * 4, "0" * 31, "g", "é", "🙂", "x" * 8, "Ab1+/_.-", "\n"]
    hits = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert find_secrets(text) == plain_secrets(text), repr(text)
        hits += len(find_secrets(text))
    assert hits > 5000


def plain_statistics(text):
    words, word = [], ""
    for c in text + " ":
        if c in SPACES:
            words += [word] if word else []
            word = ""
        else:
            word += c
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if any(c not in SPACES for c in line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)), "n_repeat_words": len(repeated)}


def test_statistics_match_a_plain_count():
    rng = random.Random(9)
    parts = ["a", "b", "é", "🙂", "#", "<b>", " ", " ", " ", "\n", "\n", "\r\n", "\x0b", "\x0c", "\xa0", "\x85", " ", "\x1c"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        got = dict(zip(STATISTICS, text_statistics(text), strict=True))
        want = plain_statistics(text)
        assert {n: got[n] for n in want} == want, repr(text)
