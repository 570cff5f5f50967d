"""Plain, slow versions of what the operators compute, for comparison on small inputs."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def secrets(text: str) -> list[tuple[str, int, int]]:
    assign = re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|(?:[Pp][Aa][Ss][Ss][Ww][Dd])|(?:[Ss][Ee][Cc][Rr][Ee][Tt])|"""
                        r"""(?:[Tt][Oo][Kk][Ee][Nn])|(?:[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def page_records(pages: list[tuple[int | None, str | None]]) -> list[tuple]:
    first = {}
    for page_id, html in pages:
        payload = (html or "").encode()
        if page_id is not None:
            first[payload] = min(page_id, first.get(payload, page_id))
    out = []
    for page_id, html in pages:
        payload = (html or "").encode()
        refers = None if first.get(payload, page_id) == page_id else first[payload]
        out.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    "response" if refers is None else "revisit", refers))
    return out


def without_repeats(docs: list[tuple[int, str | None]], length: int, keep_first: bool = False) -> dict[int, tuple[bytes, int]]:
    """Kept bytes and removed runs of each document."""
    texts = {i: (t or "").encode() for i, t in sorted(docs)}
    places = defaultdict(list)
    for i, text in texts.items():
        for p in range(len(text) - length + 1):
            places[text[p:p + length]].append((i, p))
    covered = {i: bytearray(len(t)) for i, t in texts.items()}
    for found in places.values():
        if len(found) > 1:
            for i, p in found[keep_first:]:
                covered[i][p:p + length] = b"\1" * length
    return {i: (bytes(b for b, c in zip(t, covered[i]) if not c), len(re.findall(b"\1+", bytes(covered[i]))))
            for i, t in texts.items()}


def shingles(text: str | None, width: int) -> frozenset[bytes]:
    words = (text or "").encode().lower().split()
    width = min(width, len(words))
    return frozenset(b" ".join(words[i:i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def similar_groups(docs: list[tuple[int, str | None]], width: int, percent: int) -> list[tuple[int, int, int]]:
    sets = {i: shingles(t, width) for i, t in docs}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            n, m = len(sets[a]), len(sets[b])
            if not n or not m or 100 * min(n, m) < percent * max(n, m):
                continue
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (n + m - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [(i, len(sets[i]), find(i)) for i in ids]


def unigram_scores(docs: list[tuple[int, str | None, bool]]) -> dict[int, tuple[int, int, int, float]]:
    """Tokens, known tokens, training tokens and score of each document."""
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, _ in docs}
    counts = Counter(w for i, _, training in docs if training for w in tokens[i])
    total, mass = counts.total(), math.log10(counts.total() + 0.1 * (len(counts) + 1))
    return {i: (len(ws), sum(w in counts for w in ws), total, sum(math.log10(counts[w] + 0.1) - mass for w in ws))
            for i, ws in tokens.items()}


def licence_notices(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = []
    for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")):
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    return len(words), sorted(found)
