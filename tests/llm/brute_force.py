"""Plain-Python statements of what the corpus operators compute, for tables small enough to loop over."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    hit = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit)


def string_removal(docs, length):
    """doc_id -> (bytes, removed, spans, digest of the rest)."""
    first = {}
    texts = {i: (t or "").encode() for i, t in docs}
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][p : p + length], i)
    out = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if first[text[p : p + length]] < i:
                gone[p : p + length] = b"\1" * length
        left = bytes(b for b, g in zip(text, gone) if not g)
        spans = len(re.findall(b"\1+", gone))
        out[i] = (len(text), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return out


def benchmark_hits(docs, items, size=10):
    """doc_id -> (words, hit words, items, digest of the items)."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        w = word.findall((text or "").translate(UPPER))
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i : i + n])].add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for i, text in docs:
        w = word.findall((text or "").translate(UPPER))
        hit, found = set(), set()
        for n in lengths:
            for p in range(len(w) - n + 1):
                if tuple(w[p : p + n]) in windows:
                    hit.update(range(p, p + n))
                    found |= windows[tuple(w[p : p + n])]
        out[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())
    return out


def fingerprint(text, size=4):
    words = WORD.findall((text or "").translate(UPPER))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    """doc_id -> smallest doc_id reachable over pairs of prints at most ``bits`` apart."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def later_lines(docs, least, min_docs):
    """doc_id -> numbers of the lines inside a run of ``least`` words or more that occurs earlier too.

    Shorter lines count if they are in ``min_docs`` documents, and in 0.5 % of all for one word, half
    of that for two, and so on.
    """
    runs, out, holders = {}, {}, defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[line].add(i)
    enough = lambda line: len(holders[line]) >= max(min_docs, 0.005 * len(docs) / 2 ** (len(WORD.findall(line)) - 1))
    for i, text in sorted(docs):
        lines = [(k, line) for k, line in enumerate((text or "").split("\n")) if WORD.search(line)]
        out[i] = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(WORD.findall(line)) for line in run) >= least or (len(run) == 1 and enough(run[0])):
                    if runs.setdefault(run, (i, a)) < (i, a):
                        out[i].update(k for k, _ in lines[a:b])
    return out


def personal(text):
    """Checked patterns, matched by the plain regular expressions."""
    text, spans = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        spans.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            spans.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(x if k % 2 == 0 else x * 2 - 9 * (x > 4) for k, x in enumerate(d))
        if 13 <= len(d) <= 19 and total % 10 == 0:
            spans.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans
