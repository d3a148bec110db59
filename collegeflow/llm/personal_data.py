"""Find personal data: checked patterns, and further spans by weak supervision.

E-mail addresses, IP addresses, card and international phone numbers are found by pattern and check.
Keys, passwords, local phone numbers, names and street addresses have no fixed form. Candidates are
proposed by their form (long tokens, groups of digits, a street with a number) or by the words before
them (a value after ``password:``, a name after a title). Three labelers vote on each: its form
(regular expression), words before it (gazetteer), and how it is embedded (context). Nobody labels the truth; expectation-maximisation over the counts of all vote
patterns estimates how reliable each labeler is and how likely each candidate is personal, for each kind apart. On these
estimates a logistic regression over the span's features is trained, and it decides.

Each text is read once. What is gathered centrally is one row per combination of votes and
features, whose number is bounded by the features, not by the data.

Defined cases: null and empty texts have no span; repeated rows are judged alike; without
candidates only the patterns count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.llm.common import materialise, read_table

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Candidates by form: runs of at least 16 letters, digits and joining characters.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Words that announce a secret, and words that announce a harmless code.
SECRET_WORDS = re.compile(r"(?i)\b(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|bearer)\b")
HARMLESS_WORDS = re.compile(r"(?i)\b(?:commit|revision|checksum|sha-?1|sha-?256|md5|digest|isbn|doi)\b")
#: Candidates by gazetteer: what is assigned to a secret word, and values that are no secret.
_ASSIGNED = re.compile(SECRET_WORDS.pattern + r"""["']?[ \t]*[:=][ \t]*["']?([^\s"']+)""")
_NO_SECRET = re.compile(r"(?i)required|optional|none|null|true|false|yes|no|the|an?|your|my|invalid|wrong|expired|forgotten")
BEFORE = 32
#: Kinds that are voted on, by the first character of their profiles.
VOTED = {"s": "secret", "p": "phone", "n": "name", "a": "address"}
_WORD = r"[^\W\d_a-zß-öø-ÿ][^\W\d_]+"
_TITLE = r"\b(?:(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señora?|[Mm]y name is|Dear)\b\.?|[Nn]ame:)"
_STREET = r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Court|Square)\b"
#: Kind, candidates (the last group, if any), good form, words that announce it, and words that announce something else.
_CONTACTS = (
    ("p", re.compile(r"(?<![\w+./(-])\(?[0-9][0-9 ()./-]{5,}[0-9](?![\w-])"),
     re.compile(r"\(?0?[0-9]{2,5}\)?[ ./-]{1,2}[0-9]{3,8}(?:[ .-][0-9]{2,4}){0,3}"),
     re.compile(r"(?i)\b(?:tele(?:phone|fon)|tel|phone|call|mobile|cell|fax|dial|ring)\b"),
     re.compile(r"(?i)\b(?:isbn|issn|doi|order|invoice|id|number|version|date|pages?)\b")),
    ("n", re.compile(rf"{_TITLE}[ \t]+({_WORD}(?:[ \t]+{_WORD}){{0,2}})"),
     re.compile(rf"{_WORD}(?:[ \t]+{_WORD}){{1,2}}"), re.compile(_TITLE),
     re.compile(r"(?i)\b(?:file|class|product|brand)\b")),
    ("a", re.compile(rf"\b[0-9]{{1,5}}[a-z]?[ \t]+(?:{_WORD}[ \t]+){{1,3}}{_STREET}|\b[^\W\d_]+(?:straße|strasse|gasse|platz)[ \t]+[0-9]{{1,4}}\b"
                      rf"|\b[0-9]{{1,4}},?[ \t]+(?:rue|avenue|boulevard)[ \t][^\n,.;]{{3,40}}|\b(?:Calle|Avenida|Plaza)[ \t]+(?:{_WORD}[ ,]+){{1,3}}[0-9]{{1,4}}\b"),
     re.compile(r"(?s).+"), re.compile(r"(?i)\b(?:address|lives?|home|at|wohnt|adresse|dirección)\b"), re.compile(r"(?i)\b(?:battle|film|song)\b")),
)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the local part reaches back from each ``@`` to where it can start."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four checked kinds, by kind and start; ends are exclusive."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(_DIGIT.findall(m[0]))
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def _secrets(text: str) -> Iterator[tuple[int, int, str]]:
    """Values assigned to a secret word, of any length, and long tokens with letters and digits."""
    assigned = [(m.start(1), m.start(1) + len(m[1].rstrip(".,;:)]}>"))) for m in _ASSIGNED.finditer(text)]
    long = [m.span() for m in (_TOKEN.finditer(text) if _DIGIT.search(text) else ())]
    long = [(a, b) for a, b in long if not any(a < d and c < b for c, d in assigned)] if assigned else long
    for a, b in sorted(assigned + long):
        token = text[a:b].strip("=-_/+")
        letters, digits = re.sub("[^A-Za-z]", "", token), len(_DIGIT.findall(token))
        is_long = _TOKEN.fullmatch(text[a:b]) is not None
        if not token or (is_long and not (letters and digits) and (a, b) not in assigned):
            continue
        before = text[max(0, a - BEFORE) : a]
        hexadecimal = re.fullmatch("[0-9a-f]{32,}|[0-9A-F]{32,}", token) is not None
        mixed = letters != letters.lower() and letters != letters.upper()
        classes = sum(re.search(c, text[a:b]) is not None for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
        if is_long and letters and digits:
            form = "+" if hexadecimal or (mixed and digits >= 3 and len(token) >= 20) else "-"
        else:
            form = "+" if classes >= 3 and b - a >= 8 else "-" if classes == 1 else "0"
        words = "-" if _NO_SECRET.fullmatch(token) else "+" if SECRET_WORDS.search(before) else "-" if HARMLESS_WORDS.search(before) else "0"
        is_assigned = re.search("[=:] *[\"']?$", before) is not None
        path = before[-1:] in ("/", ".", "#", "?", "&")
        context = "+" if is_assigned else "-" if path else "0"
        features = (len(token) >= 24, len(token) >= 40, hexadecimal, mixed, 4 * digits >= len(token), is_assigned, words == "+", path, classes == 1)
        yield a, b, "s" + form + words + context + "".join("01"[f] for f in features)


def _contacts(text: str) -> Iterator[tuple[int, int, str]]:
    """Local phone numbers, names after a title or an introduction, and street addresses."""
    for kind, pattern, form_of, announced, other in _CONTACTS:
        for m in pattern.finditer(text):
            a, b = m.span(m.lastindex or 0)
            if kind == "p" and not 7 <= len(_DIGIT.findall(m[0])) <= 12:
                continue
            before, after = text[max(0, a - BEFORE) : a], text[b : b + 12]
            form = "+" if form_of.fullmatch(text, a, b) else "-"
            words = "+" if announced.search(before) else "-" if other.search(before) else "0"
            assigned = re.search(r"[=:]\s*$", before) is not None
            listed = re.match(r",\s*(?:[A-Z]|[0-9]{4,5}\b)", after) is not None
            context = "+" if assigned or listed else "-" if re.match(r"\s*[%€$£=*/^]", after) or before.rstrip()[-1:] in tuple("€$£=*/^#|") else "0"
            yield a, b, kind + form + words + context + "".join("01"[f] for f in (form == "+", words == "+", words == "-", context == "+", context == "-"))


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int, str]]:
    """Start, end and profile of what may be personal, other than (parts of) ``taken`` spans.

    The profile is the first letter of the kind (see ``VOTED``), one character per labeler (``+``,
    ``-``, or ``0`` for no opinion) and one per feature (``1`` or ``0``).
    """
    found = [
        (a, b, profile) for a, b, profile in _secrets(text)
        if not any(c < b and a < d and (c < a or b < d or (a, b) == (c, d)) for _, c, d in taken)
    ]
    held = [(c, d) for _, c, d in taken] + [(a, b) for a, b, _ in found]
    found += [(a, b, profile) for a, b, profile in _contacts(text) if not any(c < b and a < d for c, d in held)]
    return sorted(found)


def estimate_truth(votes: np.ndarray, weight: np.ndarray, turns: int = 100) -> np.ndarray:
    """Probability that each vote pattern is positive, by expectation-maximisation.

    ``votes`` (patterns x labelers) holds 1, -1 or 0. Every labeler has its own rate of each vote
    for true and for false candidates. The majority vote is the start.
    """
    chance = np.clip(0.5 + votes.mean(axis=1) / 2, 0.05, 0.95)
    for _ in range(turns):
        logs = []
        for share in (weight * chance, weight * (1 - chance)):
            total = np.log((share.sum() + 1) / (weight.sum() + 2))
            for labeler in votes.T:
                rates = np.array([share[labeler == v].sum() + 0.1 for v in (-1, 0, 1)])
                total = total + np.log(rates / rates.sum())[labeler + 1]
            logs.append(total)
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return chance


def train_span_classifier(features: np.ndarray, chance: np.ndarray, weight: np.ndarray, turns: int = 50) -> np.ndarray:
    """Logistic regression (last weight: intercept) on probabilistic labels, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    scale = weight / weight.sum()
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (scale * (p - chance)) + 1e-3 * w
        w -= np.linalg.solve((x * (scale * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w)), slope)
    return w


def personal_profiles(counts: dict[str, int]) -> list[str]:
    """The candidate profiles that the classifiers, one per kind, trained on their counts take for personal data."""
    return [p for kind in VOTED for p in _personal_of_kind({p: n for p, n in counts.items() if p[0] == kind})]


def _personal_of_kind(counts: dict[str, int]) -> list[str]:
    if not counts:
        return []
    profiles = sorted(counts)
    weight = np.array([counts[p] for p in profiles], float)
    votes = np.array([["-0+".index(c) - 1 for c in p[1:4]] for p in profiles])
    features = np.array([[int(c) for c in p[4:]] for p in profiles], float)
    w = train_span_classifier(features, estimate_truth(votes, weight), weight)
    return [p for p, score in zip(profiles, features @ w[:-1] + w[-1]) if score > 0]


SPANS = "array<struct<kind: string, start: long, end: long>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans of the checked patterns) and ``added`` (spans of the kinds in ``VOTED``)."""

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in rows:
            base, more = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                more.append([{"kind": p, "start": a, "end": b} for a, b, p in candidates(text, spans)])
            columns = [batch.column(0), pa.array(base, pa.list_(span)), pa.array(more, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "base", "candidates"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = materialise(texts.mapInArrow(read, f"doc_id long, base {SPANS}, candidates {SPANS}"), "personal-data")
    counts = found.select(F.explode("candidates.kind").alias("profile")).groupBy("profile").count().collect()
    wanted = personal_profiles({r["profile"]: r["count"] for r in counts})
    kinds = F.create_map(*[F.lit(x) for pair in VOTED.items() for x in pair])
    added = F.transform(
        F.filter("candidates", lambda c: c["kind"].isin(wanted)),
        lambda c: F.struct(kinds[F.substring(c["kind"], 1, 1)].alias("kind"), c["start"].alias("start"), c["end"].alias("end")),
    )
    return found.select("doc_id", "base", added.alias("added"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts by kind, and all spans as ``kind:start:end``.

    Spans are in the order of their kinds (those of ``KINDS``, then the others in the order of ``VOTED``), then starts.
    """
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    digest = F.sha2(written("base").cast("binary"), 256).alias("base_sha256")
    kinds = F.array(*[F.lit(k) for k in dict.fromkeys([*KINDS, *VOTED.values()])])
    placed = F.transform(F.concat("base", "added"), lambda s: F.struct(F.array_position(kinds, s["kind"]), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", *counts, digest, written(F.sort_array(placed)).alias("spans"))
