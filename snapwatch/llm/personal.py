"""Finding personal data: fixed rules, and a semi-Markov model that sees whole spans.

The rules find e-mail addresses, IP addresses, card and phone numbers in their
usual forms.  The model is a semi-Markov conditional random field over islands,
runs of neighbouring chunks that hold a digit or an ``@``.  It scores candidate
spans as a whole (digits, dots, checksum, neighbours), and dynamic programming
over spans of bounded length picks boundaries and kinds together.  Its labels for
training come from the rules, on a bounded sample.  It adds spans where the
rules find none, such as numbers with unusual separators.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwatch.llm.arrow import map_rows

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, which the look-behind tells at once.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

NOT_DIGITS = re.compile(r"[^0-9]+")


def digits_of(text: str) -> str:
    return NOT_DIGITS.sub("", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others, as on payment cards."""
    double = sum(int(x) * 2 - 9 * (x > "4") for x in digits[-2::-2])
    return (double + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str):
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from their ``@``."""
    free = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all rule matches in order; kinds may overlap one another."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def apart(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans in order without those that begin inside an earlier one."""
    out: list[tuple[int, int, int]] = []
    for span in spans:
        if not out or span[0] >= out[-1][2]:
            out.append(span)
    return out


#: From a digit or an @ on, with further chunks that hold one near their start.
ISLAND = re.compile(r"[0-9@]\S*(?: \S{0,3}[0-9@]\S*)*")
PART = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")

#: Parts that an entity may have; the longest phone numbers and addresses have about fifteen.
LONGEST = 20


def features(text: str, before: str, after: str) -> list[float]:
    """What a whole candidate span looks like."""
    digits = digits_of(text)
    n = len(digits)
    letters = any(x.isalpha() for x in text)
    at, dots, marks = text.count("@"), text.count("."), sum(not x.isalnum() for x in text)
    parts = text.split(".")
    quad = len(parts) == 4 and all(p.isascii() and p.isdigit() for p in parts)
    mail = at == 1 and 0 < text.index("@") < len(text) - 1
    edge = text[-1].isalnum()
    return [
        1.0, at == 1, mail and "." in text.split("@")[1], mail and " " in text, quad,
        quad and all(len(p) <= 3 and int(p) <= 255 for p in parts), not letters and n < 9, not letters and 9 <= n <= 11,
        not letters and 12 <= n <= 15, not letters and n == 16, not letters and 17 <= n <= 19, n > 19,
        not letters and not at and 12 <= n <= 19 and luhn(digits), text[0] == "+", letters, letters and not at,
        dots == 3, marks > 6, edge, text[0].isalnum(), before.isalnum(), after.isalnum(), before in ".-+@_", after in "-@_",
        text[0] == "+" and 9 <= n <= 15 and not letters, min(len(text), 40) / 20,
    ]


def candidates(island: str, before: str = " ", after: str = " "):
    """Part boundaries of an island, the candidate spans as pairs of boundaries, and their features."""
    cuts = [m.start() for m in PART.finditer(island)] + [len(island)]
    padded = before + island + after
    spans, rows = [], []
    for i in range(len(cuts) - 1):
        if not (island[cuts[i]].isalnum() or island[cuts[i]] in "+("):
            continue
        for j in range(i + 1, min(i + LONGEST, len(cuts) - 1) + 1):
            text = island[cuts[i]:cuts[j]]
            if text[-1].isalnum() and len(text) > 6 and ("@" in text or any("0" <= x <= "9" for x in text)):
                spans.append((i, j))
                rows.append(features(text, padded[cuts[i]], padded[cuts[j] + 1]))
    return cuts, spans, np.array(rows, float)


def _log_add(a: float, b: float) -> float:
    return float(np.logaddexp(a, b))


def gradient(n: int, spans, rows: np.ndarray, gold: set, weights: np.ndarray) -> np.ndarray:
    """Gradient of the log likelihood of the gold spans: their features less the expected ones."""
    scores = rows @ weights
    total = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = [0.0] + [-np.inf] * n, [-np.inf] * n + [0.0]
    ends: dict[int, list[int]] = {}
    starts: dict[int, list[int]] = {}
    for k, (i, j) in enumerate(spans):
        ends.setdefault(j, []).append(k)
        starts.setdefault(i, []).append(k)
    for j in range(1, n + 1):
        ahead[j] = ahead[j - 1]
        for k in ends.get(j, ()):
            ahead[j] = _log_add(ahead[j], ahead[spans[k][0]] + total[k])
    for i in range(n - 1, -1, -1):
        behind[i] = behind[i + 1]
        for k in starts.get(i, ()):
            behind[i] = _log_add(behind[i], behind[spans[k][1]] + total[k])
    expected = np.exp(np.array([[ahead[i] + behind[j]] for i, j in spans]) + scores - ahead[n])
    truth = np.array([[(i, j, kind) in gold for kind in range(len(KINDS))] for i, j in spans], float)
    return rows.T @ (truth - expected)


def best_spans(n: int, spans, scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The non-overlapping (start, end, kind) with the highest total score; parts outside score 0."""
    kinds, tops = scores.argmax(1), scores.max(1)
    ends: dict[int, list[int]] = {}
    for k, (_, j) in enumerate(spans):
        if tops[k] > 0:
            ends.setdefault(j, []).append(k)
    best, back = [0.0] * (n + 1), [None] * (n + 1)
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        for k in ends.get(j, ()):
            if best[spans[k][0]] + tops[k] > best[j]:
                best[j], back[j] = best[spans[k][0]] + tops[k], k
    out, j = [], n
    while j:
        if back[j] is None:
            j -= 1
        else:
            out.append((*spans[back[j]], int(kinds[back[j]])))
            j = spans[back[j]][0]
    return out[::-1]


def islands(text: str):
    """(start, island, character before, character after); an island begins with its first chunk, up to 64 back."""
    for m in ISLAND.finditer(text):
        a, b = m.span()
        least = max(0, a - 64)
        while a > least and not text[a - 1].isspace():
            a -= 1
        yield a, text[a:b], text[a - 1:a] or " ", text[b:b + 1] or " "


def fit(examples: list[str], rounds: int = 6, rate: float = 0.3) -> np.ndarray:
    """Weights by feature and kind from texts whose labels are the rules' spans."""
    data = []
    for text in examples:
        cuts, spans, rows = candidates(text)
        at = {c: i for i, c in enumerate(cuts)}
        gold = {(at[a], at[b], kind) for a, kind, b in apart(rule_spans(text)) if a in at and b in at}
        if spans:
            data.append((len(cuts) - 1, spans, rows, gold & {(i, j, k) for i, j in spans for k in range(len(KINDS))}))
    width = len(features("0", " ", " "))
    weights, seen = np.zeros((width, len(KINDS))), np.full((width, len(KINDS)), 1e-3)
    for _ in range(rounds):
        for item in data:
            step = gradient(*item, weights) - 1e-3 * weights
            seen += step * step
            weights += rate * step / np.sqrt(seen)
    return weights


def train(texts: DataFrame, text: str = "text", key: str = "doc_id", sample: int = 2000, longest: int = 200) -> np.ndarray:
    """Fit the model on islands from about ``sample`` texts that hold digits, picked by a hash of their id.

    At most ``sample`` islands of at most ``longest`` characters reach the driver.
    """
    holding = texts.where(F.col(text).rlike("[0-9]{2}|@"))
    share = min(1.0, sample / max(1, holding.count()))
    picked = holding.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20))).select(text)
    found = map_rows(picked, lambda: lambda body: ((x,) for _, x, _, _ in islands(body) if 6 < len(x) <= longest), "island string")
    return fit(sorted(r["island"] for r in found.distinct().orderBy(F.xxhash64("island")).limit(sample).collect()))


def find_personal(texts: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All spans per text: (key, spans), an array of (kind, start, end, base) in order.

    Positions count code points, ends are exclusive.  ``base`` marks the rules'
    spans, which all stay; the model adds only spans that overlap none of them.
    Null and empty texts have none.  Repeated rows are searched once each; other
    columns are ignored.
    """
    def make():
        known: dict[tuple, list] = {}

        def model(island, before, after):
            if (island, before, after) not in known:
                if len(known) > 50_000:
                    known.clear()
                cuts, spans, rows = candidates(island, before, after)
                known[island, before, after] = [(cuts[i], k, cuts[j]) for i, j, k in best_spans(
                    len(cuts) - 1, spans, rows @ weights)] if spans else []
            return known[island, before, after]

        def search(ident, body):
            body = body or ""
            base = rule_spans(body)
            taken = [(a, b) for a, _, b in base]
            more = [(a + i, kind, a + j) for a, island, before, after in islands(body) if len(island) > 6
                    for i, kind, j in model(island, before, after)]
            if taken:
                starts = np.array([a for a, _ in taken])
                furthest = np.maximum.accumulate([b for _, b in taken])
                at = np.searchsorted(starts, [x[2] for x in more])
                more = [x for x, i in zip(more, at.tolist(), strict=True) if not i or furthest[i - 1] <= x[0]]
            spans = sorted([(*x, True) for x in base] + [(*x, False) for x in more])
            yield ident, [{"kind": KINDS[k], "start": a, "end": b, "base": own} for a, k, b, own in spans]

        return search

    kind = texts.schema[key].dataType.simpleString()
    return map_rows(texts.select(key, text), make,
                    f"{key} {kind}, spans array<struct<kind: string, start: int, end: int, base: boolean>>")
