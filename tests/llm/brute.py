"""Plain versions of the corpus operators for small inputs, written for clarity."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def contamination(documents, benchmark, size=10):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text or ""))

    windows = defaultdict(set)
    for item, text in benchmark:
        w = words(text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])].add(item)
    lengths = {len(w) for w in windows}
    for doc_id, text in documents:
        w, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        yield doc_id, len(w), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit)


def near_copies(documents, size=3, percent=90):
    sets = {}
    for doc_id, text in documents:
        w = re.findall("[^\x20\x09-\x0d]+", lowered(text or ""))
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    texts, linked = dict(documents), defaultdict(set)
    common = defaultdict(int)
    for ds in holders.values():
        for i, a in enumerate(ds):
            for b in ds[:i]:
                common[a, b] += 1
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            x, y = root(a), root(b)
            group[max(x, y)] = min(x, y)
            linked[a].add(texts[b])
            linked[b].add(texts[a])
    return [(d, len(s), root(d), len(linked[d] - {texts[d]})) for d, s in sets.items()]


def line_removal(documents, least=10):
    def key(line):
        return lowered(line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    holders = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or min(holders[key(x)]) == doc_id]
        yield doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))


def passage_removal(documents, size=50):
    split = [(doc_id, re.findall("[^\x20\x09-\x0d]+", text or "")) for doc_id, text in documents]
    first = {}
    for doc_id, w in split:
        for i in range(len(w) - size + 1):
            window = tuple(w[i : i + size])
            first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, w in split:
        gone = set()
        for i in range(len(w) - size + 1):
            if first[tuple(w[i : i + size])] < doc_id:
                gone.update(range(i, i + size))
        yield doc_id, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))


def page_records(pages, least=1000):
    largest = {}
    for page_id, html in pages:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    for page_id, html in pages:
        payload = (html or "").encode()
        keeper = largest[html or ""]
        again = len(payload) >= least and keeper != page_id
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", keeper if again else None


def personal_data(documents):
    """The fixed kinds only."""

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    for doc_id, text in documents:
        spans = {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if valid(m[0])] for k, (p, valid) in kinds.items()}
        yield doc_id, *(len(s) for s in spans.values()), sha(",".join(f"{k}:{a}:{b}" for k, s in spans.items() for a, b in s))


def text_counts(documents):
    """Words, their characters, symbols, repeated lines, words in repeated sequences, and the simple verdict."""
    for doc_id, text in documents:
        text = text or ""
        w = re.findall("[^\x20\x09-\x0d]+", text)
        places = defaultdict(list)
        for i in range(len(w) - 2):
            places[tuple(w[i : i + 3])].append(i)
        again = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        yield doc_id, len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def ranked_search(documents, items, k=50):
    def terms(text):
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")

    words = [(doc_id, Counter(lowered(t) for t in terms(text))) for doc_id, text in documents]
    words = [(doc_id, w) for doc_id, w in words if w]
    n, total = len(words), sum(sum(w.values()) for _, w in words)
    holders = Counter(t for _, w in words for t in w)
    for item, text in items:
        found = []
        for doc_id, w in words:
            m, score = 50 + (50 * sum(w.values()) * n) // total, 0
            for t in {lowered(t) for t in terms(text)} & set(w):
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * ((1_000_000_000 * w[t]) // (1000 * w[t] + 20 * m))
            if score:
                found.append((-score, doc_id is None, doc_id or 0, doc_id))
        yield from ((item, i, x[3], -x[0]) for i, x in enumerate(sorted(found)[:k], 1))


def token_alignment(documents, first, second):
    """``first`` and ``second`` turn a text into a list of (id, bytes)."""
    linked, found = {}, []
    for doc_id, text in documents:
        a, b = (first(text), second(text)) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a, b = [], []
        groups, held, i, j = [], ([], []), 0, 0
        while i < len(a) or j < len(b):
            reached = [sum(len(x) for _, x in tokens) for tokens in held]
            side = int(reached[1] < reached[0]) if i < len(a) and j < len(b) else int(i == len(a))
            held[side].append((a, b)[side][(i, j)[side]])
            i, j = i + (side == 0), j + (side == 1)
            if sum(len(x) for _, x in held[0]) == sum(len(x) for _, x in held[1]):
                groups.append(([t for t, _ in held[0]], [t for t, _ in held[1]]))
                held = ([], [])
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        found.append((doc_id, len(a), len(b), groups, links))
        for link in set(links):
            linked[link] = linked.get(link, 0) + 1
    highest = {}
    for (x, _), n in linked.items():
        highest[x] = max(n, highest.get(x, 0))
    for doc_id, n_a, n_b, groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        best = sum(linked[x, y] == highest[x] for x, y in links)
        yield doc_id, n_a, n_b, len(groups), len(links), best, sum(linked[x] for x in links), sha(text) if groups else ""
