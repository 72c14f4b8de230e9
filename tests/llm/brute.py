"""Plain single-machine versions of what the corpus queries return, for comparison."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from solarframe.llm.personal_data import passes_luhn

BLANK = "[^\x20\x09-\x0d]+"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def deduplicated_lines(docs):
    key = lambda line: lower(line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    owners = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            owners[key(line)].add(i)
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(owners[key(x)]) == i]
        yield i, len(lines), len(lines) - len(kept), sha("\n".join(kept))


def contaminated_documents(docs, items):
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))
    windows = defaultdict(set)
    for item, text in items:
        found = words(text)
        width = min(10, len(found))
        for i in range(len(found) - width + 1 if found else 0):
            windows[tuple(found[i : i + width])].add(str(item))
    widths = {len(w) for w in windows}
    for i, text in docs:
        found, hit, names = words(text), set(), set()
        for width in widths:
            for at in range(len(found) - width + 1):
                if own := windows.get(tuple(found[at : at + width])):
                    hit |= set(range(at, at + width))
                    names |= own
        yield i, len(found), len(hit), len(names), sha(",".join(sorted(names))), bool(hit)


def near_duplicate_documents(docs, width=3, percent=90):
    sets = {}
    for i, text in docs:
        found = re.findall(BLANK, lower(text or ""))
        size = min(width, len(found))
        sets[i] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set()
    holders = defaultdict(list)
    for i, own in sets.items():
        for shingle in own:
            holders[shingle].append(i)
    pairs = {p for own in holders.values() for p in combinations(sorted(own), 2)}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = components(sets, links)
    for i in sets:
        yield i, len(sets[i]), found[i]


def near_duplicate_embeddings(rows, least=0.98):
    sound = {}
    for i, vector, label in rows:
        v = np.array([np.nan] if vector is None else vector, float)
        if label is not None and label == label and np.isfinite(v).all() and v.any():
            sound[i] = v / np.linalg.norm(v), label
    links = [
        (a, b)
        for a, b in combinations(sorted(sound), 2)
        if sound[a][1] == sound[b][1] and len(sound[a][0]) == len(sound[b][0]) and sound[a][0] @ sound[b][0] >= least
    ]
    found = components([r[0] for r in rows], links)
    for i, _, _ in rows:
        yield i, sum(i in link for link in links), found[i], found[i] == i


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def personal_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PERSONAL.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((m.start(), rank, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def personal_data_report(docs):
    for i, text in docs:
        spans = personal_spans(text)
        counts = [sum(kind == k for _, _, k in spans) for kind in PERSONAL]
        yield i, *counts, sha(",".join(f"{k}:{a}:{b}" for a, b, k in spans))


def pieces(docs, tokenizer, capacity=4096):
    for i, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            own = ids[start : start + capacity]
            yield i, piece, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())


def best_fit(lengths, capacity):
    """What remains free in each sequence, one piece at a time."""
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = [(f, k) for k, f in enumerate(free) if f >= length]
        if fitting:
            free[min(fitting)[1]] -= length
        else:
            free.append(capacity - length)
    return sorted(free)


def base_scores(docs):
    """Counts and add-0.1 word scores, learned from documents whose checksum doesn't end in 0."""
    tokens = {i: re.findall(BLANK, lower(text or "")) + [" "] for i, text in docs}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(t for i, own in tokens.items() if i not in held_out for t in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        score = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        yield i, i in held_out, len(own), sum(t in counts for t in own), total, score


def archived_pages(pages):
    """Rows of pages with different ids."""
    last = {}
    for i, html in pages:
        last[html or ""] = max(i, last.get(html or "", i))
    for i, html in pages:
        data, original = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        yield i, len(data), digest, *(("response", None) if original == i else ("revisit", original))


def source_divergence(docs, least_docs=10, top=10):
    terms = "[^\x00-\x40\x5b-\x60\x7b-\x7f]+"
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        found = re.findall(terms, lower(text or ""))
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    for lang, n_docs in holders.items():
        kept = [t for t, n in n_docs.items() if n >= least_docs]
        groups = {source: c for (group, source), c in counts.items() if group == lang}
        whole = sum(groups.values(), Counter())

        def profile(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        profiles, q = {s: profile(c) for s, c in groups.items()}, profile(whole)
        for source, p in profiles.items():
            pairs = [(other, sum(differ(p[t], r[t]) for t in kept)) for other, r in profiles.items() if other != source]
            above = [(t, differ(p[t], q[t])) for t in kept if groups[source][t] and p[t] > q[t]]
            for part, items, least in (("pair", pairs, None), ("term", above, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                yield from ((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items[:least]))


def ranked_documents(docs, items, k=10):
    terms = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower(text or ""))
    found = {i: Counter(terms(text)) for i, text in docs}
    found = {i: c for i, c in found.items() if c}
    n_docs, n_terms = len(found), sum(c.total() for c in found.values())
    holders = Counter(t for c in found.values() for t in c)
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
            for i, c in found.items():
                if tf := c[term]:
                    length = 25 + 75 * c.total() * n_docs // n_terms
                    scores[i] += weight * (10**9 * tf // (1000 * tf + 8 * length))
        best = sorted((-score, i) for i, score in scores.items() if score)[:k]
        yield from ((item, rank + 1, i, -score) for rank, (score, i) in enumerate(best))
