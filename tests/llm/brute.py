"""Plain versions of the corpus operators over a few rows, for comparison.

Each takes rows (doc_id, text, ...) with unique ids as a dict of id to text.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns of the documents that tests make up.
SCHEMA = "doc_id long, text string, lang string, source string, size long, `odd.name` string, rank int"


def words(text):
    return WORD.findall(text or "")


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def token_files(texts, encode, end=1):
    found, start = {}, 0
    for name in sorted(texts):
        ids = [*encode(texts[name] or ""), end]
        found[name] = start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    return found


def simhash(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    own = words(lower)
    shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius=2):
    """The smallest id that each id reaches over fingerprints within ``radius`` bits."""
    root = {name: name for name in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if (prints[a] ^ prints[b]).bit_count() <= radius and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {name: low if r == high else r for name, r in root.items()}
    return root


def repeats(texts, window=20):
    """(words, words removed, words kept) by id."""
    seen, found = set(), {}
    for name in sorted(texts):
        own, gone = words(texts[name]), set()
        for i in range(len(own) - window + 1):
            key = tuple(own[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        found[name] = len(own), len(gone), [w for i, w in enumerate(own) if i not in gone]
    return found


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Words for each source, by giving out again what goes beyond a limit."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        unit = (total - sum(fixed.values())) / max(sum(weight[s] for s in free), 1)
        over = [s for s in free if unit * weight[s] > most * sizes[s]]
        if not over:
            return fixed | {s: unit * weight[s] for s in free}
        fixed |= {s: most * sizes[s] for s in over}


def edited(texts):
    """Each text with its second half replaced by the beginning of the next one's."""
    order, found = sorted(texts, reverse=True), {}
    for i, name in enumerate(order):
        own, following = texts[name] or "", texts[order[(i + 1) % len(order)]] or ""
        half = len(own) // 2
        found[name] = own[:len(own) - half] + following[:half]
    return found


def quality(text):
    """Words, their characters, symbols, repeated lines, words in repeated windows."""
    own, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(again))


def _lower(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]


class Bigrams:
    """Interpolated modified Kneser-Ney over dictionaries."""

    def __init__(self, texts, discounts):
        texts = [[*_lower(t), "\n"] for t in texts]
        self.count = Counter(w for t in texts for w in t)
        self.pairs = Counter(p for t in texts for p in zip(["\n", *t], t))
        self.before = Counter(b for _, b in self.pairs)
        ones = lambda counts: [sum(c == n for c in counts.values()) for n in (1, 2, 3, 4)]
        self.double, self.single = discounts(*ones(self.pairs)), discounts(*ones(self.before))

    def alone(self, w):
        left = sum(self.single[min(c, 3)] for c in self.before.values()) / len(self.pairs)
        own = self.before[w]
        return (own - self.single[min(own, 3)]) / len(self.pairs) + left / (len(self.count) + 1)

    def chance(self, a, w):
        if not self.count[a]:
            return self.alone(w)
        own = self.pairs[a, w]
        left = sum(self.double[min(c, 3)] for (x, _), c in self.pairs.items() if x == a)
        return (own - self.double[min(own, 3)] + left * self.alone(w)) / self.count[a]

    def scores(self, text):
        """Tokens, known tokens, base score, score."""
        own, total = [*_lower(text), "\n"], sum(self.count.values())
        base = sum(math.log10((self.count[w] + 0.5) / (total + 0.5 * (len(self.count) + 1))) for w in own)
        return (len(own), sum(self.count[w] > 0 for w in own), base,
                sum(math.log10(self.chance(a, w)) for a, w in zip(["\n", *own], own)))


def resampled(texts, target, percent=25, least=20, buckets=10_000, seed=7):
    """(features, weight, score, rank) by id."""
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return own, [zlib.crc32(f.encode()) % buckets for f in own + [f"{a} {b}" for a, b in zip(own, own[1:])]]

    s, t = (Counter(b for text in of for b in features(text)[1]) for of in (texts.values(), target))
    all_s, all_t, found, able = sum(s.values()) + buckets, sum(t.values()) + buckets, {}, []
    for name, text in texts.items():
        own, hashed = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in hashed]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha(f"{seed}:{name}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        found[name] = len(gains), weight, score, None
        if len(own) >= least:
            able.append((-score, name))
    for rank, (_, name) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        found[name] = *found[name][:3], rank
    return found


def repaired(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of one conversation's
    rows (turn, role, text), by trying edits in order of cost."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns, faults, seen = {r[0] for r in rows} - {None}, [], set()
    for _, role, text in rows:
        own = (text or "").strip(" \t\n\v\f\r")
        faults.append("blank" if not own else "duplicate" if (role, text) in seen else "" if own[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [(role or " ")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    sound, best = re.compile(r"(s?(ua)+)?"), None
    stack = [(0, 0, "", ())]
    while stack:
        cost, at, audit, out = stack.pop()
        roles = "".join(role[0] for role, _ in out)
        if best and (cost, audit) > best[:2] or not any(sound.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        if at == len(rows):
            if sound.fullmatch(roles):
                best = min(best or (math.inf,), (cost, audit, out))
        else:
            _, role, text = rows[at]
            stack.append((cost + 3, at + 1, audit + "D", out))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + (faults[at] == "truncated")
                stack += [(more + 2, at + 1, audit + "R", (*out, (name, text))) for name in ("user", "assistant")]
                if initials[at] in "sua":
                    stack.append((more, at + 1, audit + "K", (*out, (role, text))))
        if cost < 3 * len(rows):  # deleting everything is enough
            stack += [(cost + 2, at, audit + "I", (*out, (name, ""))) for name in ("user", "assistant")]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    count = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *count, illegal, best[0], best[1], sha("\n".join(f"{role}:{text}" for role, text in best[2])))
