"""Plain Python versions of the corpus operators, for comparing results on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    found = words((text or "").translate(LOWER))
    if len(found) < width:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)}


def near_duplicates(docs: list[tuple], width: int, percent: int) -> dict[int, tuple]:
    """``doc_id -> (n_shingles, component_id, kept)``."""
    sets = {i: shingles(text, width) for i, text in docs}
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    order = sorted(sets, key=lambda i: len(sets[i]))
    for n, a in enumerate(order):
        for b in order[n + 1:]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def without_repeated_lines(docs: list[tuple], min_docs: int = 3, min_chars: int = 20) -> dict[int, tuple]:
    """``doc_id -> (n_lines, n_dropped, text)``."""
    def key(line: str) -> str:
        return line.strip(SPACE).translate(LOWER)

    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def without_repeated_passages(docs: list[tuple], length: int) -> dict[int, tuple]:
    """``doc_id -> (n_words, n_removed, text)``."""
    first: dict[tuple, int] = {}
    split = {i: words(text) for i, text in docs}
    for i in sorted(split):
        for at in range(len(split[i]) - length + 1):
            first.setdefault(tuple(split[i][at:at + length]), i)
    out = {}
    for i, found in split.items():
        keep = [True] * len(found)
        for at in range(len(found) - length + 1):
            if first[tuple(found[at:at + length])] < i:
                keep[at:at + length] = [False] * length
        left = [w for w, k in zip(found, keep) if k]
        out[i] = (len(found), len(found) - len(left), " ".join(left))
    return out


def quality(text: str | None) -> tuple:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``."""
    found = words(text)
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = Counter(x for x in (text or "").split("\n") if words(x))
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(n - 1 for n in lines.values()), len(repeated), len(found) < 20 or 100 * len(repeated) > 30 * len(found))


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], most: int) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        share = {s: most * sizes[s] if s in capped else left * weight[s] / free for s in names}
        over = {s for s in names if s not in capped and share[s] > most * sizes[s]}
        if not over:
            return share
        capped |= over


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        value = int(c) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """Spans of strict form, by kind, then start."""
    def digits(hit: str) -> str:
        return re.sub("[^0-9]", "", hit)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(x) <= 255 for x in hit.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda hit: 16 <= len(digits(hit)) <= 19 and luhn(digits(hit))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 8 <= len(digits(hit)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, pattern, valid in kinds
            for m in re.finditer(pattern, text or "") if valid(m[0])]


def prose(rng: random.Random, n: int, vocabulary: int = 4000) -> str:
    """Random words with some capitals, accents and line breaks."""
    parts = []
    for _ in range(n):
        code = rng.randrange(vocabulary)
        word = "".join(chr(97 + code // 17 ** k % 17) for k in range(4)) + ("é" if code % 11 == 0 else "")
        parts += [word.title() if rng.random() < 0.1 else word, rng.choices((" ", "\n", "  ", "\t"), (40, 4, 1, 1))[0]]
    return "".join(parts)


def edited(rng: random.Random, text: str, rate: float) -> str:
    """The text with some words replaced."""
    return re.sub(r"\S+", lambda m: f"new{rng.randrange(10**6)}" if rng.random() < rate else m[0], text)


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Made-up documents: copies, near copies at every similarity, shared lines and passages, and odd rows."""
    rng = random.Random(seed)
    texts: list[str | None] = [prose(rng, rng.choice((3, 15, 60, 250))) for _ in range(40)]
    base = prose(rng, 300)
    texts += [base] * 5 + [base.upper()] + [edited(rng, base, rate) for rate in (0.01, 0.02, 0.04, 0.05, 0.06, 0.08, 0.1, 0.3) for _ in range(4)]
    line, passage = prose(rng, 8).replace("\n", " "), prose(rng, 70)
    for i in range(12):
        texts.append("\n".join([prose(rng, 20), f"  {line if i % 2 else line.upper()}\t", prose(rng, 20), line if i == 3 else "short line"]))
        texts.append(" ".join([prose(rng, 30), " ".join(words(passage)[i:]), prose(rng, 5)]))
    texts += [None, "", " \n\t ", "one", "ONE", "\n\n\n", "日本語 の テキスト " * 30, passage * 3, "same words again " * 200,
              prose(rng, 20_000), "x" * 100_000, "a\x00b c d e"]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))
