"""Made-up documents for the tests: random words, near copies, and odd rows."""

from __future__ import annotations

import random
import re

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def prose(rng, words, vocabulary=3000):
    return " ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(words))


def changed(rng, text, share):
    return " ".join(f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split(" "))


def documents(seed=1, count=150):
    """(doc_id, text) with chains of near copies, exact copies, null, empty and very long texts."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([1, 3, 4, 12, 60, 200])) for _ in range(count)]
    for i in range(count):
        texts.append(changed(rng, texts[i % 40], rng.choice([0, 0.005, 0.02, 0.05])))
    hot = prose(rng, 120)
    texts += [changed(rng, hot, 0.008) for _ in range(count)] + [hot.upper()] * 20
    texts += [None, "", " \n\t", "one", "ONE", "one two", prose(rng, 30_000)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def smallest_reachable(vertices, links):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in vertices}
