"""Phrase mining against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from bulkops.llm import phrases


def expected(rows, least, top):
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        count[lang][tuple(words[i : i + k])] += 1
    out = []
    for lang, f in count.items():
        chosen = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in chosen.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in chosen.items()):
                continue
            score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def corpus():
    rng = random.Random(5)
    words = ["New", "york", "city", "of", "the", "été", "a b", "x", "river", "bank"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(rng.randrange(60)))
        rows.append((text + "as soon as possible the end", rng.choice(["en", "en", "fr", None])))
    return rows + [(None, "en"), ("", None), (" . , ", "de"), ("word " * 5000, "xx"), ("one rare text", "yy")]


def test_matches_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MIN_COUNT", 12)
    df = spark.createDataFrame(corpus(), "text string, lang string")
    found = sorted(tuple(r) for r in phrases.collocations(spark, df, top=40).collect())
    assert found == expected(corpus(), 12, 40)
    assert phrases.collocations(spark, df.limit(0)).count() == 0


@pytest.mark.parametrize("length", [1, 2, 4])
def test_small_bounds_change_no_count(monkeypatch, length):
    """Tables burst, subtrees leave and words are numbered anew all the time."""
    texts = [t.encode() for t, _ in corpus() if t]

    def counts():
        counter, out = phrases._Counter(length, None), Counter()
        for batch in [*counter.count("en", texts[:100]), *counter.count("en", texts[100:]), *counter.flush()]:
            for row in batch.to_pylist():
                for word, n in zip(row["words"], row["counts"], strict=True):
                    out[row["head"], word] += n
        return out

    large = counts()
    for name in ("BURST", "TRIE_ENTRIES", "VOCABULARY", "SLICE_BYTES"):
        monkeypatch.setattr(phrases, name, 9)
    assert counts() == large


def test_trie_keeps_every_count():
    rng, trie, plain = random.Random(1), phrases.HatTrie(), Counter()
    for _ in range(60_000):
        phrase = b"".join(min(int(rng.paretovariate(0.7)), 60_000).to_bytes(4, "big") for _ in range(3))
        trie.add(phrase, 2)
        plain[phrase] += 2
    assert len(trie) == len(plain)
    out = Counter()
    for run in trie.spill(len(trie) // 2):
        out.update(run)
    assert 0 < len(trie) <= len(plain) // 2
    for run in trie.spill(0):
        out.update(run)
    assert out == plain and len(trie) == 0
