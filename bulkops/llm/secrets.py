"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

The field labels tokens as the beginning of a secret, its inside, or outside. Plain words and
short tokens are always outside unless a word such as "key" or "bearer" stands before them, so a text falls apart at them into short chains, and
decoding each chain with Viterbi gives the same labels as decoding the whole text. Tokens are
judged by their shape, the words around them and what kind of file they stand in.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Kinds of spans in the order they are listed in when they start together.
KINDS = ("assign", "access", "hex", "tagged")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Tokens this long can be part of a secret when they hold something other than letters, or a
#: capital after another letter.
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{8,}")
_ODD_CASE = re.compile(r"[A-Za-z][A-Z]")
#: After a word that names a key any token of four characters or more can be. Each word is read
#: once, from its start, however long it is.
_NEXT_TOKEN = re.compile(r"(?<![A-Za-z_])([A-Za-z_]++)[^A-Za-z0-9+/_-]{1,8}(?=([A-Za-z0-9+/_-]{4,}))")
_WORD_BEFORE = re.compile(r"([A-Za-z_]+)[^A-Za-z]*$")
_KEYED = re.compile(r"key|pass|pwd|secret|token|auth|credential|bearer", re.I | re.A)
BEGIN, INSIDE, OUTSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """The fixed patterns' spans as (start, kind, end), leftmost and non-overlapping per kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Tokens that may be secrets, together while only a dot or the like stands between them."""
    chain: list[tuple[int, int]] = []
    spans = {m.span() for m in _TOKEN.finditer(text) if not m[0].isalpha() or _ODD_CASE.search(m[0])}
    spans.update(m.span(2) for m in _NEXT_TOKEN.finditer(text) if _KEYED.search(m[1]))
    for start, end in sorted(spans):
        if chain and not (start - chain[-1][1] == 1 and text[chain[-1][1]] in ".:~"):
            yield chain
            chain = []
        chain.append((start, end))
    if chain:
        yield chain


def features(text: str, chain: list[tuple[int, int]], file: list[str]) -> list[list[str]]:
    """Names of the features of each token of a chain."""
    out = []
    for start, end in chain:
        token, before = text[start:end], text[max(0, start - 40) : start]
        digits, upper, lower = (sum(map(f, token)) for f in (str.isdigit, str.isupper, str.islower))
        changes = sum(a.isdigit() != b.isdigit() or a.isupper() != b.isupper() for a, b in zip(token, token[1:]))
        word = _WORD_BEFORE.search(before)
        keyed = bool(word and _KEYED.search(word[1]))
        is_set = before.rstrip(' "\'')[-1:] in ("=", ":")
        kinds = "".join(k for k, n in (("d", digits), ("u", upper), ("l", lower)) if n)
        out.append([
            "bias",
            f"kinds {kinds}",
            f"length {min(len(token) // 8, 5)}",
            f"changes {min(5, 10 * changes // len(token))} {kinds}",
            f"split {len(re.findall('[-_/+]', token)) > 1}",
            f"keyed {keyed}",
            f"set {is_set}",
            f"place {keyed} {is_set} {kinds}",
            f"quoted {text[end : end + 1] in ('', chr(34), chr(39), ' ', chr(10))}",
            *file,
        ])
    return out


def file_features(text: str) -> list[str]:
    """What kind of file a text is, from its whole length: settings or prose."""
    return [f"settings {8 * (text.count('=') + text.count(':')) > text.count(' ')}"]


class SecretTagger:
    """A linear-chain conditional random field over three labels."""

    def __init__(self, examples: list[tuple[list[list[str]], list[int]]], rounds: int = 80, rate: float = 0.3, decay: float = 0.002):
        self.index = {f: i for i, f in enumerate(sorted({f for x, _ in examples for t in x for f in t}))}
        self.weights, self.moves = np.zeros((len(self.index), 3)), np.zeros((4, 3))  # row 3: before the first token
        self.allowed = np.zeros((4, 3))
        self.allowed[[OUTSIDE, 3], INSIDE] = -1e9  # inside only follows a beginning or an inside
        coded = [([[self.index[f] for f in t] for t in x], y) for x, y in examples]
        scale = [np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)]
        for _ in range(rounds):
            slope = [-decay * len(coded) * self.weights, -decay * len(coded) * self.moves]
            for x, y in coded:
                self._add_slope(x, y, slope)
            for k, values in enumerate((self.weights, self.moves)):
                scale[k] += slope[k] ** 2
                values += rate * slope[k] / np.sqrt(scale[k])

    def _add_slope(self, x: list[list[int]], y: list[int], slope: list[np.ndarray]) -> None:
        """Observed minus expected feature counts, by the forward-backward algorithm."""
        local, moves = np.array([self.weights[t].sum(0) for t in x]), self.moves + self.allowed
        forward, backward = [moves[3] + local[0]], [np.zeros(3)]
        for row in local[1:]:
            forward.append(np.logaddexp.reduce(forward[-1][:, None] + moves[:3], axis=0) + row)
        for row in local[:0:-1]:
            backward.insert(0, np.logaddexp.reduce(moves[:3] + row + backward[0], axis=1))
        total = np.logaddexp.reduce(forward[-1])
        before = 3
        for i, t in enumerate(x):
            chance = np.exp(forward[i] + backward[i] - total)
            for f in t:
                slope[0][f, y[i]] += 1
                slope[0][f] -= chance
            slope[1][before, y[i]] += 1
            if i:
                slope[1][:3] -= np.exp(forward[i - 1][:, None] + moves[:3] + local[i] + backward[i] - total)
            else:
                slope[1][3] -= chance
            before = y[i]

    def labels(self, x: list[list[str]]) -> list[int]:
        """The most likely labels of a chain (Viterbi)."""
        moves, best, back = self.moves + self.allowed, None, []
        for t in x:
            local = self.weights[[self.index[f] for f in t if f in self.index]].sum(0)
            if best is None:
                best = moves[3] + local
            else:
                paths = best[:, None] + moves[:3]
                back.append(paths.argmax(0))
                best = paths.max(0) + local
        out = [int(best.argmax())]
        for step in reversed(back):
            out.append(int(step[out[-1]]))
        return out[::-1]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Tagged secrets as (start, kind, end)."""
        out: list[tuple[int, int, int]] = []
        file = None
        for chain in chains(text):
            file = file or file_features(text)
            for (start, end), label in zip(chain, self.labels(features(text, chain, file))):
                if label == BEGIN:
                    out.append((start, 3, end))
                elif label == INSIDE:
                    out[-1] = (out[-1][0], 3, end)
        return out


def made_up_examples(count: int = 800, seed: int = 7) -> list[tuple[list[list[str]], list[int]]]:
    """Labelled chains from made-up lines: random credentials, and ordinary words, names and numbers."""
    draw = random.Random(seed)
    letters = {"hex": "0123456789abcdef", "mixed": string.ascii_letters + string.digits, "upper": string.ascii_uppercase + string.digits, "letters": string.ascii_letters}
    words = "holder business reset policy number system reading against between because government important different".split()
    name = lambda: "".join(draw.choice(words).title() for _ in range(draw.randint(2, 3)))
    some = lambda kind, low, high: "".join(draw.choice(letters[kind]) for _ in range(draw.randint(low, high)))
    number = lambda n: "".join(draw.choice(string.digits) for _ in range(n))
    secret = [
        lambda: f'{draw.choice(["api_key", "auth_token", "client_secret", "password", "access_key"])} = "{{}}"',
        lambda: f'{draw.choice(["Bearer", "pwd:", "credential", "passwd="])} {{}}',
        lambda: "and then {} of the",
    ]
    plain = [
        lambda: f"call +1 (555) {number(3)}-{number(4)} {number(8)} now",
        lambda: f"on {number(4)}-{number(2)}-{number(2)} it was",
        lambda: f"see chapter_{number(2)} and section-{number(3)}",
        lambda: f"id: {number(draw.randint(8, 16))}",
        lambda: f"http://example.com/articles/{number(5)}/the-long-title",
        lambda: f"the well-known and so-called over-the-top part",
        lambda: f"mail name.{number(2)}@mail{number(1)}server.example",
        lambda: f"the {draw.choice(['key', 'password', 'token', 'secret', 'author', 'monkey', 'passage', 'bearer'])}{draw.choice([' ', ', ', '. '])}{draw.choice(words)} of it",
        lambda: f"the {draw.choice(['key', 'secret', 'author', 'passage'])}: {draw.choice(words)} and more",
        lambda: f"THE {draw.choice(words).upper()} {draw.choice(words).upper()} PART",
        lambda: f"see {name()} and get{name()} there",
    ]
    out = []
    while len(out) < count:
        hidden = ""
        if draw.random() < 0.5:
            form = draw.choice(secret)
            # Among plain words only a long token stands out.
            hidden = some(draw.choice(sorted(letters)), 16 if form is secret[-1] else draw.choice([7, 16]), 44)
            if draw.random() < 0.2:
                hidden += "." + some("mixed", 12, 40) + "." + some("mixed", 12, 40)
            line = form().format(hidden)
        else:
            line = draw.choice(plain)()
        if draw.random() < 0.5:
            line = "it is in the text of that day " * 3 + line
        at = line.find(hidden) if hidden else len(line)
        for chain in chains(line):
            inside = [at <= s < at + len(hidden) for s, _ in chain]
            labels = [OUTSIDE if not x else BEGIN if not i or not inside[i - 1] else INSIDE for i, x in enumerate(inside)]
            out.append((features(line, chain, file_features(line)), labels))
    return out


def find_secrets(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tagger: SecretTagger | None = None) -> DataFrame:
    """One row per document with the spans of its secrets, by start and then by kind.

    Null and empty texts have none; repeated rows give repeated results.

    Columns: id, spans (array of kind, start, end in code points, end exclusive).
    """
    shared = spark.sparkContext.broadcast(tagger or SecretTagger(made_up_examples()))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = sorted(pattern_spans(text) + shared.value.spans(text))
                found.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], names=["id", "spans"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(scan, "id long, spans array<struct<kind: string, start: long, end: long>>")
