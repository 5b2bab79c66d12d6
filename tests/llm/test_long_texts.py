"""Very long and repetitive texts, made up for the test, take time in proportion to their length."""

import time

import numpy as np
import pytest

from bulkops.llm.decontamination import PassageIndex
from bulkops.llm.secrets import SecretTagger, made_up_examples, pattern_spans
from bulkops.llm.warc import salvage

RECORD = b"WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


@pytest.fixture(autouse=True)
def within_seconds():
    start = time.monotonic()
    yield
    assert time.monotonic() - start < 30


def test_one_repeated_character():
    words = "the answer to this question is found in the second table "
    item = words + "-" * 200 + words[::-1] + "-" * 200
    index = PassageIndex([(1, item), (2, "-" * 20), (3, words)])

    def search(*texts):
        data = [t.encode() for t in texts]
        return index.search(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))

    line = "-" * 500_000
    edited = item[:20] + "x" + item[21:]
    assert search(line + line, line + item + line, edited, "-" * 19) == [{2: 0}, {1: 0, 2: 0, 3: 0}, {1: 1, 2: 0, 3: 1}, {}]


def test_one_long_word():
    tagger = SecretTagger(made_up_examples(100))
    word = "secret" * 170_000
    assert tagger.spans(word) == [] and pattern_spans(word) == []


@pytest.mark.parametrize("line", [b"WARC/1.1\r\n", b"a: WARC/1.1\r\n", b"WARC/1.1\r\n\r\n"])
def test_version_lines_without_records(line):
    false = line * 80_000
    found = list(salvage(false + b"\r\n" + RECORD))
    assert [(r[2], r[4]) for r in found] == [("quarantined", None), ("ok", b"abc")]
    assert sum(r[1] for r in found) == len(false) + 2 + len(RECORD)
