"""Language, benchmark passages, licences, pieces and secrets on small made-up texts."""

import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from bulkops.llm.decontamination import drop_contaminated, passages_in
from bulkops.llm.language import fit_context_trees, keep_languages, language_of
from bulkops.llm.license_texts import TEXTS
from bulkops.llm.licenses import WORD, find_licenses
from bulkops.llm.pieces import PieceTransducer, decoder, encode_documents
from bulkops.llm.queries import document_licenses, language_of_documents
from bulkops.llm.secrets import SecretTagger, find_secrets, made_up_examples

ENGLISH = "the cat sat on the mat and then it went to the house of the king with the others "
GERMAN = "der hund und die katze sind nicht in dem haus das ich mit den anderen gesehen habe "


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as found", "1 as score")


def test_language_of_odd_texts(spark):
    trees = fit_context_trees({"en": [ENGLISH.encode()] * 3, "de": [GERMAN.encode()] * 3})
    texts = ["The house of the cat", "das haus und der hund", None, "", "123 !?", "THE KING AND THE CAT", ENGLISH * 20_000, "\u4e2d\u6587\u4e2d\u6587"]
    table = docs(spark, texts)
    found = [r[0] for r in table.select(language_of(spark, trees)(table["text"])).collect()]
    assert [r.lang for r in found[:7]] == ["en", "de", "und", "und", "und", "en", "en"]
    assert all(0 <= r.score <= 1 for r in found)
    kept = keep_languages(spark, table, trees)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {0, 1, 5, 6}


def test_code_lengths_do_not_depend_on_neighbouring_texts():
    trees = fit_context_trees({"en": [ENGLISH.encode()], "de": [GERMAN.encode()]})
    parts = [b"the cat", b"", b"x", b"das haus"]
    bounds = np.cumsum([0, *map(len, parts)])
    together = trees.code_bits(np.frombuffer(b"".join(parts), np.uint8), bounds)
    alone = [trees.code_bits(np.frombuffer(p, np.uint8), np.array([0, len(p)]))[0] for p in parts]
    assert np.allclose(together, alone, atol=1e-4)


def test_code_lengths_are_probabilities():
    """Over all 256 next bytes, the chances that the escapes leave add up to at most 1."""
    trees = fit_context_trees({"en": [ENGLISH.encode()]})
    size = lambda t: trees.code_bits(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0, 0]
    folded = set(range(256)) - set(range(65, 91)) - set(range(49, 58)) - set(range(9, 14))
    for before in (b"the", b"he ", b"zzz"):
        assert sum(2 ** (size(before) - size(before + bytes([b]))) for b in folded) <= 1.001


def test_no_languages_learnt(spark):
    table = docs(spark, ["text", None])
    assert {r[0].lang for r in table.select(language_of(spark, fit_context_trees({}))(table["text"])).collect()} == {"und"}


def test_held_out_accuracy(spark, medium_dir):
    labels = spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).select("doc_id", "lang")
    found = language_of_documents(spark, medium_dir).join(labels, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count() > 0


def test_passages_with_edits(spark):
    draw = random.Random(5)
    text = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8))) for _ in range(n))
    passage, other = text(40), text(40)
    edited = passage[:50] + "x" + passage[52:120] + passage[121:]
    texts = [
        text(30) + " " + passage + " " + text(30), passage.upper().replace(" ", "\n"), text(9) + edited, passage[: len(passage) // 2],
        other, None, "", text(20_000) + passage, passage + " " + passage, " ".join(passage.split()[:12]) + text(90),
    ]
    items = spark.createDataFrame([(7, passage), (7, passage), (8, None), (9, "short"), (10, text(30))], "item_id long, text string")
    table = docs(spark, texts)
    found = [[(x.item_id, x.edits) for x in r[0]] for r in table.select(passages_in(spark, items)(table["text"])).collect()]
    edits = found[2].pop()
    assert edits[0] == 7 and 1 <= edits[1] <= 3
    assert found == [[(7, 0)], [(7, 0)], [], [], [], [], [], [(7, 0)], [(7, 0)], []]
    assert {r.doc_id for r in drop_contaminated(spark, table, items).collect()} == {3, 4, 5, 6, 9}
    assert drop_contaminated(spark, table, items.limit(0)).count() == len(texts)


def test_passages_are_found_in_capitals_with_accents(spark):
    passage = "Éai éonleeau pour an éonqueê aivi, éenaitreoiaux éoiré anvitre èenreré èéèquepaè."
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    table = docs(spark, ["avant " + passage.upper() + " après", passage.lower(), passage[:30]])
    found = [[tuple(x) for x in r[0]] for r in table.select(passages_in(spark, items)(table["text"])).collect()]
    assert found == [[(1, 0)], [(1, 0)], []]


def test_license_places_match_brute_force(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    for row in document_licenses(spark, small_dir).collect():
        words = re.findall(WORD, "".join(c.lower() if c.isascii() else c for c in texts[row.doc_id] or ""))
        places = [(i, k) for k, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted({k for _, k in places})))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_licenses_of_odd_texts(spark):
    texts = [
        None, "", "Released under the MIT License. Under the MIT license", "cc-by-nc", "license license license", "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Licensed under the GNU General Public License, version 3", "MIT", "word " * 50_000 + "apache license version 2",
    ]
    found = {r.id: r for r in find_licenses(docs(spark, texts)).collect()}
    assert [list(found[i].phrase_starts) for i in range(9)] == [[], [], [1, 5], [0], [], [], [], [], [50_000]]
    assert [list(found[i].notice_labels) for i in (2, 5, 6, 7)] == [["mit"], ["mit"], ["gpl-3"], []]
    assert find_licenses(docs(spark, ["x"]).limit(0)).collect() == []


def test_whole_license_texts_with_changed_words(spark):
    """Every template is found with words put in and left out, and not when its words are shuffled."""
    draw = random.Random(2)
    texts = []
    for _, text, key in TEXTS:
        words, phrase = re.findall(WORD, text.lower()), key.split()
        at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        put_in = words[:at] + ["indeed", "so"] + words[at : at + len(phrase)] + ["however"] + words[at + len(phrase) + 2 :]
        mixed = draw.sample(words, len(words))
        texts += ["some code " * 40 + text, " ".join(put_in), " ".join(mixed[:60] + phrase + ["x"] * 300 + mixed[60:])]
    found = {r.id: r for r in find_licenses(docs(spark, texts)).collect()}
    for i, (label, *_) in enumerate(TEXTS):
        assert label in found[3 * i].notice_labels and label in found[3 * i + 1].notice_labels, label
        assert found[3 * i].score == 1
    assert sum(len(found[3 * i + 2].notice_labels) for i in range(len(TEXTS))) <= 2


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_pieces_equal_the_libraries_own(spark, model, small_dir):
    reference, transducer = SentencePieceProcessor(model_proto=model), PieceTransducer(model)
    texts = [r.text or "" for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("text").collect()]
    draw = random.Random(1)
    texts += ["".join(draw.choice("ab eé\n\t▁中😀<s>x0x0A.,") for _ in range(draw.randint(0, 60))) for _ in range(500)] + ["a" * 3000, "<s>", "\x00"]
    for text in texts:
        ids = transducer.encode(text)
        assert ids.tolist() == reference.encode(text)
        assert transducer.decode(ids) == text.replace("▁", " ")


def test_piece_columns(spark, model):
    rows = encode_documents(spark, docs(spark, [None, "", " a b ", "a▁b"]), model)
    expected = [(0, None), (0, True), (len(PieceTransducer(model).encode(" a b ")), True), (len(PieceTransducer(model).encode("a b")), False)]
    assert [(r.n_pieces, r.decodes) for r in rows.orderBy("doc_id").collect()] == expected
    back = rows.select("doc_id", decoder(spark, model)(rows["piece_ids"]).alias("text")).orderBy("doc_id")
    assert [r.text for r in back.collect()] == [None, "", " a b ", "a b"]
    assert encode_documents(spark, docs(spark, ["x"]).limit(0), model).collect() == []


def test_secrets(spark):
    """The credentials here are made up for the test."""
    texts = [
        None, "", "plain words only", 'é PASSWORD: "abc" token = "abcdef"', "AKIA" + "B" * 16 + " AKIA123", "deadbeef" * 3,
        "client key: Zk3v9QmT71xLpWc8Rb2N in the file", "call 555-0199 on 2024-05-06", "ſecret=abcdefgh", "x " * 100_000 + "token=abcdefg",
    ]
    found = {r.id: [tuple(s) for s in r.spans] for r in find_secrets(spark, docs(spark, texts)).collect()}
    fixed = {i: [s for s in x if s[0] != "tagged"] for i, x in found.items()}
    assert fixed == {0: [], 1: [], 2: [], 3: [("assign", 18, 33)], 4: [("access", 0, 20)], 5: [("hex", 0, 24)], 6: [], 7: [], 8: [], 9: [("assign", 200_000, 200_013)]}
    assert ("tagged", 12, 32) in found[6] and found[7] == [] and found[2] == []


def test_credentials_of_letters_only():
    """The credentials here are made up for the test."""
    tagger = SecretTagger(made_up_examples())
    for before, secret in [("Bearer ", "AbCdEfGhIjKlMnOp"), ("the client key: ", "qWzRtLpXvBnMkJhG"), ("pwd: ", "xK9vQ2m"), ("and then ", "hQzRtLpXvBnMkJhGfDsAqWeR")]:
        assert tagger.spans(f"{before}{secret} in it") == [(len(before), 3, len(before) + len(secret))]
    for plain in ["the key business of the day", "A PASSWORD POLICY IS IMPORTANT", "see JavaScript and getElementById", "the monkey, because of this", "the secretary said nothing"]:
        assert tagger.spans(plain) == []
