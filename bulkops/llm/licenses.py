"""Licence notices in texts, found through a positional index of rare words.

Every word of the licence templates is weighed by its inverse document frequency over all texts.
A text that holds a template's mandatory phrase is looked up by the rarest of the template's words
that it has: the index gives their places in the template, and so where the notice would start in
the text. Words that agree on that start, give or take some inserted or missing words, are
counted together, and the mandatory phrase must agree with them.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.llm.common import ascii_lower, staged
from bulkops.llm.license_texts import NOTICES, PHRASES, TEXTS

#: Letters, digits and everything beyond ASCII make words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Share of the looked-up words that must stand in line for a notice to count.
NOTICE_SHARE = 0.75

#: How many of a template's rarest words in a text are looked up.
LOOKUPS = 16

#: Words that may be inserted into a notice, or missing from it, in all.
SLACK = 16


@dataclass(frozen=True)
class Template:
    label: str
    words: list[str]
    key_phrase: list[str]
    weights: dict[str, float]

    @property
    def anchor(self) -> int:
        """Place of the rarest word of the key phrase, which every notice holds."""
        first = self.key_start
        return max(range(first, first + len(self.key_phrase)), key=lambda i: (self.weights[self.words[i]], -i))

    @property
    def key_start(self) -> int:
        return next(i for i in range(len(self.words)) if self.words[i : i + len(self.key_phrase)] == self.key_phrase)

    @property
    def ranked(self) -> list[str]:
        """Its distinct words, rarest first."""
        return sorted(set(self.words), key=lambda w: (-self.weights[w], w))


def _split(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; null counts as empty."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def word_weights(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency of each licence word over all texts: one number per word."""
    known = sorted({w for _, text, *_ in [*PHRASES, *NOTICES, *TEXTS] for w in _split(text)})
    # One row per text and licence word, summed inside each task before the shuffle.
    held = docs.select(F.explode(F.array_distinct(F.filter(words_of(docs[text_col]), lambda w: w.isin(known)))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1e-6 for w in known}


def _starts(words: Column, rare: Column, template: Template) -> Column:
    """Where the template's key phrase stands in line with its rarest word, as template starts."""
    anchor, key = template.anchor, template.key_start
    phrase = F.array(*map(F.lit, template.key_phrase))
    at = F.transform(F.filter(rare, lambda h: h["word"] == template.words[anchor]), lambda h: h["place"] - anchor)
    return F.filter(at, lambda s: (s + key >= 0) & (F.slice(words, F.greatest(s + key, F.lit(0)) + 1, F.lit(len(template.key_phrase))) == phrase))


def _index(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """The positional index, one row per template: its words, rarest first, each with all its places."""
    places = lambda t, w: [i for i, x in enumerate(t.words) if x == w]
    rows = [
        {"template": n, "label": t.label, "words": t.ranked, "postings": [{"word": w, "places": places(t, w)} for w in t.ranked]}
        for n, t in enumerate(templates)
    ]
    schema = "array<struct<template int, label string, words array<string>, postings array<struct<word string, places array<int>>>>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))


def _notices(spark: SparkSession, located: DataFrame, templates: list[Template]) -> DataFrame:
    """Labels and best share of the notices in each row of ``located`` (row, keys, held)."""
    # Starts that the mandatory phrases give, and those that the looked-up words give.
    keyed = located.select("row", "held", F.explode("keys").alias("key")).select("row", "held", "key.*").where(F.size("starts") > 0)
    looked = keyed.join(F.broadcast(_index(spark, templates)), "template").withColumn(
        "top", F.slice(F.array_intersect("words", F.transform("held", lambda h: h["word"])), 1, LOOKUPS)
    )
    most = F.least(F.size("words"), F.lit(LOOKUPS)).alias("most")
    from_keys = looked.select("row", "template", "label", most, F.lit(0).alias("bit"), F.explode("starts").alias("start"))
    hits = (
        looked.select("row", "template", "label", most, "top", "postings", F.explode("held").alias("hit"))
        .withColumn("bit", F.array_position("top", F.col("hit.word")).cast("int"))
        .where("bit > 0")
        .withColumn("places", F.get(F.filter("postings", lambda p: p["word"] == F.col("hit.word")), F.lit(0))["places"])
        .select("row", "template", "label", "most", "bit", F.explode(F.transform("places", lambda p: F.col("hit.place") - p)).alias("start"))
    )
    # Overlapping windows: starts that differ by up to SLACK share one. Bit 0 is the phrase, the others are words.
    window = F.floor(F.col("start") / SLACK)
    agreed = (
        from_keys.unionByName(hits)
        .withColumn("window", F.explode(F.array(window, window + 1)))
        .groupBy("row", "template", "label", "most", "window")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("bit"))).alias("seen"))
        .where("seen & 1 = 1")
        .withColumn("share", (F.bit_count("seen") - 1) / F.col("most"))
    )
    return agreed.where(F.col("share") >= NOTICE_SHARE).groupBy("row").agg(F.array_sort(F.collect_set("label")).alias("labels"), F.max("share").alias("share"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licences it names.

    Null and empty texts have no words and no licences. Repeated rows give repeated results.

    Columns: id, n_words, phrase_starts (word numbers where a phrase of ``PHRASES`` starts),
    phrase_labels, notice_labels (sorted, distinct), score (1 for a phrase, else the share of
    looked-up words that the best notice has in line, else 0).
    """
    spark = docs.sparkSession
    weights = word_weights(docs, text_col)
    template = lambda label, text, key: Template(label, _split(text), _split(key), weights)
    phrases = [template(label, text, text) for label, text in PHRASES]
    notices = [template(*n) for n in [*NOTICES, *TEXTS]]
    anchors = sorted({t.words[t.anchor] for t in phrases + notices})
    indexed = sorted({w for t in notices for w in t.words})
    held = lambda known: F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(known), F.struct(i.alias("place"), w.alias("word")))), lambda h: h.isNotNull()
    )
    words, rare = F.col("words"), F.col("rare")
    none = F.array().cast("array<int>")
    # Texts without any rare licence word skip the comparisons.
    found = lambda t: F.when(F.size(rare) > 0, _starts(words, rare, t)).otherwise(none)
    keys = F.array(*[F.struct(F.lit(n).alias("template"), found(t).alias("starts")) for n, t in enumerate(notices)])
    scanned = docs.select(docs[id_col].alias("id"), words_of(docs[text_col]).alias("words")).withColumn("rare", held(anchors))
    located = scanned.select(
        "id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        *[found(t).alias(f"phrase_{i}") for i, t in enumerate(phrases)],
        F.filter(keys, lambda k: F.size(k["starts"]) > 0).alias("keys"),
    )
    named = [F.when(F.size(f"phrase_{i}") > 0, F.lit(t.label)) for i, t in enumerate(phrases)]
    located = staged(
        spark,
        located.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            "n_words",
            F.array_sort(F.concat(*[F.col(f"phrase_{i}") for i in range(len(phrases))])).alias("phrase_starts"),
            F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))).alias("phrase_labels"),
            "keys",
            F.when(F.size("keys") > 0, held(indexed)).alias("held"),
        ),
        "licenses",
    )
    noticed = _notices(spark, located, notices)
    return located.join(noticed, "row", "left").select(
        "id",
        "n_words",
        "phrase_starts",
        "phrase_labels",
        F.coalesce("labels", F.array().cast("array<string>")).alias("notice_labels"),
        F.when(F.size("phrase_starts") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
