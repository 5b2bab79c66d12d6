"""The corpus operators applied to whole exported tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.llm.common import staged
from bulkops.llm.decontamination import passages_in
from bulkops.llm.exact_dedup import exact_duplicates
from bulkops.llm.language import language_of, train_language_model
from bulkops.llm.licenses import find_licenses
from bulkops.llm.near_dedup import near_duplicates
from bulkops.llm.phrases import collocations
from bulkops.llm.pieces import encode_documents, read_model
from bulkops.llm.prefix_trie import ordered_turns, prefix_trie, with_shared_openings
from bulkops.llm.secrets import find_secrets
from bulkops.llm.simhash import simhash_groups
from bulkops.llm.token_rollup import TokenRollup, token_counts
from bulkops.llm.url_filter import judge_urls, labelled_urls, train_url_model
from bulkops.llm.warc import read_archives, write_archives
from bulkops.session import workspace
from bulkops.sources import read_export


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and the digest of its text."""
    found = exact_duplicates(spark, read_export(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its number of shingles and the smallest id of its near-duplicate group."""
    found = near_duplicates(spark, read_export(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def labelled_documents(docs: DataFrame) -> DataFrame:
    """The labelled documents to learn from: all but the quarter held out by a checksum of the id."""
    return docs.where(~_held_out(docs) & docs["lang"].isNotNull())


def _held_out(docs: DataFrame) -> Column:
    return F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text by models of the labelled ones."""
    docs = read_export(spark, data_dir, "documents")
    found = language_of(spark, train_language_model(spark, labelled_documents(docs)))
    return docs.select("doc_id", _held_out(docs).alias("held_out"), found(docs["text"]).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte"
    )


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with the number of edits it occurs with."""
    docs = read_export(spark, data_dir, "documents")
    found = passages_in(spark, read_export(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found(docs["text"])).alias("leak")).select("doc_id", "leak.*")


def piece_model(spark: SparkSession) -> bytes:
    """The SentencePiece model in the folder that the environment names."""
    return read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with their number and whether they decode to the text."""
    return encode_documents(spark, read_export(spark, data_dir, "documents"), piece_model(spark))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences each document names, and where its licence phrases stand."""
    starts = F.col("phrase_starts")
    return find_licenses(read_export(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", "notice_labels")), ",").alias("labels"),
        "score",
    )


#: Verdict, host and path: a top-level domain, one site's English pages, and so on.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, by rule or else by the trained classifier."""
    pages = read_export(spark, data_dir, "pages")
    return judge_urls(spark, pages, URL_RULES, train_url_model(spark, labelled_urls(spark))).withColumnRenamed("id", "page_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record reads after being written to WARC archives."""
    records = read_archives(spark, write_archives(spark, read_export(spark, data_dir, "pages"))).where("status = 'ok'")
    header = F.col("headers")
    page = lambda name: F.try_element_at(header, F.lit(name))
    number = lambda name: F.regexp_extract(page(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    revisit = page("warc-type") == "revisit"
    return records.select(
        number("warc-record-id").alias("page_id"),
        F.when(revisit, page("payload-length").cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(page("warc-payload-digest"), ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        page("warc-type").alias("record_type"),
        number("warc-refers-to").alias("refers_to"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document: counts by pattern, and all spans with those the tagger adds."""
    fixed = F.filter("spans", lambda s: s["kind"] != "tagged")
    return find_secrets(spark, read_export(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        _count("assign"),
        _count("access"),
        _count("hex"),
        F.sha2(_listed(fixed).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens by source and language after three batches of changes.

    Documents enter with an estimate of four characters a token, get their exact counts once
    tokenized, and those labelled toxic are deleted again.
    """
    docs = read_export(spark, data_dir, "documents")
    estimate = F.floor(F.coalesce(F.char_length("text"), F.lit(0)) / 4).cast("long")
    counted = staged(
        spark,
        docs.select("doc_id", "source", "lang", F.lit("piece-bpe-32k").alias("tokenizer"), estimate.alias("estimate"), token_counts(spark, piece_model(spark), F.col("text")).alias("tokens")),
        "token-counts",
    )
    toxic = read_export(spark, data_dir, "labels").where("toxic = 1").select("doc_id")
    none = F.lit(None).cast("long")
    rollup = TokenRollup(spark, workspace(spark, "token-totals"))
    rollup.commit("ingest", counted.withColumns({"change": F.lit("insert"), "tokens": F.col("estimate"), "old_tokens": none}))
    rollup.commit("exact counts", counted.withColumns({"change": F.lit("revise"), "old_tokens": F.col("estimate")}))
    rollup.commit("toxic documents", counted.join(toxic, "doc_id", "left_semi").withColumns({"change": F.lit("delete"), "old_tokens": none}))
    return rollup.totals()


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return collocations(spark, read_export(spark, data_dir, "documents"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, and the tokens that reusing each prefix would save.

    Every conversation first takes over up to three opening turns of the one that leads its group
    of twenty, as chats started from a common template do.
    """
    turns = ordered_turns(read_export(spark, data_dir, "conversations"))
    conv = F.col("conv")
    length = F.crc32(conv.cast("string").cast("binary")) % 4
    return prefix_trie(spark, with_shared_openings(turns, conv - conv % 20, length))


def similar_fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its SimHash and the smallest id among those with close ones."""
    found = simhash_groups(spark, read_export(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
