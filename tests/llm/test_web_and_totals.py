"""Archives, URL verdicts and token totals on small made-up rows."""

import gzip

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from bulkops.llm.queries import URL_RULES
from bulkops.llm.token_rollup import TokenRollup
from bulkops.llm.url_filter import judge_urls, labelled_urls, train_url_model
from bulkops.llm.warc import read_archives, salvage, write_archives
from bulkops.session import workspace

PAGES = "page_id long, url string, html string, digest string"


def test_archive_round_trip(spark):
    long = "é" * 60
    rows = [(3, "u", long), (1, "a\r\nb: c", long), (2, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "WARC/1.1\r\n\r\n\r\n"), (None, "u", "z" * 200), (1, "u", long), (8, "u", "y" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "d") for r in rows], PAGES)
    records = read_archives(spark, write_archives(spark, pages)).collect()
    assert {r.status for r in records} == {"ok"} and len(records) == len(rows)
    kinds = sorted((r.headers["warc-record-id"], r.headers["warc-type"], r.headers.get("warc-refers-to"), len(r.payload)) for r in records)
    one = "<urn:page:1>"
    assert kinds == sorted([
        (one, "response", None, 120), (one, "response", None, 120), ("<urn:page:2>", "revisit", one, 0), ("<urn:page:3>", "revisit", one, 0),
        ("<urn:page:4>", "response", None, 5), ("<urn:page:5>", "response", None, 5), ("<urn:page:6>", "response", None, 0),
        ("<urn:page:7>", "response", None, 14), ("<urn:page:none>", "response", None, 200), ("<urn:page:8>", "response", None, 3_000_000),
    ])
    assert read_archives(spark, write_archives(spark, pages.limit(0))).collect() == []


def record(payload: bytes) -> bytes:
    return b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), payload)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_salvage_skips_damage_and_recovers_later_records(pack):
    """The archives are damaged on purpose."""
    parts = [pack(record(b"payload %d " % i * 20)) for i in range(4)]
    broken = parts[1][:30] + b"\x00\x01" + parts[1][33:]
    data = b"junk" + parts[0] + broken + parts[2] + parts[3][:-7]
    found = list(salvage(data))
    assert [r[4] for r in found if r[2] == "ok"] == [b"payload 0 " * 20, b"payload 2 " * 20]
    gaps = [(r[0], r[1]) for r in found if r[2] == "quarantined"]
    start = 4 + len(parts[0])
    assert gaps == [(0, 4), (start, len(broken)), (start + len(broken) + len(parts[2]), len(parts[3]) - 7)]
    assert sum(r[1] for r in found) == len(data)
    assert list(salvage(b"")) == []


def test_verdicts(spark):
    urls = [
        None, "no-scheme.net/", "http://A.Example.NET/en/1?x", "http://example.net", "http://b.net/x#y", "http://example.com/de/1", "http://x.org/fr/", "http://myexample.net/en/",
        "http://free-bets.some.example/en/1", "http://www.gardening.example/en/1", "x://y://z.net/a",
    ]
    pages = spark.createDataFrame([(i, u, "h", "d") for i, u in enumerate(urls)], PAGES.replace("html", "host"))
    found = [tuple(r)[:5] for r in judge_urls(spark, pages, URL_RULES, train_url_model(spark, labelled_urls(spark))).orderBy("id").collect()]
    assert found == [
        (0, "", "", None, "allow"), (1, "", "", None, "allow"), (2, "a.example.net", "/en/1", "example.net/en/", "allow"), (3, "example.net", "", None, found[3][4]),
        (4, "b.net", "/x", "net/", "block"), (5, "example.com", "/de/1", "example.com/de/", "block"), (6, "x.org", "/fr/", "org/fr/", "allow"),
        (7, "myexample.net", "/en/", "net/", "block"), (8, "free-bets.some.example", "/en/1", None, "block"), (9, "www.gardening.example", "/en/1", None, "allow"), (10, "y:", "//z.net/a", None, found[10][4]),
    ]


def test_held_out_urls_after_an_observation(spark):
    """A session that has observed a query must still be able to score; one URL in five is held out."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    urls = labelled_urls(spark).withColumn("page_id", F.xxhash64("url"))
    held_out = F.pmod("page_id", F.lit(5)) == 0
    found = judge_urls(spark, urls.where(held_out), [], train_url_model(spark, urls.where(~held_out)))
    both = found.join(urls, found["id"] == urls["page_id"])
    wrong, n = both.agg(F.count_if((F.col("verdict") == "block") != (F.col("label") == 1)), F.count(F.lit(1))).first()
    assert n > 400 and wrong <= 0.02 * n
    assert judge_urls(spark, urls.limit(0), URL_RULES, train_url_model(spark, urls)).count() == 0


def test_a_batch_stopped_at_its_marker_can_be_sent_again(spark):
    rows = spark.createDataFrame([("insert", "a", "en", "v1", 10, None)], "change string, source string, lang string, tokenizer string, tokens long, old_tokens long")
    rollup = TokenRollup(spark, workspace(spark, "totals-test"))
    rollup.commit("first", rows)
    rollup._fs.create(rollup._path(f"{rollup._markers('second')}/stopped"), False).close()
    assert rollup.totals().collect()[0]["tokens"] == 10
    assert rollup.commit("second", rows) and not rollup.commit("second", rows)
    assert rollup.totals().collect()[0]["tokens"] == 20


def test_token_totals_count_each_batch_once(spark):
    schema = "change string, source string, lang string, tokenizer string, tokens long, old_tokens long, documents long"
    changes = lambda *rows: spark.createDataFrame([(*r, 99) for r in rows], schema)
    rollup = TokenRollup(spark, workspace(spark, "totals-test"))
    assert rollup.totals().collect() == []
    first = changes(("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None), ("insert", None, None, "v1", 7, None), ("insert", "a", "en", "v2", None, None))
    assert rollup.commit("day/1", first) and not rollup.commit("day/1", first)
    assert rollup.commit("day/2", changes(("revise", "a", "en", "v1", 12, 10), ("delete", None, None, "v1", 7, None)))
    assert rollup.commit("empty", changes(("insert", "a", "en", "v1", 1, 1)).limit(0))
    again = TokenRollup(spark, rollup.folder)
    assert sorted(map(tuple, again.totals().collect())) == [("a", "en", "v1", 2, 17), ("a", "en", "v2", 1, 0)]
    with pytest.raises(Exception, match="unknown change"):
        rollup.commit("bad", changes(("move", "a", "en", "v1", 1, 1)))
    assert len(again.totals().collect()) == 2
