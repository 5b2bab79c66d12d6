"""URL filter: host and path rules first, then logistic regression on hashed character n-grams.

The model is trained from a small table of labelled URLs. Features are the hashed character
n-grams of host and path, the two kept apart; fitting and scoring run inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkops.llm.common import ascii_lower
from bulkops.session import workspace

GRAMS = (3, 4, 5)
BUCKETS = 1 << 14

#: Words of hosts that a crawl should leave out, and words of ordinary ones.
BLOCKED_WORDS = """
adult bets betting bonus cams casino cheap cracked dating escort gambling jackpot keygen lottery payday pills
poker porn replica slots spam viagra warez xxx
"""
ORDINARY_WORDS = """
archive art atlas bakery bank beach bicycle biology blog books bridge cathedral chemistry church cinema city
climate clinic coffee college community concert cooking county culture dance data design diary docs drawing earth
economy energy engineering family farm festival film fishing flowers football forest forum garden gazette geology
guide harbor health heritage hiking history hospital house image island journal kitchen lake language law letters
library light literature magazine maps market mathematics medicine meteorology mountain museum music nature network
news northern ocean opera orchestra painting paper park philosophy photo physics planet poetry politics pottery
radio railway recipes region research river school science sculpture shop society software southern sports station
story student studio summer teacher theatre thing tourism town trains travel university valley village water weather
website wiki wildlife winter workshop writing
"""


def labelled_urls(spark: SparkSession, rows: int = 3000) -> DataFrame:
    """A small table of made-up URLs (url, label): two words make a host, blocked if one is a blocked word.

    One in four is blocked, as unwanted sites are the smaller part of a crawl.
    """
    blocked, ordinary = (F.array(*map(F.lit, words.split())) for words in (BLOCKED_WORDS, ORDINARY_WORDS))
    pick = lambda words, salt: F.get(words, F.pmod(F.xxhash64("id", F.lit(salt)), F.size(words)).cast("int"))
    label = F.col("id") % 4 == 0
    first = F.when(label, pick(blocked, 1)).otherwise(pick(ordinary, 2))
    prefix = pick(F.array(*map(F.lit, ["", "", "www.", "m."])), 3)
    path = pick(F.array(*map(F.lit, ["/en/", "/de/", "/fr/", "/es/", "/item/", "/"])), 4)
    joined = pick(F.array(*map(F.lit, ["-", "", "."])), 5)
    swapped, other = F.col("id") % 3 == 0, pick(ordinary, 6)
    host = F.when(swapped, F.concat(other, joined, first)).otherwise(F.concat(first, joined, other))
    url = F.concat(F.lit("http://"), prefix, host, F.lit(".example"), path, (F.col("id") % 997).cast("string"))
    return spark.range(rows).select(url.alias("url"), label.cast("double").alias("label"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty when the URL is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def _gram_at(text: Column, n: int, mark: str) -> Callable[[Column], Column]:
    return lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n)))


def _grams(text: Column, mark: str) -> Column:
    """The distinct character n-grams of a text, marked with where they come from."""
    return F.array_distinct(
        F.concat(
            *[
                F.when(
                    F.char_length(text) >= n,
                    F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text) - n + 1, F.lit(1))), _gram_at(text, n, mark)),
                ).otherwise(F.array().cast("array<string>"))
                for n in GRAMS
            ]
        )
    )


def _with_grams(urls: DataFrame) -> DataFrame:
    host, path = split_url(F.col("url"))
    # A dot at either end lets a gram tell a whole label from a part of one.
    return urls.withColumns({"host": host, "path": path}).withColumn(
        "grams", F.concat(_grams(F.concat(F.lit("."), F.col("host"), F.lit(".")), "host "), _grams(F.col("path"), "path "))
    )


def train_url_model(spark: SparkSession, labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on a small table of URLs (url, label: 1 to block, 0 to allow).

    The fitted model is saved to the shared folder and read back. As fitted it also holds its
    training summary and with it the session, which cannot always be sent to the tasks.
    """
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    model = Pipeline(stages=[hashed, LogisticRegression(regParam=0.01, maxIter=100)]).fit(_with_grams(labelled))
    path = workspace(spark, "url-model")
    model.save(path)
    return PipelineModel.load(path)


def judge_urls(
    spark: SparkSession,
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    model: PipelineModel,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: its host, path, the rule that decides and the verdict.

    A rule (verdict, host, path) fits its host and all subdomains when the URL's path starts
    with the rule's. The longest fitting rule wins, the later one of equals. Without one the
    model decides; a URL without a host is allowed. Repeated rows give repeated results.

    Columns: id, host, path, rule, verdict, block_probability.
    """
    urls = _with_grams(pages.select(pages[id_col].alias("id"), pages[url_col].alias("url")))
    fits = [
        F.when(
            ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(path)),
            F.struct(F.lit(len(host + path)).alias("size"), F.lit(i).alias("at"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for i, (verdict, host, path) in enumerate(rules)
    ]
    best = F.array_max(F.array_compact(F.array(*fits))) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")
    scored = model.transform(urls.withColumn("best", best))
    chance = vector_to_array("probability")[1]
    judged = F.when(F.col("host") == "", "allow").when(chance > 0.5, "block").otherwise("allow")
    return scored.select("id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", judged).alias("verdict"), chance.alias("block_probability"))
