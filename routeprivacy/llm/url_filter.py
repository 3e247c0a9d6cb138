"""URL filter: listed rules decide where they fit, a small text model judges every other address."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeprivacy.llm.columns import ascii_lower, text_of

# Bound on the labelled addresses that the model learns from.
MOST_LABELLED = 5000
FEATURES = 1 << 14
SIZES = (3, 4)


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host, its subdomains and the paths under ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path without query or fragment; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return ascii_lower(host), path


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as (name, verdict), or null; equally long rules go by name."""
    out = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        out = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by a leading mark."""

    def grams(mark: str, side: Column, n: int) -> Column:
        starts = F.slice(F.sequence(F.lit(1), F.length(side) + 1), F.lit(1), F.greatest(F.length(side) - n + 1, F.lit(0)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(side, i, F.lit(n))))

    sides = {"h": F.concat(F.lit("."), host, F.lit("/")), "p": F.concat(path, F.lit(" "))}
    return F.concat(*(grams(mark, side, n) for mark, side in sides.items() for n in SIZES))


def labelled_addresses(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, most: int = MOST_LABELLED) -> DataFrame:
    """A small table (host, path, verdict) of addresses that rules decide, at most ``most``, chosen by hash."""
    host, path = host_and_path(F.col("url"))
    known = pages.select(host.alias("host"), path.alias("path")).select(
        "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("rule")
    )
    return (
        known.where("rule IS NOT NULL")
        .select("host", "path", "rule.verdict")
        .orderBy(F.xxhash64("host", "path"), "host", "path")
        .limit(most)
    )


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Every row of ``pages`` (page_id, url) with host, path, rule, verdict and the model's chance to block.

    ``labelled`` (host, path, verdict) trains a logistic regression on hashed character
    n-grams; keep it small, as it is read in every training step.  Where a rule
    fits, the rule decides; elsewhere an address is blocked at a chance of a half
    or more.  With labels of one kind only, addresses without a rule are allowed.

    A null address or one without ``://`` has an empty host and path.  Repeated
    rows and null ids each give a row; an empty table gives none.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    grams = _grams(F.col("host"), F.col("path"))
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    taught = labelled.where("verdict IN ('block', 'allow')").select(
        text_of("host").alias("host"), text_of("path").alias("path"), (F.col("verdict") == "block").cast("double").alias("label")
    )
    examples = hashed.transform(taught.select("label", grams.alias("grams"))).select("label", "features").persist()
    kinds = examples.select("label").distinct().count()
    chance = F.lit(0.0)
    scored = split
    if kinds == 2:
        model = LogisticRegression(regParam=0.01, maxIter=25).fit(examples)
        scored = model.transform(hashed.transform(split.withColumn("grams", grams)))
        chance = F.get(vector_to_array("probability"), F.lit(1))
    examples.unpersist()
    return (
        scored.select("page_id", "host", "path", chance.alias("block_chance"))
        .withColumn("r", fitting_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("r.name").alias("rule"),
            F.coalesce("r.verdict", F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")).alias("verdict"),
            "block_chance",
        )
    )
