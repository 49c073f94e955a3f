"""URL filter: fixed host and path rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path, trained
from a small table of labelled URLs.  Everything runs as DataFrame and Spark ML steps.

A null URL, or one without ``://``, has an empty host and path, and no rule fits it.  The
classifier judges it like any other.  Without labelled URLs everything no rule blocks is allowed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import ascii_lower, table

#: Rules as host and path together: the host and its subdomains, and paths that start so.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Names of unwanted sites: gambling, pills, adult content, loans, fakes, cracked software, adverts, scams.
UNWANTED = (
    "casino poker roulette blackjack jackpot slots betting freebets bookie wager lottery bingo gambling sportsbook baccarat "
    "pills viagra cialis levitra tramadol xanax steroids meds slimming dietpills painkillers potency "
    "porn xxx sex adult nude escorts camgirls webcams erotic hentai milf hookup fetish stripper hotgirls onenight "
    "payday loans quickcash fastcash nocredit badcredit instantcredit debtrelief "
    "replica counterfeit knockoff fakewatches fakeid luxurycopy "
    "warez cracked keygen serials cheats hacked nulled piracy "
    "adserver adtracker clicktrack popunder popups banners trackingpixel affiliate adclick adnetwork "
    "spam backlinks linkfarm trafficbot buyfollowers buylikes "
    "prize winner giveaway freegift lucky millionaire getrich doubler forex binaryoptions cryptoprofit easymoney"
)
#: Names of ordinary sites.
ORDINARY = (
    "news library school garden music recipes weather museum science history travel sports health council university theatre "
    "forum books archive research bakery cycling kitchen photos maps journal hospital nature railway harbour blog mail docs "
    "wiki support shop market bank insurance clinic dental church charity college academy institute gallery studio design "
    "architecture engineering software code data cloud status developer static images video radio podcast film cinema festival "
    "concert orchestra dance chess puzzle football tennis swimming running hiking climbing sailing fishing camping hotel "
    "restaurant coffee brewery farm forest river mountain island beach city town village county government parliament court "
    "police rescue transport train airport motor repair plumbing electric solar energy water recycling climate ocean astronomy "
    "physics chemistry biology medicine family parents toys pets horses birds flowers sewing knitting pottery painting poetry "
    "writing language dictionary translation law tax finance economy jobs training course student teacher society association"
)
#: Words that sites of both kinds put beside their names, so that they tell nothing.
BESIDE = ("", "my", "best-", "the", "online-", "cheap-", "free"), ("", "-online", "24", "-club", "world", "-win", "-shop")
SYLLABLES = "an ber con del er fa gor hin is jo ka lin mor ne or pel qua ren sta th ting ul ver wen yor zan"
HASHED_TO = 1 << 15  # features that the n-grams are hashed to


def with_parts(urls: DataFrame) -> DataFrame:
    """Add `host` (A-Z lower-cased) and `path` of the column `url`, and `rule`: the longest
    rule that fits, or null."""
    rest = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    parts = urls.withColumn("rest", rest).withColumn("host", F.regexp_extract("rest", r"^[^/?#]*", 0))
    parts = parts.withColumn("path", F.regexp_extract(F.expr("substring(rest, char_length(host) + 1)"), r"^[^?#]*", 0))
    parts = parts.withColumn("host", ascii_lower(F.col("host"))).drop("rest")
    rule = F.coalesce(*[F.when(fits(r), r) for r in sorted(RULES, key=len, reverse=True)])
    return parts.withColumn("rule", rule)


def fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    own_host = F.concat(F.lit("."), F.col("host")).endswith("." + host)
    return own_host & F.col("path").startswith(slash + path)


def with_features(parts: DataFrame, size: int = 4) -> DataFrame:
    """Add `features`: the hashed character n-grams of host and path, each marked with where it is from."""
    grams = lambda c: (
        f"transform(sequence(1, greatest(1, char_length({c}) - {size - 1})), i -> concat('{c} ', substring({c}, i, {size})))"
    )
    hashed = HashingTF(numFeatures=HASHED_TO, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(parts.withColumn("grams", F.expr(f"concat({grams('host')}, {grams('path')})")))


def train(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit the classifier on a table with `url` and `label` (1: block); null if it is empty."""
    if labelled.isEmpty():
        return None
    examples = with_features(with_parts(labelled)).select("features", F.col("label").cast("double"))
    return LogisticRegression(maxIter=30, regParam=0.01).fit(examples)


def example_urls(spark: SparkSession, unwanted: str = UNWANTED, ordinary: str = ORDINARY) -> DataFrame:
    """A small labelled table: hosts named after unwanted and after ordinary things, or by syllables
    that mean nothing.  All have the same words beside their names, the same paths and endings, so
    that only the names tell them apart."""
    words = lambda names: F.explode(F.split(F.lit(names), " "))
    one = spark.range(1)
    meaningless = one.select(words(SYLLABLES).alias("a")).crossJoin(one.select(words(SYLLABLES).alias("b"))).select(F.concat("a", "b"), F.lit(0))
    named = one.select(words(unwanted).alias("word"), F.lit(1).alias("label")).union(one.select(words(ordinary), F.lit(0))).union(meaningless)
    pick = lambda choices, seed: F.element_at(
        F.array(*map(F.lit, choices)), (F.pmod(F.xxhash64("word", "n", F.lit(seed)), F.lit(len(choices))) + 1).cast("int")
    )
    ends = (".example.com/en/12", ".example.org/de/34.html", ".example.net/fr/5/", ".example.org/es/678")
    several = named.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(12))))
    url = F.concat(F.lit("https://"), pick(("", "www.", "blog.", "m."), 1), pick(BESIDE[0], 2), "word", pick(BESIDE[1], 3), pick(ends, 4))
    return several.select(url.alias("url"), "label")


def judge(pages: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to rows with a `url`."""
    parts = with_parts(pages)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, verdict) for r, verdict in RULES.items()])
    if model is None:
        return parts.withColumn("verdict", F.coalesce(by_rule, F.lit("allow")))
    scored = model.transform(with_features(parts))
    return scored.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("prediction") == 1, "block").otherwise("allow")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return judge(pages, train(example_urls(spark))).select("page_id", "host", "path", "rule", "verdict")
