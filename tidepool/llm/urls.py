"""Judge URLs by rules and by the reputation of their hosts.

Reputation is learned from pages with a known outcome, good or bad. A host
with few outcomes says little by itself, so its rate of bad pages is shrunk
towards that of its registered domain, which is shrunk towards its suffix, and
that towards all pages. Each level's prior is a beta distribution whose mean
is the level above; its weight is estimated from how much the rates of the
groups differ (empirical Bayes, method of moments). A host is blocked if even
the lower bound of its posterior rate is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import shared_dir

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ://, up to /, ?, # or the end; empty without it."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """What follows the host, up to ?, # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column) -> Column:
    """The last two labels of a host; three where the second names a kind of
    organisation under a country, such as co.uk."""
    return F.regexp_extract(host, r"((?:[^.]+\.)?(?:(?:co|com|org|net|ac|gov|edu)\.[a-z]{2}|[^.]+))$", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, null if none does.

    A rule is (verdict, host, path): it fits its host and all subdomains where
    the path begins with the rule's. `rules` is a short, hand-kept list.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, h, p in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        name, verdict = F.when(fits, h + p).otherwise(name), F.when(fits, kind).otherwise(verdict)
    return name, verdict


def shrink(groups: DataFrame, upper: str) -> DataFrame:
    """`groups` (n, bad, and the upper level's rate) with rate, the posterior
    mean, and weight, the prior's size in pages.

    The weight follows from the spread of the observed rates around the upper
    level's beyond what chance gives them; without such a spread it is large.
    """
    chance = F.col(upper) * (1 - F.col(upper))
    spread = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col(upper), 2))
    found = groups.agg(spread.alias("spread"), F.sum(chance).alias("chance"), F.sum(F.col("n") * chance).alias("whole")).first()  # one row
    excess = max((found["spread"] or 0) - (found["chance"] or 0), 0) / max((found["whole"] or 0) - (found["chance"] or 0), 1e-9)
    weight = min(max(1 / max(excess, 1e-3) - 1, 1.0), 1000.0)
    return groups.withColumn("weight", F.lit(weight)).withColumn(
        "rate", (F.col("bad") + weight * F.col(upper)) / (F.col("n") + weight))


def reputations(outcomes: DataFrame, least_rate: float = 0.5, deviations: float = 1.645) -> dict[str, DataFrame]:
    """What is known of each host, domain and suffix in `outcomes`, and of "all"
    (one row): name, n, bad, rate, bound and verdict.

    `outcomes` has one row for each labelled page: host, and bad (boolean).
    bound is the posterior mean less `deviations` standard deviations; what
    exceeds `least_rate` is blocked. The rows of a domain, suffix or all are
    for hosts in it that have no row of their own: their posterior is the
    level's prior, with no outcomes added. Rows with a null are ignored.
    """
    shared_dir(outcomes.sparkSession)
    hosts = outcomes.dropna(subset=["host", "bad"]).groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("bad").cast("int")).alias("bad"))
    hosts = hosts.withColumn("domain", registered_domain(F.col("host"))).withColumn(
        "suffix", F.substring_index("domain", ".", -1)).checkpoint()
    total = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    whole = hosts.agg(*total).withColumn("rate", (F.coalesce("bad", F.lit(0)) + 1) / (F.coalesce("n", F.lit(0)) + 2)).withColumn("name", F.lit("all"))
    all_rate = F.lit(whole.first()["rate"])  # one row
    suffixes = shrink(hosts.groupBy("suffix").agg(*total).withColumn("all_rate", all_rate), "all_rate")
    domains = shrink(hosts.groupBy("domain", "suffix").agg(*total)
                     .join(suffixes.select("suffix", F.col("rate").alias("suffix_rate")), "suffix"), "suffix_rate")
    judged = shrink(hosts.join(domains.select("domain", F.col("rate").alias("domain_rate")), "domain"), "domain_rate")

    def verdicts(level: DataFrame, name: str, pages: Column) -> DataFrame:
        bound = F.col("rate") - deviations * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (pages + 1))
        return level.select(F.col(name).alias("name"), "n", "bad", "rate", bound.alias("bound")).withColumn(
            "verdict", F.when(F.col("bound") > least_rate, "block").otherwise("allow"))

    def prior(below: DataFrame) -> Column:
        """The weight of a level for what is new below it; none if nothing is known."""
        row = below.select("weight").first()  # the same in all rows
        return F.lit(row["weight"] if row else 0.0)

    return {"host": verdicts(judged, "host", F.col("n") + F.col("weight")), "domain": verdicts(domains, "domain", prior(judged)),
            "suffix": verdicts(suffixes, "suffix", prior(domains)), "all": verdicts(whole, "name", prior(suffixes))}


def host_reputation(outcomes: DataFrame, least_rate: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """(host, n, bad, rate, bound, verdict) for every host in `outcomes`; see :func:`reputations`."""
    return reputations(outcomes, least_rate, deviations)["host"].withColumnRenamed("name", "host")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]],
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id_col, host, path, rule, verdict) for every row of `pages`.

    The longest rule that fits decides; else the host's reputation. A host
    without labelled pages is judged as a new one of its domain, or else of its
    suffix, or of all. A null URL, or one without ://, has an empty host and
    path and is allowed. Repeated rows are judged alike.
    """
    found = pages.select(F.col(id_col).alias("id"), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    known = reputations(outcomes)
    domain = registered_domain(F.col("host"))
    levels = {"host": F.col("host"), "domain": domain, "suffix": F.substring_index(domain, ".", -1)}
    # a host is looked up once, however many pages it has
    hosts = found.filter("host != ''").select("host").distinct()
    for level, name in levels.items():
        hosts = hosts.withColumn("_name", name).join(known[level].select(F.col("name").alias("_name"), F.col("verdict").alias(f"_{level}")), "_name", "left").drop("_name")
    every = F.lit(known["all"].first()["verdict"])
    hosts = hosts.select("host", F.coalesce(*[f"_{level}" for level in levels], every).alias("reputation"))
    return found.join(hosts, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"),
        F.coalesce(verdict, "reputation", F.lit("allow")).alias("verdict"))
