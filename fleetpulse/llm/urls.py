"""URL filtering by host rules and by the likelihood ratio of two character models."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.store import stored

# Host and path prefixes with their verdicts; the longest that fits a URL decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LONGEST = 5
FREQUENT = 20_000  # n-grams that make up a 20,000th of all text: there can't be more of them
PRIOR = 2.0
SLACK = 0.02
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    found = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def rule_for(host_name: Column, url_path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host_name`` or a parent domain and whose path begins ``url_path``, or null."""
    def fits(rule: str) -> Column:
        domain, slash, rest = rule.partition("/")
        return ((host_name == domain) | host_name.endswith("." + domain)) & url_path.startswith(slash + rest)
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)], F.lit(None))


def model_text(url: Column) -> Column:
    """The form of a URL that the models read: no scheme, lower case, digits as 0, marks before and after."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "^[a-z0-9+.-]*://", "")
    return F.concat(F.lit("\x02" * LONGEST), F.regexp_replace(bare, "[0-9]", "0"), F.lit("\x03"))


def without_rule(url: Column, rule: Column) -> Column:
    """``url`` without the part of host and path that ``rule`` matched, which would give its verdict away."""
    domain, folder = F.substring_index(rule, "/", 1), F.regexp_extract(rule, "/.*$", 0)
    own_host = F.substring(host(url), F.lit(1), F.greatest(F.length(host(url)) - F.length(domain), F.lit(0)))
    rest = F.concat(path(url), F.regexp_extract(url, PARTS, 3))
    return F.concat(own_host, F.lit("/"), F.substring(rest, F.length(folder) + 1, F.length(rest)))


def grams(text: Column) -> Column:
    """All runs of ``LONGEST`` characters of a ``model_text``: one for each character after the marks."""
    return F.transform(F.sequence(F.lit(1), F.length(text) - LONGEST), lambda i: F.substring(text, i + 1, F.lit(LONGEST)))


def gram_values(counts: DataFrame) -> DataFrame:
    """How far each ``gram`` speaks for acceptance: the log ratio of its last character's chances, as ``value``.

    ``counts`` has one row per distinct n-gram, with how often accepted and rejected examples hold it.
    Each model is a variable-order Markov chain: the chance of a character after the last ``n``
    ones is smoothed with that after the last ``n - 1``, weighted as ``PRIOR`` observations, down to an even
    chance for all characters. Shorter n-grams are counted from the longest ones, and an n-gram
    only meets those that differ in one character, so no join has a frequent key.
    """
    sides = ("accepted", "rejected")

    def counted(first: int, length: int, name: str, suffix: str = "") -> DataFrame:
        return (counts.groupBy(F.substring("gram", first, length).alias(name))
                .agg(*[F.sum(side).alias(side + suffix) for side in sides]))

    shorter = None
    for n in range(1, LONGEST + 1):
        before = counted(LONGEST - n + 1, n - 1, "context", "_before")
        found = counted(LONGEST - n + 1, n, "gram").withColumns(
            {"context": F.substring("gram", 1, n - 1), "rest": F.substring("gram", 2, n)}).join(before, "context")
        if shorter is not None:
            found = found.join(shorter, "rest")
        chance = {side: (F.col(side) + PRIOR * (F.lit(1 / 64) if shorter is None else F.col(f"{side}_less")))
                  / (F.col(f"{side}_before") + PRIOR) for side in sides}
        found = found.select("gram", *[c.alias(side) for side, c in chance.items()])
        shorter = found.select(F.col("gram").alias("rest"), *[F.col(side).alias(f"{side}_less") for side in sides])
    return found.select("gram", (F.log("accepted") - F.log("rejected")).alias("value"))


def mean_values(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``serial`` of ``texts``, the mean ``value`` of its n-grams as ``score``.

    The few frequent n-grams are looked up in each task, so that no task gets all their rows, and
    only the others travel to their values.
    """
    total = counts.agg(F.sum("n")).scalar()
    values = stored(gram_values(counts).join(counts.select("gram", (F.col("n") * FREQUENT > total).alias("frequent")), "gram"),
                    "url_values")
    frequent = F.broadcast(values.filter("frequent").select("gram", "value"))  # fewer than FREQUENT rows
    held = texts.select("serial", F.explode(grams(F.col("text"))).alias("gram"))
    rare = held.join(frequent, "gram", "left_anti").join(values.filter("not frequent").select("gram", "value"), "gram")
    return held.join(frequent, "gram").unionByName(rare).groupBy("serial").agg(F.avg("value").alias("score"))


def best_cut(scored: DataFrame) -> DataFrame:
    """One row with the ``cut`` between scores that tells ``good`` rows from others.

    From counts per hundredth of score, the sum of both classes' shares on their side. Of all cuts
    within ``SLACK`` of the best sum, the one nearest to 0 is taken: where the examples leave room between
    the classes, this is where the models themselves are undecided. Null without rows of both classes.
    """
    bins = scored.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    upto, everything = Window.orderBy("bin"), Window.partitionBy()

    def share(c: str, w) -> Column:
        return F.coalesce(F.sum(c).over(w), F.lit(0)) / F.greatest(F.sum(c).over(everything), F.lit(1))

    gains = bins.withColumn("gain", share("bad", upto) - share("good", upto)).withColumns(
        {"from": F.col("bin") + 1, "to": F.coalesce(F.lead("bin").over(upto), F.col("bin") + 1)})
    near = F.greatest(F.least(F.lit(0).cast("long"), F.col("to")), F.col("from"))  # any cut between two bins is as good
    fit = (gains.withColumns({c: F.max(c).over(everything) for c in ("good", "bad")} | {"best": F.max("gain").over(everything)})
           .filter((F.col("gain") >= F.col("best") - SLACK) & (F.col("good") > 0) & (F.col("bad") > 0)))
    return fit.agg((F.min_by(near, F.abs(near)) / 100).alias("cut"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Allow or block every ``url`` of ``pages`` (``page_id, url``).

    Where a rule fits, it decides. Its verdicts also are the examples from which the two
    character models learn, four fifths of them for the counts and one fifth (by a hash of
    the URL) for the cut, which is fitted to what the rule did not match. The models judge all
    other URLs; their counts keep one row per n-gram and grow with the table. Returns ``page_id,
    host, path, rule, verdict, score``, one row per row. A null URL, or one without ``://``, has an
    empty host and path and is judged by the models; without examples of both kinds
    everything that no rule blocks is allowed. Only DataFrame functions are used.
    """
    rules = RULES if rules is None else rules
    parts = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = stored(parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
                   .withColumn("ruling", F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None)))
                   .withColumn("good", F.col("ruling") == "allow")
                   .withColumn("for_cut", F.pmod(F.xxhash64("url", F.lit("cut")), F.lit(5)) == 0)
                   .withColumn("serial", F.monotonically_increasing_id() * 2), "urls")
    cases = ruled.filter("good is not null and for_cut").select(  # odd serials: what is left of a URL without its rule
        F.col("serial") + 1, "good", "for_cut", model_text(without_rule(F.col("url"), F.col("rule")))).toDF(
        "serial", "good", "for_cut", "text")
    texts = ruled.select("serial", "good", "for_cut", model_text(F.col("url")).alias("text")).unionByName(cases)
    example = F.col("good").isNotNull() & ~F.col("for_cut")
    counts = stored(texts.select("good", example.alias("example"), F.explode(grams(F.col("text"))).alias("gram"))
                    .groupBy("gram").agg(F.count("*").alias("n"), F.count_if(F.expr("example and good")).alias("accepted"),
                                         F.count_if(F.expr("example and not good")).alias("rejected")), "url_grams")
    scores = stored(mean_values(texts, counts), "url_scores")
    cut = best_cut(cases.select("serial", "good").join(scores, "serial")).scalar()
    judged = F.when(F.col("score") < cut, "block").otherwise("allow")
    return ruled.join(scores, "serial", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", judged).alias("verdict"), "score")
