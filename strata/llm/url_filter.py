"""Decide by its address whether a page should enter the corpus.

Rules for hosts and paths come first.  All other addresses are judged by two
character language models, one of accepted and one of rejected addresses.
Each is a Markov model of variable order: the chance of a character after its
context is smoothed with the chance after the context without its first
character, down to one that is equal for all.  The difference of both
log-likelihoods per character is compared with a limit that is calibrated on
a fifth of the labelled addresses, which neither model has seen.

The models are tables of character sequences, counted over all addresses and
joined to those to be judged, so they may outgrow any machine.  Only the most
frequent sequences, of which there are at most ``1 / FREQUENT``, are sent to
every task.

Null addresses, and those without ``://``, have neither host nor path; no rule
fits them and they are allowed.  Repeated rows stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

# Words in host names that mark an address as rejected when no reviewed addresses are at hand.
UNWANTED = (
    "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "clickbait", "escort", "gambling", "jackpot",
    "keygen", "loans", "lottery", "malware", "phishing", "pills", "poker", "porn", "replica", "sex", "slots", "spam",
    "viagra", "warez", "xxx",
)
ORDER = 6
WEIGHT = 1.0
CHARACTERS = 256
FREQUENT = 1e-4
UNSEEN_SHARE = 5
STEPS = 100
MICROS = 10**6
MARK = "\n"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_part(url, 1), letters, letters.lower())


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return _part(url, 2)


def _part(url: Column, number: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", number)


def fitting_rule(site: Column, page: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) for a host or one above it whose path the page's begins with, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((site == name) | site.endswith(f".{name}")) & page.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def labelled_by_words(pages: DataFrame, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Addresses (url, rejected): those whose host holds an unwanted word between dots and hyphens."""
    words = F.split(host(F.col("url")), "[.-]")
    named = F.arrays_overlap(words, F.array(*[F.lit(word) for word in unwanted]))
    return pages.where(F.col("url").contains("://")).select("url", named.alias("rejected"))


def _sequences(rows: DataFrame) -> DataFrame:
    """Each character of an address with those before it: ``ORDER`` characters in ``seq``, for every row."""
    text = F.concat(F.lit(MARK * (ORDER - 1)), host(F.col("url")), path(F.col("url")), F.lit(MARK))
    return rows.withColumn("text", text).select(
        *[c for c in rows.columns if c != "url"],
        F.explode(F.expr(f"transform(sequence(1, length(text) - {ORDER - 1}), i -> substring(text, i, {ORDER}))")).alias("seq"),
    )


def _models(counted: DataFrame) -> DataFrame:
    """Log-likelihood ratio (rejected to accepted, in millionths) of each sequence's last character.

    ``counted`` has how often each sequence ends in a rejected (``bad``) and in
    an accepted address (``good``).  No key joined here has more rows than
    there are characters.
    """
    totals = [F.sum("bad").alias("bad"), F.sum("good").alias("good")]
    orders = [counted.select("seq", "bad", "good")]
    for length in range(ORDER - 1, 0, -1):
        orders.insert(0, orders[0].groupBy(F.right("seq", F.lit(length)).alias("seq")).agg(*totals))
    chances = None
    for length, level in enumerate(orders, 1):
        before = level.groupBy(F.left("seq", F.lit(length - 1)).alias("context")).agg(
            F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good")
        )
        rows = level.withColumn("context", F.left("seq", F.lit(length - 1))).join(before, "context")
        if chances is None:
            rows = rows.withColumns({"p_bad": F.lit(1 / CHARACTERS), "p_good": F.lit(1 / CHARACTERS)})
        else:
            rows = rows.withColumn("shorter", F.right("seq", F.lit(length - 1))).join(
                chances.withColumnRenamed("seq", "shorter"), "shorter"
            )
        smooth = lambda kind: (F.col(kind) + WEIGHT * F.col(f"p_{kind}")) / (F.col(f"all_{kind}") + WEIGHT)
        chances = rows.select("seq", smooth("bad").alias("p_bad"), smooth("good").alias("p_good"))
    return chances.select("seq", F.round(F.ln(F.col("p_bad") / F.col("p_good")) * MICROS).cast("long").alias("ratio"))


def scored(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Mean log-likelihood ratio per character (``score``) of each row (row, url), learned from (url, rejected)."""
    seen = labelled.select(
        "url", F.col("rejected").cast("int").alias("bad"), (~F.col("rejected")).cast("int").alias("good")
    )
    asked = _sequences(rows.select("row", "url"))
    every = _sequences(seen).withColumn("uses", F.lit(0)).unionByName(
        asked.select("seq", F.lit(0).alias("bad"), F.lit(0).alias("good"), F.lit(1).alias("uses"))
    )
    counted = stored(every.groupBy("seq").agg(*[F.sum(c).alias(c) for c in ("bad", "good", "uses")]), "sequences")
    ratios = stored(_models(counted).join(counted.select("seq", "uses"), "seq"), "ratios")

    least = F.lit((counted.agg(F.sum("uses")).first()[0] or 0) * FREQUENT)
    often = ratios.where(F.col("uses") > least).select("seq", F.col("ratio").alias("known"))
    rest = ratios.where(F.col("uses") <= least).select("seq", "ratio")
    asked = asked.join(F.broadcast(often), "seq", "left")
    found = asked.where("known IS NOT NULL").select("row", F.col("known").alias("ratio")).unionByName(
        asked.where("known IS NULL").join(rest, "seq").select("row", "ratio")
    )
    return found.groupBy("row").agg((F.sum("ratio") / F.count("*") / MICROS).alias("score"))


def calibrated_limit(scores: DataFrame) -> float:
    """The limit on ``score`` that keeps most of the accepted and drops most of the rejected rows.

    Both classes weigh the same; of several limits that do equally well the
    middle one is taken, and 0 if one of the classes has no rows.
    """
    bins = scores.groupBy(F.floor(F.col("score") * STEPS).alias("step")).agg(
        F.count_if("rejected").alias("bad"), F.count_if(~F.col("rejected")).alias("good")
    )
    # Ratios have a fixed range, and so has the number of steps.
    steps = sorted(bins.collect())
    bad, good = sum(s.bad for s in steps), sum(s.good for s in steps)
    if not bad or not good:
        return 0.0
    best, limits, gain = -1.0, [], 0.0
    for step, after in zip(steps, steps[1:] + [None]):
        gain += step.good / good - step.bad / bad
        if gain > best + 1e-12:
            best, limits = gain, []
        if gain > best - 1e-12:
            limits += [step.step + 1, after.step if after else step.step + 1]
    return (limits[0] + limits[-1]) / 2 / STEPS


def judged(pages: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Pages (page_id, host, path, rule, score, verdict); ``rules`` maps ``host/path`` to allow or block.

    ``labelled`` holds addresses (url, rejected) to learn from.
    """
    rows = stored(pages.select("page_id", "url").withColumn("row", F.monotonically_increasing_id()), "addresses")
    unseen = F.crc32("url") % UNSEEN_SHARE == 0
    known = stored(
        labelled.select("url", "rejected", unseen.alias("unseen")).withColumn("row", -1 - F.monotonically_increasing_id()),
        "labelled",
    )
    asked = rows.where(F.col("url").contains("://")).select("row", "url").unionByName(known.where("unseen").select("row", "url"))
    scores = stored(scored(asked, known.where("NOT unseen")), "scores")
    limit = calibrated_limit(scores.join(known.select("row", "rejected"), "row"))

    site, page = host(F.col("url")), path(F.col("url"))
    rule = fitting_rule(site, page, rules)
    decided = reduce(lambda other, r: F.when(F.col("rule") == r, rules[r]).otherwise(other), rules, F.lit(None))
    by_model = F.when(F.col("score") > limit, "block").otherwise("allow")
    return rows.join(scores, "row", "left").select(
        "page_id", site.alias("host"), page.alias("path"), rule.alias("rule"), "score"
    ).withColumn("verdict", F.coalesce(decided, by_model))
