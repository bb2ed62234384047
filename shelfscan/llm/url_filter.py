"""Block or allow web addresses: rules first, then a classifier on character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
#: Made-up names of sites that a text corpus should leave out: gambling, adult
#: content, pills, spam, advertising, malware, piracy and loans.
BLOCKED_SITES = """
casino-royal online-casino big-win-casino casinowin free-bets best-bets bets365-bonus sports-betting free-bet-odds
poker-win jackpot-slots win-prize lucky-win slots-bonus
adult-videos xxx-cams adult-x-dating porn-tube sex-chat nude-pics x-adult adultfun
cheap-pills viagra-online pills-discount cheap-meds weight-loss-pills buy-cialis pharmacy-cheap
spam-links link-farm seo-spam-farm buy-followers spam-mail content-farm spamfarm
ads-server ad-track ads-track-pixel tracking-ads popup-ads click-tracker ads-banner track-clicks
free-crack-download warez-serial torrent-movies malware-update phishing-login free-iphone-prize
payday-loans fast-cash-loan get-rich-quick
""".split()
#: Made-up names of ordinary sites.
ALLOWED_SITES = """
daily-herald gardenpath north-library homekitchen riverton opentools weatherline oldtown-museum science-college traveller
woodwork history-archive musicreview thereader chess-club cityhall birdwatch physics-institute encyclopedia
health-ministry localpress theedition old-bakery cinemas hiking-maps astronomy theatre-guild farmers-weekly lawreview
eastbrook-school tennis harbour-books tutorials winter-sports windmill trackside freedom-press between alphabets
anthem thinker within another thirst northern father mother weather heather tinted instinct minister window twinkle winery
instant hinterland thicket athens ethics method author rather tithe theory thermal thesis thunder thread smith stithy
inherit shining hashing washington questions edition rendering blessing nettle enable winter antenna onion reading station
nation sheet tents ended starting ourselves enough listening understand
""".split()
#: Ordinary beginnings and ends of addresses; every site is seen with each of them.
SHAPES = """
https://{}.example/ http://www.{}.example/en/4821 https://m.{}.example/de/33/?page=2 http://blog.{}.example/fr/915.html
https://{}.example/es/7120#top
""".split()


def labelled_urls() -> tuple[list[str], list[str]]:
    """The built-in table of labelled addresses: (to block, to allow)."""
    return tuple([shape.format(site) for site in sites for shape in SHAPES] for sites in (BLOCKED_SITES, ALLOWED_SITES))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The address's host, with A-Z lower-cased, and its path without query and fragment; both empty if it has no ://."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def gram_counts(hosts: list[str], paths: list[str], sizes: tuple[int, ...] = (3, 4)) -> np.ndarray:
    """Hashed character n-grams of each host and path, a row per address of length one."""
    rows = np.zeros((len(hosts), BUCKETS), "f4")
    for k, parts in enumerate(zip(hosts, paths)):
        for mark, part in zip("hp", parts):
            part = f"^{part}$"
            grams = [crc32((mark + part[i:i + n]).encode("utf-8", "replace")) % BUCKETS
                     for n in sizes for i in range(len(part) - n + 1)]
            np.add.at(rows[k], grams, 1)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class UrlClassifier:
    """Logistic regression: the probability that an address should be blocked."""

    bias: float
    weights: np.ndarray

    def scores(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.bias + gram_counts(hosts, paths) @ self.weights).astype("f8")))


def split_urls(urls: list[str]) -> tuple[list[str], list[str]]:
    """Host and path of plain addresses, as ``host_and_path`` gives them."""
    rest = [u.partition("://")[2].partition("#")[0].partition("?")[0].partition("/") for u in urls]
    return [h.lower() for h, _, _ in rest], [slash + p for _, slash, p in rest]


def fit_urls(blocked: list[str], allowed: list[str], steps: int = 300, rate: float = 8.0, decay: float = 1e-4) -> UrlClassifier:
    """Fit on a small table of labelled addresses; both classes weigh the same."""
    x = gram_counts(*split_urls([*blocked, *allowed]))
    y = np.r_[np.ones(len(blocked), "f4"), np.zeros(len(allowed), "f4")]
    share = np.where(y == 1, 0.5 / max(len(blocked), 1), 0.5 / max(len(allowed), 1)).astype("f4")
    model = UrlClassifier(0.0, np.zeros(BUCKETS, "f4"))
    for _ in range(steps):
        error = share * (1 / (1 + np.exp(-(model.bias + x @ model.weights))) - y)
        model.bias -= rate * error.sum()
        model.weights -= rate * (x.T @ error + decay * model.weights)
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str], classifier: UrlClassifier, limit: float = 0.65) -> DataFrame:
    """Judge every page's url: page_id, host, path, rule, verdict and score.

    ``rules`` maps ``host/path`` beginnings to ``block`` or ``allow``. A rule
    holds for its host and all subdomains if the path starts with the rule's;
    the longest that holds decides. Where none does, ``verdict`` is ``block``
    if the classifier's score is at least ``limit``. A null url or one without
    ``://`` has an empty host and path, and score 0.
    """
    host, path = host_and_path(F.col("url"))
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        own, slash, rest = text.partition("/")
        holds = ((F.col("host") == own) | F.col("host").endswith("." + own)) & F.col("path").startswith(slash + rest)
        rule = F.when(holds, F.lit(text)).otherwise(rule)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([classifier.scores(hosts[k:k + 1000].tolist(), paths[k:k + 1000].tolist())
                                         for k in range(0, len(hosts), 1000)] or [np.empty(0)]))

    learnt = F.when(F.concat("host", "path") == "", 0.0).otherwise(score("host", "path"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("rule", rule).withColumn("score", learnt))
    learned = F.when(F.col("score") >= limit, "block").otherwise("allow")
    ruled = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(ruled, learned).alias("verdict"), "score")
