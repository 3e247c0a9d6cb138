"""Addresses labelled by hand, from which the URL filter learns to judge hosts that no rule names.

All names stand under a reserved domain, so none belongs to a real site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNWANTED = """
lucky-casino casino-royal online-casino m.casino-slots casino7 best-casinos www.casino-bonus mega-jackpot jackpot-slots
free-slots slots-online poker-bonus www.poker-cash roulette-live bingo-cash lottery-winner win-prizes instant-win www.win-cash
sports-bets bets-online betting-tips www.best-betting m.bet-now live-bets football-betting bookie-odds free-spins free-cash
cheap-viagra viagra-online pills-online www.diet-pills buy-pills pharmacy-cheap cheap-meds cheap-cialis m.cheap-tablets
weight-loss-miracle miracle-pills no-prescription replica-watches cheap-replica fake-rolex www.cheap-handbags
adult-videos adult-chat www.adult-cams m.adult-dating xxx-videos xxx-tube porn-tube free-porn sex-chat sexy-cams hot-singles
nude-pics escort-girls hookup-tonight blog.adult-stories
ads-server adserver ad-click click-ads www.popup-ads banner-ads track-clicks clicktrack user-tracking tracker-pixel pixel-track
ads-network m.ads-banner affiliate-clicks
spam-blast spam-mailer bulk-spam seo-spam link-farm www.link-farm content-farm click-farm farm-links backlinks-cheap
quick-loans payday-loans www.easy-cash get-rich-fast crypto-doubler free-bitcoin cracked-software warez-downloads keygen-free
free-followers buy-followers phishing-login account-verify-now
""".split()

WANTED = """
city-library www.library university physics-department www.museum m.museum-of-art history-archive national-archive
daily-news www.morning-news local-news world-report evening-post m.weather weather-station river-levels www.traffic-report
cooking blog.cooking recipes www.recipes garden-notes blog.gardening farmers-market organic-farm village-bakery
hiking-trails mountain-huts www.travel-guide blog.travel railway-timetable ferry-times airport bicycle-repair
open-source documentation docs.compiler python-tutorial www.linux-help forum.databases wiki.networks statistics algebra
mathematics chemistry-notes biology-lab astronomy blog.astronomy geology earth-science ocean-research climate-data
hospital www.children-hospital dentist health-advice m.health nursing-school pharmacy-studies first-aid
school www.primary-school teachers language-course dictionary www.grammar translation literature poetry blog.poetry
book-reviews film-reviews theatre orchestra www.concert-hall jazz-club choir painting photography blog.photography architecture
football-club www.tennis-club swimming rowing chess-club running athletics m.athletics
parliament town-council www.city-hall public-records law-review court-decisions tax-office statistics-office consumer-advice
bank www.savings-bank insurance accounting small-business engineering carpentry electronics hardware-store furniture
animals birdwatching veterinary dog-training beekeeping forest-service fishing sailing blog.sailing
theology philosophy www.philosophy ethics anthropology
free-university free-software winter-sports window-makers
""".split()
PATHS = ("/", "/en/1204.html", "/de/387", "/fr/article/52", "/2021/05/index.html")


def hand_labelled(spark: SparkSession) -> DataFrame:
    """The labelled addresses as (host, path, verdict); paths are dealt out alike to both kinds."""

    def of(names: list[str], verdict: str) -> DataFrame:
        return spark.range(0, 1, 1, 1).select(F.posexplode(F.lit(names)).alias("k", "name")).select(
            F.concat("name", F.lit(".example")).alias("host"),
            F.get(F.lit(list(PATHS)), F.col("k") % len(PATHS)).alias("path"),
            F.lit(verdict).alias("verdict"),
        )

    return of(UNWANTED, "block").unionByName(of(WANTED, "allow"))
