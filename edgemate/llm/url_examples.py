"""A small labelled URL dataset to bootstrap the filter until reviewed URLs are available.

The sites are synthetic and use reserved example domains. Each appears with a typical path and with
neutral paths, so only its wording distinguishes the classes. Most real site names carry no signal,
so the dataset also includes benign sites with random names, which train the model to allow unseen
names. Random names containing one blocked keyword train it to block on that keyword alone,
regardless of the surrounding text.
"""

import random
from collections.abc import Iterator
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from edgemate.plans.literals import create_report_table

# Site names with a typical page: gambling, drug spam, adult content, piracy, scams and link farms.
BLOCKED_SITES = """
royal-casino/bonus-codes casinoworld/live-roulette best-online-casino/no-deposit
lucky-slots/free-spins jackpot-slots777/play-now pokerstakes/real-money sports-betting/best-odds
bet-and-win/signup-bonus lotto-winner/claim-prize holdem-poker/cash-tables
roulette-bonus/promo jackpot-lotto/lucky-numbers live-betting/accumulator
discount-pills/order-now diet-pills-shop/lose-weight-fast cheap-meds/no-prescription
buy-viagra/generic-cialis rx-pharmacy-cheap/painkillers steroids-for-sale/buy
viagra-cialis/discount anabolic-steroids/order generic-meds/overnight
xxx-videos/hardcore free-porn/hd-clips porntube/amateur-sex adult-cams/live-girls
hot-escorts/call-now sexy-singles/hookup nude-pics/gallery-xxx adult-dating/meet-tonight
vip-escorts/rates nude-sex-chat/join
warez-zone/keygen-crack cracked-apps/serial-keys torrent-pirate/full-movie free-downloadz/nulled
warezlinks/new-cracks keygen-warez/activator piratetorrents/magnet
replica-watches/cheap-fakes payday-loans/instant-cash get-rich-quick/easy-money
free-bitcoin/double-your-crypto win-a-prize/you-are-a-winner free-giftcards/claim-now
verify-account-login/confirm-password buy-followers/cheap-likes seo-backlinks/link-farm
click-ads-earn/spam-traffic replica-bags/outlet instant-payday/no-credit-check
""".split()

# Site names with a typical page: news, reference, science, public bodies, hobbies and software.
ALLOWED_SITES = """
daily-herald/politics/election morningpost/world/summit city-gazette/local/council
encyclopedia/wiki/photosynthesis dictionary/words/etymology library/catalogue/authors
university/courses/algebra physics-journal/articles/neutrinos museum/exhibitions/bronze-age
history-archive/letters/1848 statistics-office/reports/census parliament/debates/budget
hospital/patients/visiting health-service/advice/vaccination weather/forecast/weekend
railway/timetable/northern travel-notes/portugal/lisbon kitchen-recipes/bread/sourdough
garden-club/roses/pruning chess-society/openings/sicilian football-league/results/season
orchestra/concerts/symphony book-reviews/novels/translation film-institute/essays/silent-era
developer-docs/reference/functions opensource/projects/compiler forum/threads/bicycle-repair
school/teachers/lessons wildlife-trust/birds/migration astronomy/planets/saturn
economics-review/trade/inflation law-faculty/cases/contracts architecture/bridges/concrete
zeitung/wirtschaft/handel bibliotheque/histoire/revolution periodico/cultura/teatro
mathematics/theorems/primes
""".split()

# Keywords that are sufficient on their own to label a site as blocked.
BLOCKED_KEYWORDS = """
casino roulette jackpot poker betting lotto viagra steroids xxx porn escorts warez keygen payday
""".split()

# URL components used to generate variants of each site.
NEUTRAL_PAGES = "/", "/index.html", "/en/about", "/2019/07/4835", "/page/162/"
PREFIXES = "", "www.", "m.", "blog.", "www."
DOMAINS = "example.com", "example.net", "example.org"
RANDOM_URLS = 2800
URLS_PER_KEYWORD = 100


def starter_urls(spark: SparkSession) -> DataFrame:
    """Return ``(url, blocked)`` training rows for ``learn_url_model``."""
    prefixes = cycle(PREFIXES)
    domains = cycle(DOMAINS)
    rows = [
        (f"https://{next(prefixes)}{site}{next(domains)}{path}", blocked)
        for site, path, blocked in (*_listed_pages(), *_random_pages())
    ]
    return create_report_table(spark, rows, "url string, blocked boolean")


def _listed_pages() -> Iterator[tuple[str, str, bool]]:
    for sites, blocked in ((BLOCKED_SITES, True), (ALLOWED_SITES, False)):
        for name, page in (site.split("/", 1) for site in sites):
            yield from (
                (f"{name}.", path, blocked) for path in (f"/{page}", *NEUTRAL_PAGES)
            )
            yield "", f"/{name}/{page}", blocked


def _random_pages() -> Iterator[tuple[str, str, bool]]:
    """Yield pages with one-off names built from allowed-site fragments, to avoid memorization."""
    rng = random.Random(0)
    source_text = "".join(ALLOWED_SITES).replace("/", "")

    def generate_name(keyword: str = "") -> str:
        starts = rng.choices(
            range(len(source_text)), k=rng.randint(2, 6) - 2 * bool(keyword)
        )
        fragments = [source_text[start : start + rng.randint(2, 3)] for start in starts]
        fragments.insert(rng.randint(0, len(fragments)), keyword)
        return "".join(fragments)

    for keyword in [""] * RANDOM_URLS + BLOCKED_KEYWORDS * URLS_PER_KEYWORD:
        page = rng.choice([f"/{generate_name()}", *NEUTRAL_PAGES])
        in_host = (f"{generate_name(keyword)}.", page)
        in_path = (f"{generate_name()}.", f"/{generate_name(keyword)}{page}")
        yield *rng.choice([in_host, in_path]), bool(keyword)
