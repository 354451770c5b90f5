"""A small table of invented web addresses to train the URL filter: what kind of site a name sounds like."""

#: Gambling, adult content, dubious medicine and loans, advertising and tracking, spam and pirated software.
UNWANTED_SITES = """
casino-royal online-casino casino-slots free-casino live-casino best-bets free-bets sports-betting betting-tips
poker-win win-jackpot lotto-win slots-bonus adult-video adult-dating xxx-adult adult-chat sexy-cams porn-tube hot-porn
free-porn escort-girls cheap-pills pills-online cheap-viagra buy-pills diet-pills cheap-meds replica-watches
payday-loans quick-loans ads-server ads-click banner-ads track-ads click-track popup-ads ad-tracker ads-pixel
spam-links spam-mail link-farm seo-farm free-backlinks free-money win-iphone free-prize hacked-cracks warez-download
crack-keygen torrent-movies
""".split()

#: Ordinary sites.
WANTED_SITES = """
city-library river-news daily-herald university open-science history-museum garden-notes the-kitchen mountain-trails
weather train-times health-service encyclopedia code-forum python-docs astronomy teachers theatre parliament
bird-watch orchestra mathematics novel-readers woodwork translation the-other-one nation blog-station information
education engineering neighbours photo-album football-club chess-club law-review there-and-then this-one another-thing
something-other northern-herald southern-star the-thing-is inner-earth reading-together other-nations this-station
western-union-hall stone-bridge morning-edition breathing thunder weathering whether-report thirteen-streets
another-letter onion-soup tension-rods ballet-school winter-sports adventure-travel advice-centre printing-house
""".split()


def addresses(sites: list[str]) -> list[str]:
    """Each site in a few usual forms, so that only its name tells the two kinds apart."""
    forms = ("https://{}.com/", "http://www.{}.org/en/{}.html", "https://m.{}.net/de/{}/", "http://blog.{}.com/fr/{}",
             "https://{}.org/es/{}")
    return [form.format(site, 37 * n) for n, site in enumerate(sites, start=1) for form in forms]
