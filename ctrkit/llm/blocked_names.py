"""Names of hosts not wanted in a corpus, by category, as data.

An entry is one word, or several with hyphens, in lower case. It stands for every
host that has it as a name of its own or as whole words of a hyphenated one:
``casino`` fits ``casino.example`` and ``best-casino-4u.example``, not
``casinoroyale.example``. Words that ordinary sites use as well (``sex``,
``slots``, ``pharmacy``, ``spam``) stand only together with others.
"""

CATEGORIES = {
    "gambling": """
        baccarat bets betting blackjack bookmaker bookmakers casino casinos craps jackpot jackpots kasino poker pokies
        roulette sportsbook sportsbooks sportwetten togel
        free-bet live-bet sports-bet bet-now bet-online online-bet free-slots online-slots slots-online slot-gacor
        slot-machine slot-machines slot-online free-spins scratch-cards online-lottery online-bingo online-gambling
        1xbet 22bet 888casino 888poker 888sport bet365 betclic betfair betfred betmgm betonline betsson betvictor betway
        bodog bovada bwin draftkings dafabet fanduel fonbet freebets ggpoker ladbrokes leovegas marathonbet melbet
        mostbet netbet onlinecasino paddypower parimatch partypoker pinnaclesports pokerstars sbobet sportingbet
        tipico unibet williamhill winamax
    """,
    "ads": """
        ad ads adserver adservers adserving adservice adtech adtracker adtracking advertising adverts banners clickbank
        popads popunder popunders
        ad-network ad-server ad-tracker ad-tracking click-tracker click-tracking clicktrack pop-under
        tracking-pixel
        2mdn adcolony adform admob adnxs adroll adsafeprotected adsrvr adsterra adthrive amazon-adsystem
        applovin bidswitch bluekai casalemedia chartbeat criteo demdex doubleclick doubleverify exoclick exosrv
        googleadservices googlesyndication googletagservices gumgum imrworldwide indexww inmobi krxd mathtag
        mgid moatads openx outbrain popcash propellerads pubmatic quantserve revcontent rlcdn rubiconproject scorecardresearch
        serving-sys sharethrough smartadserver sovrn taboola teads tradedoubler trafficjunky tribalfusion
        yieldmo zedo zergnet
    """,
    "adult": """
        bdsm camgirl camgirls camsex cuckold escorts fetish hentai hookups milf milfs nudes porn porno pornos
        pornstar pornstars sexcam sexcams sexchat sexshop sexvideo sexvideos webcamsex xxx
        adult-cams adult-chat adult-dating adult-movies adult-toys adult-video adult-videos free-sex live-sex nude-girls
        nude-pics sex-cam sex-cams sex-chat sex-dating sex-movies sex-shop sex-toys sex-video sex-videos
        adultfriendfinder beeg bongacams brazzers cam4 camsoda chaturbate eporner fapello livejasmin motherless myfreecams
        naughtyamerica nhentai onlyfans pornhub pornhd porntube redtube rule34 spankbang stripchat tnaflix tube8 txxx
        xhamster xnxx xvideos youjizz youporn
    """,
    "pharmacy": """
        cialis kamagra levitra pills sildenafil tadalafil tramadol-online vardenafil viagra xanax-online
        buy-drugs buy-meds buy-steroids canada-pharmacy canadian-pharmacy cheap-drugs cheap-meds cheap-pharmacy
        cheap-tablets diet-pill discount-meds discount-pharmacy generic-meds male-enhancement meds-online no-prescription
        online-meds online-pharmacy penis-enlargement pharmacy-online rx-online weight-loss-fast
        canadianpharmacy cheapmeds cheappills dietpills onlinepharmacy rxonline
    """,
    "spam": """
        backlinks clickbait linkfarm spamdexing spamfarm warez
        article-spinner buy-backlinks buy-followers buy-likes cheap-followers cheap-replica content-farm crypto-doubler
        earn-money-fast essay-writing-service fake-watches fast-cash free-gift-cards free-iphone free-money free-ringtones
        get-rich get-rich-quick link-farm make-money-fast make-money-online miracle-cure payday-loan payday-loans
        quick-cash replica-bags replica-handbags replica-watches seo-links seo-spam spam-blog spam-farm spam-links
        spam-site work-from-home-jobs you-won
    """,
}


def blocked_names() -> list[str]:
    """The entries of all categories, each once."""
    return sorted({name for names in CATEGORIES.values() for name in names.split()})
