"""Default vocabulary lists for data generation."""

from __future__ import annotations

from itertools import product


def _combinations(*word_lists: str) -> tuple[str, ...]:
    return tuple(
        " ".join(words) for words in product(*(text.split() for text in word_lists))
    )


# Standard codes, colours and locations in sampling order. The published query results depend
# on both the values and their order.
SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY")
PRIORITIES = ("1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW")
MODES = ("REG AIR", "AIR", "RAIL", "TRUCK", "MAIL", "FOB", "SHIP")
INSTRUCTIONS = ("DELIVER IN PERSON", "COLLECT COD", "TAKE BACK RETURN", "NONE")
CONTAINERS = _combinations("SM LG MED JUMBO WRAP", "CASE BOX BAG JAR PACK PKG CAN DRUM")
TYPES = _combinations(
    "STANDARD SMALL MEDIUM LARGE ECONOMY PROMO",
    "ANODIZED BURNISHED PLATED POLISHED BRUSHED",
    "TIN NICKEL BRASS STEEL COPPER",
)
COLOURS = tuple("""
    almond antique aquamarine azure beige bisque black blanched blue blush brown burlywood
    burnished chartreuse chiffon chocolate coral cornflower cornsilk cream cyan dark deep dim
    dodger drab firebrick floral forest frosted gainsboro ghost goldenrod green grey honeydew hot
    indian ivory khaki lace lavender lawn lemon light lime linen magenta maroon medium metallic
    midnight mint misty moccasin navajo navy olive orange orchid pale papaya peach peru pink plum
    powder puff purple red rose rosy royal saddle salmon sandy seashell sienna sky slate smoke
    snow spring steel tan thistle tomato turquoise violet wheat white yellow
    """.split())
REGIONS = ("AFRICA", "AMERICA", "ASIA", "EUROPE", "MIDDLE EAST")
NATION_TO_REGION = {
    "ALGERIA": "AFRICA",
    "ARGENTINA": "AMERICA",
    "BRAZIL": "AMERICA",
    "CANADA": "AMERICA",
    "EGYPT": "MIDDLE EAST",
    "ETHIOPIA": "AFRICA",
    "FRANCE": "EUROPE",
    "GERMANY": "EUROPE",
    "INDIA": "ASIA",
    "INDONESIA": "ASIA",
    "IRAN": "MIDDLE EAST",
    "IRAQ": "MIDDLE EAST",
    "JAPAN": "ASIA",
    "JORDAN": "MIDDLE EAST",
    "KENYA": "AFRICA",
    "MOROCCO": "AFRICA",
    "MOZAMBIQUE": "AFRICA",
    "PERU": "AMERICA",
    "CHINA": "ASIA",
    "ROMANIA": "EUROPE",
    "SAUDI ARABIA": "MIDDLE EAST",
    "VIETNAM": "ASIA",
    "RUSSIA": "EUROPE",
    "UNITED KINGDOM": "EUROPE",
    "UNITED STATES": "AMERICA",
}

# Keywords that the customer distribution query matches in order comments.
REMARK_ADJECTIVES = ("special", "pending", "unusual", "express")
REMARK_NOUNS = ("packages", "requests", "accounts", "deposits")

# A small grammar for generating comments. Each list maps tokens to weights.
GRAMMAR = {
    "sentences": {"NP VP T": 4, "NP VP P NP T": 3, "NP VP NP T": 2},
    "noun_phrases": {"N": 3, "J N": 5, "D J N": 2},
    "verb_phrases": {"V": 5, "V D": 3, "X V": 1},
    "nouns": {
        **dict.fromkeys(REMARK_NOUNS, 4),
        **dict.fromkeys(
            "bales cargoes claims drums labels loads rates sacks slips".split(), 3
        ),
    },
    "adjectives": {
        **dict.fromkeys(REMARK_ADJECTIVES, 2),
        **dict.fromkeys(
            "bonded empty insured late prepaid rush weekly wrapped".split(), 2
        ),
    },
    "verbs": dict.fromkeys(
        "arrive board dock expire leave move sail unload wait".split(), 1
    ),
    "adverbs": dict.fromkeys(
        "already duly often partly promptly safely soon".split(), 1
    ),
    "prepositions": dict.fromkeys("aboard after at before inside near with".split(), 1),
    "auxiliaries": dict.fromkeys("can may must will".split(), 1),
    "terminators": {".": 12, ";": 2, "!": 1},
}
