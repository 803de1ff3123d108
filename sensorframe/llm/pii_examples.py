"""Synthetic labelled sentences for bootstrapping a span model when no annotated text is available.

All values are randomly generated from the templates below, not taken from real people. In a template, ``#`` is a digit,
``N`` a digit from 2 to 9, ``H`` a hex digit, ``B`` a number up to 255, ``W`` a word and ``L`` the Luhn check digit.
"""

from __future__ import annotations

import json
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

N_EXAMPLES = 6000

# Formats that are PII unless the context indicates otherwise.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "W at W dot com",
        "W.W at W dot co dot uk",
        "W [at] W [dot] org",
        "W##[at]W.net",
        "W(at)W(dot)de",
        "W {at} W {dot} W",
        "W_W @ W.fr",
        "W.W at W.com",
        "W_W at W.org",
        "W## at W.net",
        "W.W at W.co.uk",
    ),
    "ip": (
        "2###:HHHH:HHHH:HHHH:HHH:HHHH:HH:HHHH",
        "2###:HHH::HHH",
        "fe80::HHHH:HHHH:HHHH:HHHH",
        "2###:HHH:HHHH::H:HH",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "B dot B dot B dot B",
    ),
    "card": (
        "4##############L",
        "5##############L",
        "37############L",
        "6##############L",
        "4###.####.####.###L",
        "5### - #### - #### - ###L",
        "4###/####/####/###L",
        "4### #### #### ###L",
        "5###-####-####-###L",
    ),
    "phone": (
        "(N##) N##-####",
        "(N##)N##-####",
        "+1 (###) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "(0N#) #### ####",
        "0N## / #######",
        "00N# N## #######",
    ),
}
# Formats that are PII only when preceded by a PII context keyword.
AMBIGUOUS_TEMPLATES = {
    "email": ("W at W dot W", "W at W.com", "W at W.W.edu", "W at W.nl", "W.W at W.W"),
    "ip": ("B-B-B-B",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "9##############L",
        "1##############L",
    ),
    "phone": (
        "N#########",
        "N## ####",
        "N##-####",
        "N## ### ###",
        "0N#########",
        "N## ## ## ##",
    ),
}
NON_PII_TEMPLATES = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/2#/20##",
    "19##-20##",
    "19## 19## 20##",
    "20##-1#-0N 1#",
    "1#:3#:0#",
    "N:4#:1#",
    "HH:HH:HH:HH:HH:H#",
    "978-#-###-#####-#",
    "978##########",
    "1#########",
    "1############",
    "N.#.1#.N###",
    "N#.#.####",
    "N,###,###,###",
    "N######",
    "N#####.##",
    "#.########",
    "N## - N###",
    "N#### ####",
    "# # # # # #",
    "N# N# N# N#",
    "9##.B.B.B",
    "B.B.7##.B",
    "##################",
    "N###-N###",
    "N####-####",
    "# # # # # # # # # # # #",
    "# ## # ### # ## #",
    "N#.# N#.# N#.#",
)
# Prose that resembles an obfuscated email address: websites, times, prices and a missing space after a full stop.
NON_PII_PHRASES = (
    "us at W.com",
    "available at W.W.org",
    "online at W.W",
    "W at www.W.com",
    "W at N.##",
    "W at 1#.3#pm",
    "W## at N#.#",
    "W at N.#.#",
    "W at W.Then",
    "W.W at W.It",
    "N# at W.The",
)

PII_PREFIXES = {
    "email": ("Email: ", "write to ", "contact me via ", "courriel : ", "correo "),
    "ip": ("IP ", "login from ", "the server is ", "Adresse: ", "host "),
    "card": ("card number ", "Visa: ", "Kreditkarte ", "carte bancaire ", "tarjeta "),
    "phone": ("Phone: ", "call us on ", "Tel. ", "appelez le ", "móvil ", "fax "),
}
NON_PII_PREFIXES = (
    "order no. ",
    "Invoice ",
    "serial ",
    "tracking id ",
    "Bestellung ",
    "pedido ",
    "#",
    "$",
)
UNITS = (" EUR", " bytes", " km", "%")
WORDS = (
    "alder",
    "birch",
    "cedar",
    "elm",
    "fern",
    "hazel",
    "ivy",
    "maple",
    "oak",
    "pine",
    "rowan",
    "willow",
)

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = N_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate sentences with one templated value each, as ``text`` and its PII ``spans``, if any."""
    rng = random.Random(seed)
    examples_json = json.dumps([_generate_example(rng) for _ in range(n_examples)])
    return spark.range(1).select(
        F.inline(F.from_json(F.lit(examples_json), f"array<struct<{LABELLED_SCHEMA}>>"))
    )


def _generate_example(rng: random.Random) -> dict:
    kind = rng.choice(list(UNAMBIGUOUS_TEMPLATES))
    non_pii_groups = (
        [NON_PII_TEMPLATES, NON_PII_PHRASES] if kind == "email" else [NON_PII_TEMPLATES]
    )
    templates = rng.choice(
        [UNAMBIGUOUS_TEMPLATES[kind], AMBIGUOUS_TEMPLATES[kind], *non_pii_groups]
    )
    context = rng.choices(["plain", "announced", "harmless", "measured"], [5, 3, 1, 1])[
        0
    ]
    prefix = rng.choice(
        {"announced": PII_PREFIXES[kind], "harmless": NON_PII_PREFIXES}.get(
            context, ("",)
        )
    )
    suffix = rng.choice(UNITS if context == "measured" else ("", ".", ","))
    leading_text = f"{rng.choice(WORDS)} {prefix}"
    value = _fill_template(rng.choice(templates), rng)
    is_pii = templates not in non_pii_groups and context == "announced"
    is_pii |= templates is UNAMBIGUOUS_TEMPLATES[kind] and (
        context == "plain" or kind in ("email", "ip")
    )
    spans = (
        [
            {
                "kind": kind,
                "start": len(leading_text),
                "end": len(leading_text) + len(value),
            }
        ]
        if is_pii
        else []
    )
    return {
        "text": f"{leading_text}{value}{suffix} {rng.choice(WORDS)}",
        "spans": spans,
    }


def _fill_template(template: str, rng: random.Random) -> str:
    choices = {
        "#": range(10),
        "N": range(2, 10),
        "H": "0123456789abcdef",
        "B": range(256),
        "W": WORDS,
    }
    value = "".join(
        str(rng.choice(choices[symbol])) if symbol in choices else symbol
        for symbol in template
    )
    weighted = (
        int(digit) * (2 - index % 2)
        for index, digit in enumerate(reversed(re.findall("[0-9]", value)))
    )
    return value.replace(
        "L", str(-sum(term - 9 * (term > 9) for term in weighted) % 10)
    )
