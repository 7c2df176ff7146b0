"""Synthetic PII and hard negatives embedded in filler text, for training without labeled data."""

import random
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from adrank.functions.arrays import json_literal
from adrank.llm.pii.candidates import CONTEXT_KEYWORDS

# Each template placeholder expands to a random character from its set, and "?" to a Luhn check
# digit. ";" and "!" expand to an empty string half of the time, so that lengths vary.
_TEMPLATE_CHARSETS = {
    "#": string.digits,
    ";": (*string.digits, *[""] * 10),
    "+": "23456789",
    "~": string.ascii_lowercase,
    "!": (*string.ascii_lowercase, *[""] * 26),
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + "234567",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}


class _Formats(NamedTuple):
    """Value templates: ``evident`` ones need no context; ``announced`` ones need a keyword prefix."""

    evident: tuple[str, ...]
    announced: tuple[str, ...] = ()


_FORMATS = {
    "email": _Formats(
        (
            "~~!!!!! [at] ~~~!!!!! [dot] com",
            "~!!!.~~!!!(at)~~~!!!!.org",
            "~~!!!!! at ~~~!!!! dot net",
            "~~~!!;; @ ~~~!!!!.de",
        ),
        ("~~!!!!! at ~~~!!!!!.com",),
    ),
    "ip": _Formats(
        (
            "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2%%%:%%%::%%%%:%%",
            "fe80::%%%%:%%%",
        )
    ),
    "card": _Formats(
        (
            "4##############?",
            "5##############?",
            "37############?",
            "4###########?",
            "4### #### #### ###?",
            "5###-####-####-###?",
            "37## ###### ####?",
        )
    ),
    "phone": _Formats(
        (
            "(+##) ###-####",
            "+##-###-####",
            "+##.###.####",
            "0+ ## ## ## ##",
            "0+#; ###; ####",
        ),
        ("+#########", "###-####", "+## ### ###", "0+#;/######;;"),
    ),
    "national_id": _Formats(("###-##-####",), ("#########", "### ## ####")),
    "iban": _Formats(
        (
            "DE####################",
            "GB## ^^^^ #### #### #### ##",
            "FR## #### #### #### #### #### ###",
        )
    ),
    "secret": _Formats(
        ("AKIA" + "&" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
        ("%" * 18, "%" * 32, "%" * 40, "&" * 40, "*" * 8, "*" * 24, "~~~~!!!!##;;"),
    ),
    None: _Formats(
        (
            "20##-0+-1#",
            "1#.0+.20##",
            "0+/1#/19##",
            "19##-20##",
            "1#:+#:+#",
            "+#.#.####.###",
            "9##.+##.+##.###",
            "1#.##.###",
            "+.###.###",
            "+ ### ### ###",
            "20##-0+-1# 1#:+#",
            "+###-####",
            "#;;.######;;;;;;",
            "+# ## ## ## ##",
            "19## 19## 20## 20##",
            "978-#-###-#####-#",
            "0.0#####;;;;;;;;",
            "00#####;;;;;;",
            "+######;;;;;;",
            "+########",
            "+#########",
            "1############",
            "################",
            "#### #### #### ####",
            "^^##^^^^####",
            "%" * 32,
            "%" * 40,
            "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
            "~~~~~~_~~~~~_v#_~~~~",
            "~~~~~~~~~~~~~~~~##",
            "https://~~~~~~.org/~~~~/#######",
            "~~~~: ^~~~~~!!!!!!",
            "~~~~~=~~~~!!!!##;;",
            "~~!!!!! at ~~~!!!!!.com",
        ),
        ("+##-###-####", "###-##-####"),
    ),
}

_FILLER_WORDS = (
    "the report was sent on and with for our der und mit les pour una con".split()
)
_PREFIXES = (" ", ": ", "=", ' = "', " is ", " number ")
_SUFFIXES = (" ", ". ", ", ", '" ', "\n", "!! ")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 5_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, about half hard negatives."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(count)]
    schema = (
        "array<struct<text:string,spans:array<struct<kind:string,start:int,end:int>>>>"
    )
    return spark.range(1, numPartitions=1).select(inline(json_literal(rows, schema)))


def _generate_example(rng: random.Random) -> dict:
    kind = rng.choice(list(_FORMATS)) if rng.random() < 0.55 else None
    standalone, contextual = _FORMATS[kind]
    prefix = "".join(
        f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randrange(4))
    )
    if has_keyword := rng.random() < 0.5:
        prefix += rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(_PREFIXES)
    value = _fill_template(
        rng.choice(standalone + contextual if has_keyword else standalone), rng
    )
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    text = prefix + value + rng.choice(_SUFFIXES) + rng.choice(_FILLER_WORDS)
    return {"text": text, "spans": [span] if kind else []}


def _fill_template(template: str, rng: random.Random) -> str:
    value = "".join(rng.choice(_TEMPLATE_CHARSETS.get(char, char)) for char in template)
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    total = sum(sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits))
    return value.replace("?", str(-total % 10))
