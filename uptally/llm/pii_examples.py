"""Fully synthetic PII training examples, for use when no annotated documents are available.

Half of the examples contain PII in a format that the fixed rules miss. The rest are hard
negatives, such as dates, versions, order numbers and checksums.
"""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from uptally.llm.pii_candidates import (
    COMMON_DOMAINS,
    CUES,
    NON_PII_CUES,
    iban_remainder,
    luhn_remainder,
)

# Template placeholders: <d4> is four random characters from alphabet "d" below, <w> is a word,
# and <t> is a top-level domain.
ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "u": string.ascii_uppercase,
    "U": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
}
# Templates labelled as PII unless the preceding context indicates otherwise.
PII_TEMPLATES = {
    "email": (
        "<w> [at] <w> [dot] <t>|<w>.<w>(at)<w>.<t>|<w><d2> at <w> dot <t>|<w> @ <w>.<t>"
        "|<w>_<w>[at]<w>[dot]<w>[dot]<t>|<w> AT <w> DOT <t>|<w>é<w>.<d2>@<w>.<w>.<t>"
        "|<w>.<w> at <w> dot <w> dot <t>|<w> (at) <w> (dot) <t>|ü<w>@<w>.<t>"
    ),
    "ip": (
        "2001:<h3>:<h4>:<h4>:<h4>:<h4>:<h3>:<h4>|2a<h2>:<h4>::<h4>:<h2>|fe80::<h4>:<h4>:<h4>:<h4>"
        "|1<d2>[.]<d2>[.]<d1>[.]1<d2>"
    ),
    "card": (
        "<d16>|<d16>|<d4> <d4> <d4> <d4>|<d4>-<d4>-<d4>-<d4>|<d4>.<d4>.<d4>.<d4>|3<d3> <d6> <d5>"
    ),
    "phone": (
        "(<d3>) <d3>-<d4>|<n1><d2>-<d3>-<d4>|<n1><d2>.<d3>.<d4>|1-<d3>-<d3>-<d4>|0<d2> <d4> <d4>"
        "|0<n1> <d2> <d2> <d2> <d2>|0<d3>/<d7>|0<d2> <d8>|00<d2> <d3> <d7>"
    ),
    "national_id": "<d3>-<d2>-<d4>",
    "iban": "DE00<d18>|FR00 <d4> <d4> <d4> <d4> <d4> <d3>|GB00 <u4> <d4> <d4> <d4> <d2>|ES00<d20>",
    "secret": "<w>_<d1><a35>|<d1><a39>|<w>-<w>-<a24><d1>",
}
# Templates labelled as PII only when preceded by a cue for their kind.
AMBIGUOUS_TEMPLATES = {
    "email": "<w> at <w>.<t>",
    "card": "<d13>|<d15>|<d19>",
    "phone": "<d10>|<d11>|<d3> <d3> <d3>|<d3>-<d4>",
    "national_id": "<d9>|<d3> <d2> <d4>",
    "secret": "<h40>|<H40>|<h32>|<h64>|<U19><d1>|<w><d4>!|<a11><d1>|<h8>-<h4>-<h4>-<h4>-<h12>",
}
# Templates never labelled as PII.
NON_PII_TEMPLATES = (
    "20<d2>-0<n1>-1<d1>|1<d1>.0<n1>.19<d2>|0<n1>/2<d1>/20<d2>|19<d2>-20<d2>|1<d1>:3<d1>:0<d1>"
    "|20<d2>-1<d1>-0<n1> 1<d1>|19<d2> 19<d2> 20<d2>|<n1>.<d2>|<n1>.<d2>.<d4>|<n1>.<d8>|0.<d16>"
    "|<n3>.<n3>.9<d2>.<d3>|<n1> <d3> <d3>|<n2>.<d3>.<d3>|<d2>-<d2>|<d3>-<d3>|<n2> <n2> <n2> <n2>"
    "|978-<d1>-<d2>-<d6>-<d1>|978<d10>|1<d12>|<n1><d6>|<n1><d7>|<w>: <w><w><w>|<w> = <w>_<w>(<w>)"
    "|https://<w>.<t>/<w>/<w>-<w>-<d4>/<w>-<w>|<w>_<w>_<w>_<w>_<w><d1>|<w> at <w>.<w>|<u2><d14>"
    '|<w>::<h3>::<h2>|<w>@<n1>.<d2>.<d1>|<w>: <u3>-<n1>.0-<w>|<w>: <w>-<n1>.0|<w>="<w><w><w>"'
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `text` and ground-truth `spans` (`kind`, `start`, `end`). Deterministic per seed."""
    rng = Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(num_examples)])
    )


def _generate_example(rng: Random) -> dict:
    templates = rng.choice(
        [PII_TEMPLATES, PII_TEMPLATES, AMBIGUOUS_TEMPLATES, AMBIGUOUS_TEMPLATES, None]
    )
    pool = templates or {kind: NON_PII_TEMPLATES for kind in CUES}
    kind, template = rng.choice(
        [(kind, template) for kind in pool for template in pool[kind].split("|")]
    )
    cues = rng.choice([None, None, CUES[kind], CUES[kind], NON_PII_CUES])
    if templates is PII_TEMPLATES:
        is_pii = cues != NON_PII_CUES or kind in ("email", "ip", "iban")
    else:
        is_pii = templates is AMBIGUOUS_TEMPLATES and cues == CUES[kind]

    value = _fill_template(template, rng)
    if is_pii and kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    elif is_pii and kind == "card" and rng.random() < 0.5:
        value = value[:-1] + str(
            -luhn_remainder(re.findall("[0-9]", value[:-1] + "0")) % 10
        )

    before = _fill_template("<w> " * rng.randrange(8), rng)
    after = ""
    if cues:
        separator = rng.choice(
            [" ", ": ", " = ", "=", " is ", " number ", " <w> ", ' = "', ': "']
        )
        cue_prefix = rng.choice(cues.split()) + _fill_template(separator, rng)
        before += cue_prefix.upper() if rng.random() < 0.2 else cue_prefix
        after = '"' * cue_prefix.endswith('"')
    after += _fill_template(
        rng.choice(["", ".", ", <w>", " <w> <w>", "!", " <w>."]), rng
    )
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    return {"text": before + value + after, "spans": [span] if is_pii else []}


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1] == "t":
            return rng.choice(COMMON_DOMAINS.split())
        if match[1] == "w":
            syllable_range = range(rng.randint(1, 4))
            return "".join(
                rng.choice("bdfklmnprstv") + rng.choice("aeiou") for _ in syllable_range
            )
        return "".join(rng.choices(ALPHABETS[match[1]], k=int(match[2])))

    return re.sub(r"<(\w)(\d*)>", fill_placeholder, template)
