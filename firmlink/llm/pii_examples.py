"""Generate synthetic sentences with labeled PII, for training when no annotated text is available.

In a template, # stands for a random digit, ^ for an uppercase letter, ~ for a lowercase letter,
% for a hexadecimal digit and * for a letter or digit. None of the values is real.
"""

import json
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_EXAMPLES = 6_000

_PLACEHOLDERS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits * 2,
}

_NEUTRAL_CONTEXTS = [
    "",
    "~~~~ ~~ ",
    "It is ",
    "~~~~~, ~~~~~~~ ",
    "~~~. ",
    "and then ",
    "^~~~~~ ~~~~~~~~ ",
]
_NON_PII_CONTEXTS = [
    "Order no. ",
    "invoice ",
    "ISBN ",
    "serial: ",
    "ticket ",
    "Ref: ",
    "version ",
    "commit ",
    "tracking number ",
    "checksum=",
    'sha = "',
    "build ",
    "total: ",
    "on pages ",
    "item ",
    "$",
]
_PII_CONTEXTS = {
    "email": ["Write to ", "e-mail: ", "contact ", "You can reach me via "],
    "ip": ["IP ", "from address ", "client: ", "the server at "],
    "card": ["card number ", "Visa: ", "my credit card is ", "Karte "],
    "phone": [
        "Call me on ",
        "Tel. ",
        "phone: ",
        "mobile ",
        "Fax ",
        "Telefon: ",
        "please dial ",
    ],
    "national_id": ["SSN ", "ssn: ", "social security number ", "tax id "],
    "account": ["IBAN ", "IBAN: ", "transfer it to ", "bank account "],
    "secret": [
        "password=",
        "Password: ",
        'token = "',
        "api_key=",
        "secret: '",
        "pwd=",
        'key: "',
    ],
}
# Unambiguous templates are PII unless the context indicates otherwise; ambiguous ones need a PII cue.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~##(at)~~~~(dot)org",
        "~~~~~~ at ~~~~~~~ dot net",
        "~~~~[at]~~~~~~~.com",
        "~~~~_~~ AT ~~~~ DOT co DOT uk",
        "~~~~ at ~~~~~ [dot] com",
        "~~~~~ AT ~~~~~~(dot)net",
    ],
    "ip": [
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "2001:db8::%%%%:%%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ],
    "phone": ["(###) ###-####", "###-###-####", "###.###.####", "(###)###-####"],
    "national_id": ["###-##-####"],
    "account": [
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "FR## #### #### #### #### ###",
    ],
    "secret": [
        "AKIA" + "^" * 16,
        "AKIA^^#^^^^#^^^^^#^^",
        "ghp_#" + "*" * 35,
        "sk-#" + "*" * 31,
    ],
}
_AMBIGUOUS_TEMPLATES = {
    "email": [
        "~~~ at ~~~~~.org",
        "~~~~~~ at ~~~~~~~~.com",
        "~~~~~~~~~ at ~~~.~~~~~~~~~.net",
    ],
    "card": [
        "#### #### #### ####",
        "####-####-####-####",
        "#" * 16,
        "#### ###### #####",
    ],
    "phone": [
        "#" * 10,
        "### ### ####",
        "0## #######",
        "0# ## ## ## ##",
        "0###/######",
        "###-####",
    ],
    "national_id": ["#" * 9, "### ## ####"],
    "secret": [
        *("#" + "%" * n for n in (17, 31, 39)),
        "#" + "*" * 23,
        "^~~~~~##!",
        "~~~~~~#",
    ],
}
_NON_PII_TEMPLATES = [
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/1#/20##",
    "19##-20##",
    "1#:##:##",
    "20##-0#-1# 1#:##:##",
    "#.#",
    "#.##.#",
    "##",
    "####",
    "#,###,###",
    "### ### ###",
    "#####.##",
    "#.########",
    "#",
    "## ## ##",
    "978-#-###-#####-#",
    "3##.4##.#.##",
    "#.#.#.7##",
    "+# ###",
    "^^-####-^^",
    "^^^#_~~~~~~~_~~~~~~~",
    "~~~~~~~~",
    "^~~~~~~~~~",
    "~~~~-~~~~~~-~~~~-20##",
    "https://~~~~~~.example/~~~~",
    "look at ~~~~.com",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
]


def _build_patterns() -> list[dict]:
    """Pair each template with context prefixes and a PII kind (None for negative examples)."""
    patterns = [
        (None, template, [*_NEUTRAL_CONTEXTS, *_NON_PII_CONTEXTS, "Note: ", "~~~~="])
        for template in _NON_PII_TEMPLATES
    ]
    for kind, templates in _UNAMBIGUOUS_TEMPLATES.items():
        patterns += [
            (kind, template, _NEUTRAL_CONTEXTS + _PII_CONTEXTS[kind])
            for template in templates
        ]
    for kind in ("phone", "national_id"):
        patterns += [
            (None, template, _NON_PII_CONTEXTS)
            for template in _UNAMBIGUOUS_TEMPLATES[kind]
        ]
    for kind, templates in _AMBIGUOUS_TEMPLATES.items():
        patterns += [(kind, template, _PII_CONTEXTS[kind]) for template in templates]
        patterns += [
            (None, template, _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS)
            for template in templates
        ]
    pii_prefixes = [
        prefix
        for kind, prefixes in _PII_CONTEXTS.items()
        if kind != "secret"
        for prefix in prefixes
    ]
    patterns += [(None, template, pii_prefixes) for template in _NON_PII_TEMPLATES[:10]]
    for template in ("us at ~~~~~~~.com", "them at ~~~.~~~~~~~~~.org"):
        patterns.append((None, template, _PII_CONTEXTS["email"]))
    return [
        {"kind": kind, "shape": template, "leads": prefixes}
        for kind, template, prefixes in patterns
    ]


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = NUM_EXAMPLES
) -> DataFrame:
    """Return (text, spans) rows, where `spans` lists the (kind, start, end) of each PII span."""
    patterns = _build_patterns()
    schema = "array<struct<kind: string, shape: string, leads: array<string>>>"
    pattern = F.from_json(F.lit(json.dumps(patterns)), schema)[
        F.expr(f"int(id % {len(patterns)})")
    ]
    placeholder_cases = " ".join(
        f"WHEN '{placeholder}' THEN substr('{alphabet}', 1 + pmod(hash(id, place), {len(alphabet)}), 1)"
        for placeholder, alphabet in _PLACEHOLDERS.items()
    )
    suffix_sql = "array('', '. ^~~~ ~~', ' ~~~~ ~~~', ', ~~~~~')[pmod(hash(id, -2), 4)]"
    chars_sql = f"split(lead || shape || {suffix_sql}, '')"
    text_sql = f"concat_ws('', transform({chars_sql}, (mark, place) -> CASE mark {placeholder_cases} ELSE mark END))"
    span_sql = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead || shape))"
    return (
        spark.range(num_examples)
        .select("id", F.inline(F.array(pattern)))
        .withColumn("lead", F.expr("leads[pmod(hash(id, -1), size(leads))]"))
        .selectExpr(
            f"{text_sql} AS text",
            f"if(kind IS NULL, array(), array({span_sql})) AS spans",
        )
    )
