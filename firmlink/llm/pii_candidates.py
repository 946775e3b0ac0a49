"""Generate candidate PII spans and extract their format and context features.

Everything here is a row-level SQL expression. The regexes run in linear time and without
recursion, so text of any length can be scanned without truncation.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "national_id", "account", "secret")
CONTEXT_CHARACTERS = 32


def matches(value_sql: str, pattern: str) -> str:
    return f"{value_sql} RLIKE {_string_literal_sql(pattern)}"


def prefix_scan_sql(array_sql: str, combine_sql: str) -> str:
    """Build SQL for an inclusive prefix scan in O(log n) passes; `combine_sql` combines `x` and `y`."""
    return f"""aggregate(
        sequence(0, int(log2(size({array_sql}) + 1))), {array_sql},
        (scanned, pass) -> zip_with(
            scanned,
            slice(concat(array_repeat(0, shiftleft(1, pass)), scanned), 1, size(scanned)),
            (x, y) -> {combine_sql}))"""


def _string_literal_sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _count_matches_sql(pattern: str) -> str:
    return f"regexp_count(c.value, {_string_literal_sql(pattern)})"


_DIGITS = "regexp_replace(c.value, '[^0-9]', '')"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_PASSES_LUHN = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + term % 10 + int(term > 9)) % 10 = 0"""
_PASSES_MOD_97 = """aggregate(
    split(replace(substr(c.value, 5), ' ', '') || left(c.value, 4), ''), 0,
    (rest, symbol) -> (rest * if(symbol <= '9', 10, 100) + int(conv(symbol, 36, 10))) % 97) = 1"""


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost non-overlapping matches are candidate spans of type `kind`.

    Attributes:
        needs: A cheap prefilter regex that matches every text that `pattern` matches.
        check: A SQL predicate that validates `c.value`. Its result is also a model feature.
        certain: Whether a match that passes validation is PII regardless of context.
    """

    kind: str
    pattern: str
    needs: str
    check: str = "false"
    certain: bool = False


_DIGIT = "[0-9]"
_AT = r"(?: ?[\[({<](?:at|AT)[\])}>] ?| (?:at|AT) )"
_DOT = r"(?: ?[\[({<](?:dot|DOT)[\])}>] ?| (?:dot|DOT) )"
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        check="true",
        certain=True,
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs=_DIGIT,
        check=matches("c.value", rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        certain=True,
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs=_DIGIT,
        check=f"length({_DIGITS}) BETWEEN 12 AND 19 AND {_PASSES_LUHN}",
        certain=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_DIGIT,
        check=f"length({_DIGITS}) BETWEEN 9 AND 15",
        certain=True,
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[A-Za-z0-9-]++(?:(?:{_DOT}|\.)[A-Za-z0-9-]++)++",
        needs=_AT,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}(?![\w:])",
        needs="[=:]",
    ),
    CandidateGenerator(
        "phone", r"[(0-9](?<![\w+].)[0-9 ()./-]{5,18}[0-9](?!\w)", needs=_DIGIT
    ),
    CandidateGenerator(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        _DIGIT,
    ),
    CandidateGenerator(
        "account",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs=_DIGIT,
        check=_PASSES_MOD_97,
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=[\w-]{16})(?=AKIA|[A-Za-z_-]*+[0-9])[\w-]++",
        needs="[0-9]|AKIA",
        check=matches(
            "c.value", r"^(?:AKIA[A-Z0-9]{16}$|gh[opsu]_|sk[_-]|xox[abp]-|AIza)"
        ),
    ),
    CandidateGenerator(
        "secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;]{5,}[^\s"'=:,;.]""", needs="[=:]"
    ),
)

# Context keywords that indicate each PII kind, and keywords that indicate non-PII numbers and codes.
CUES = {
    "email": r"e-?mail|mail|write|contact|reach|courriel|correo",
    "ip": r"ip|ipv6|address|host|client|server|login",
    "card": r"card|visa|mastercard|amex|credit|karte|carte|tarjeta",
    "phone": r"phone|telephone|tel|call|mobile|cell|fax|text|dial|telefon|téléphone|teléfono",
    "national_id": r"ssn|social security|taxpayer|tax id|national id",
    "account": r"iban|account|transfer|konto|compte|cuenta",
    "secret": r"password|passwd|pwd|passphrase|secret|token|key|apikey|bearer|passwort",
}
NON_PII_CUES = (
    r"order|invoice|isbn|sku|part|serial|ticket|ref|tracking|version|build|commit|checksum|sha|md5"
    r"|date|total|page|pages|item|model|case"
)


def _has_cue_sql(cue_pattern: str) -> str:
    return matches("c.before", rf"(?<!\p{{L}})(?:{cue_pattern})(?!\p{{L}})")


_KIND_CUE_CASES = " ".join(
    f"WHEN {i} THEN {_has_cue_sql(CUES[kind])}" for i, kind in enumerate(KINDS)
)
_AFTER_CURRENCY = matches("c.before", "[$€£#] ?$")
_BEFORE_UNIT = matches("c.after", r"^ ?(?:%|€|usd|eur|km|kg)")
FEATURES = {
    **{f"is_{kind}": f"c.kind = {i}" for i, kind in enumerate(KINDS)},
    "passes_check": "c.passes",
    "length": "length(c.value)",
    "digits": _count_matches_sql("[0-9]"),
    "capitals": _count_matches_sql("[A-Z]"),
    "small_letters": _count_matches_sql("[a-z]"),
    "digit_groups": _count_matches_sql("[0-9]+"),
    "first_group": "length(regexp_extract(c.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(c.value), '[0-9]+', 0))",
    "spaces": _count_matches_sql(" "),
    "dashes": _count_matches_sql("-"),
    "dots": _count_matches_sql("[.]"),
    "colons": _count_matches_sql(":"),
    "slashes": _count_matches_sql("/"),
    "brackets": _count_matches_sql(r"[\[({<]"),
    "spells_dot": matches("c.value", "(?i) dot |::"),
    "pronoun_at": matches("c.value", "(?i)^(?:me|us|you|him|her|them|it) at "),
    "like_date": matches(
        "c.value", r"^(?:(?:19|20)\d\d[ ./-]|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)"
    ),
    "like_phone": matches("c.value", r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$"),
    "like_national_id": matches("c.value", r"^\d{3}-\d\d-\d{4}$"),
    "own_cue": f"CASE c.kind {_KIND_CUE_CASES} END",
    "other_cue": _has_cue_sql(NON_PII_CUES),
    "assigned": matches("c.before", r"""[=:] ?["']?$"""),
    "amount": f"{_AFTER_CURRENCY} OR {_BEFORE_UNIT}",
}


def with_candidates(df: DataFrame) -> DataFrame:
    """Add a `candidates` column of possible PII spans in `text`, which must not be null.

    Each candidate has code point offsets (`start`, `end`), byte offsets (`low`, `high`), a `kind`
    index, a `certain` flag, and `features` (null if certain). Candidates may overlap.
    """
    prefilters = list(dict.fromkeys(generator.needs for generator in GENERATORS))
    # A single combined scan rules out texts that match no prefilter.
    any_prefilter_sql = matches("text", "|".join(prefilters))
    prefilter_flags_sql = f"if({any_prefilter_sql}, array({', '.join(matches('text', prefilter) for prefilter in prefilters)}), NULL)"
    candidate_exprs = [
        f"if(traces[{prefilters.index(generator.needs)}], {_candidates_sql(generator)}, array())"
        for generator in GENERATORS
    ]
    features_sql = ", ".join(
        f"least(int({feature}), 63)" for feature in FEATURES.values()
    )
    featurized_sql = f"""transform(candidates, c -> named_struct(
        'start', c.start, 'end', c.end, 'low', c.low, 'high', c.high, 'kind', c.kind,
        'certain', c.certain AND c.passes,
        'features', if(c.certain AND c.passes, NULL, array({features_sql}))))"""
    return (
        df.withColumn("traces", F.expr(prefilter_flags_sql))
        .withColumn("candidates", F.expr(f"concat({', '.join(candidate_exprs)})"))
        .withColumn("candidates", F.expr(featurized_sql))
        .drop("traces")
    )


def _let(name: str, value_sql: str, body_sql: str) -> str:
    """Build SQL that evaluates `value_sql` once and binds it to `name` within `body_sql`."""
    return f"transform(array({value_sql}), {name} -> {body_sql})[0]"


def _candidates_sql(generator: CandidateGenerator) -> str:
    """Build SQL for a generator's matches, with offsets from cumulative match and gap lengths."""
    pattern = _string_literal_sql(generator.pattern)

    def end_offsets_sql(length_func: str) -> str:
        increments_sql = f"transform(found, (value, n) -> {length_func}(gaps[n]) + {length_func}(value))"
        return _let("steps", increments_sql, prefix_scan_sql("steps", "x + y"))

    offsets_sql = f"""zip_with({end_offsets_sql("length")}, {end_offsets_sql("octet_length")},
        (stop, high) -> named_struct('stop', stop, 'high', high))"""
    spans_sql = f"""transform({offsets_sql}, (at, n) -> named_struct(
        'start', at.stop - length(found[n]), 'end', at.stop,
        'low', at.high - octet_length(found[n]), 'high', at.high,
        'kind', {KINDS.index(generator.kind)}, 'certain', {generator.certain},
        'passes', {_let("c", "named_struct('value', found[n])", generator.check)},
        'value', found[n],
        'before', lower(right(gaps[n], {CONTEXT_CHARACTERS})),
        'after', lower(left(gaps[n + 1], {CONTEXT_CHARACTERS}))))"""
    with_gaps_sql = _let("gaps", f"split(text, {pattern}, -1)", spans_sql)
    matches_sql = f"regexp_extract_all(text, {pattern}, 0)"
    return _let("found", matches_sql, f"if(size(found) > 0, {with_gaps_sql}, array())")
