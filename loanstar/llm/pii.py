"""Personal data in texts: fixed patterns, and more spans learned from weak labels.

Four kinds follow fixed rules: e-mail addresses, IP addresses, payment cards
and phone numbers.  Other identifiers (keys, account numbers, access tokens)
have no fixed form.  Candidates for them get votes from three weak labelers:
the form of the value, a list of words before it, and the way it is written
into the text.  Expectation-maximisation estimates how reliable each labeler
is from how they agree over all documents; the resulting probabilities train
a classifier, which has the last word.  It looks at what stands before a span
and at the span itself, so equal values can be private in one place and public
in another.

Spans are found, judged and removed with Spark expressions.  The driver sees
one count for each combination of votes and features, a few hundred at most.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.llm.expressions import let, running

# Each pattern starts only where the one before it ended or a run of its
# characters begins, and never gives characters back, so that long runs of
# letters or digits take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Long values with a digit: what may be an identifier of another kind, whatever stands before it.
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"
KINDS = ("email", "ip", "card", "phone", "identifier")

# Words that introduce a secret, an account or a phone, and words that introduce a public number.
PRIVATE_WORDS = (
    "token secret password passwort contraseña key pin iban bic ssn passport account konto cuenta compte "
    "tel phone telephone telefon teléfono téléphone mobile fax"
)
PUBLIC_WORDS = "isbn issn doi version page seite página order figure table chapter license"
#: May stand between such a word and its value.
LINKS = "number no nr nummer número numéro code is ist es est"


def _one_of(words: str) -> str:
    return rf"(?<!\p{{L}})(?iu:{'|'.join(words.split())})(?!\p{{L}})(?:[\s_]*+(?iu:{'|'.join(LINKS.split())})(?!\p{{L}})\.?+)?+"


_GAP = r"[\s:=#\"']{1,5}+"
_ASSIGNED = r"[\p{L}_\]\"'][0-9]{0,3}+\x20?+[=:]\x20?+[\"']?+"
_GROUPED_IBAN = r"[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?(?<=[0-9][A-Z]{0,3})(?![A-Za-z0-9])"
_GROUPED_NUMBER = r"[+(]{0,2}+[0-9]{1,8}+(?:(?:\)\x20?+|[\x20./-])\(?+[0-9]{1,8}+)++(?![A-Za-z0-9_])"
_SHORT_RUN = r"(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{4,}+"
_VALUE = f"(?:{_GROUPED_IBAN}|{_GROUPED_NUMBER}|{_SHORT_RUN})"
#: What introduces a value, and values of any length right after it.  Without
#: a digit only bank codes and quoted passwords count.
INTRODUCTION = f"(?:{_one_of(PRIVATE_WORDS)}{_GAP}|{_ASSIGNED})"
INTRODUCED = (
    rf"(?:{_one_of('password passwort contraseña secret')}{_GAP}(?<=[=:]\s{{0,2}}[\"'])[^\"'\n]{{4,64}}+(?=[\"'])"
    rf"|{_one_of('bic')}{_GAP}[A-Z]{{6}}[A-Z0-9]{{2}}(?:[A-Z0-9]{{3}})?+(?![A-Za-z0-9])"
    rf"|{INTRODUCTION}{_VALUE})"
)
BEFORE = 40
#: Characters in which a text is cut up to reach its later parts quickly.
BLOCK = 1024
#: Shorter values are no secrets by their form alone.
LONG = 12
#: The labelers, and how often each is expected to vote no (0) and yes (1) on
#: personal and on other values.  Before any document is seen, a listed word
#: says most and the writing least.
VOTES = {
    "form": {0: (0.1, 0.8), 1: (0.6, 0.12)},
    "words": {0: (0.004, 0.2), 1: (0.6, 0.01)},
    "writing": {0: (0.3, 0.35), 1: (0.35, 0.3)},
}
#: The expected shares weigh as much as this many votes, and this many times
#: the votes of the documents.  So the documents can take a labeler's weight
#: away or reverse it, and a vote that they happen to lack is not ruled out.
EXPECTED_VOTES = 20
EXPECTED_SHARE = 1.0
_SPANS = "array<struct<kind: string, start: bigint, end: bigint, value: string>>"
_SPANS_IN_CONTEXT = _SPANS.replace("value: string", "value: string, before: string")


def _matches(text: Column, pattern: str, kind: str, in_context: bool = False) -> Column:
    """All matches with their places (code points, end exclusive).

    The pieces between the matches are as long as what separates them, so
    running totals of both give the places.  In context, each match also
    carries the BEFORE characters that stand before it, up to three matches back.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(F.length(gap).cast("long").alias("length"), *([F.right(gap, F.lit(BEFORE)).alias("tail")] if in_context else [])))

    def before(values: Column, gaps: Column, i: Column) -> Column:
        near = [part for back in (3, 2, 1) for part in (F.get(gaps, i - back)["tail"], F.right(F.get(values, i - back), F.lit(BEFORE)))]
        return F.right(F.concat_ws("", *near, F.get(gaps, i)["tail"]), F.lit(BEFORE))

    def place(values: Column, gaps: Column) -> Column:
        lengths = F.transform(values, lambda value, i: F.length(value) + F.get(gaps, i)["length"])

        def span(value: Column, i: Column, ends: Column) -> Column:
            end = F.get(ends, i)
            fields = [F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")]
            return F.struct(*fields, *([before(values, gaps, i).alias("before")] if in_context else []))

        return let(running(lengths, F.size(values), lambda a, b: a + b), lambda ends: F.transform(values, lambda value, i: span(value, i, ends)))

    none = F.expr(f"cast(array() as {_SPANS_IN_CONTEXT if in_context else _SPANS})")
    return let(found, lambda values: F.when(F.size(values) == 0, none).otherwise(let(gaps, lambda pieces: place(values, pieces))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether 13 to 19 digits have a valid check digit."""
    total = F.aggregate(
        F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != ""),
        F.struct(F.lit(0).alias("sum"), F.lit(1).alias("factor")),
        lambda s, d: let(
            d.cast("int") * s["factor"],
            lambda x: F.struct((s["sum"] + x - F.when(x > 9, 9).otherwise(0)).alias("sum"), (3 - s["factor"]).alias("factor")),
        ),
        lambda s: s["sum"],
    )
    return F.when(F.length(_digits(value)).between(13, 19), total % 10 == 0).otherwise(False)


def fixed_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, cards and phone numbers, in this order and then by place.

    Kinds are searched one by one and may overlap.  A match that fails its
    kind's check (parts up to 255, a valid card, 9 to 15 digits) is dropped.
    """
    none = F.expr(f"cast(array() as {_SPANS})")
    ips = F.filter(_matches(text, IP, "ip"), lambda s: F.regexp_like(s["value"], F.lit(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")))
    cards = F.filter(_matches(text, CARD, "card"), lambda s: _passes_luhn(s["value"]))
    phones = F.filter(_matches(text, PHONE, "phone"), lambda s: F.length(_digits(s["value"])).between(9, 15))
    return F.concat(
        F.when(F.contains(text, F.lit("@")), _matches(text, EMAIL, "email")).otherwise(none),
        F.when(F.regexp_like(text, F.lit(r"[0-9]\.[0-9]")), ips).otherwise(none),
        F.when(F.regexp_like(text, F.lit(r"[0-9][\x20-]?[0-9]")), cards).otherwise(none),
        F.when(F.regexp_like(text, F.lit(r"\+[0-9]")), phones).otherwise(none),
    )


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, by place; the spans do not overlap each other.

    With all of them in order, a span overlaps an other if one that starts
    earlier reaches into it or if the next in line is one that starts within it.
    """

    def line_up(items: Column, own: bool) -> Column:
        span = lambda s: s if own else F.lit(None)
        return F.transform(items, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(own).alias("own"), span(s).alias("span")))

    def free(line: Column, reach: Column) -> Column:
        def is_free(s: Column, i: Column) -> Column:
            following = F.get(line, i + 1)
            return s["own"] & (F.get(reach, i) <= s["start"]) & (following.isNull() | following["own"] | (following["start"] >= s["end"]))

        return F.transform(F.filter(line, is_free), lambda s: s["span"])

    def among(line: Column) -> Column:
        ends = F.transform(line, lambda s: F.when(s["own"], F.lit(0).cast("long")).otherwise(s["end"]))
        return let(running(ends, F.size(line), F.greatest), lambda reach: free(line, reach))

    def sift(both: Column) -> Column:
        alone = (F.size(both["spans"]) == 0) | (F.size(both["others"]) == 0)
        line = F.array_sort(F.concat(line_up(both["spans"], True), line_up(both["others"], False)))
        return F.when(alone, both["spans"]).otherwise(let(line, among))

    return let(F.struct(spans.alias("spans"), others.alias("others")), sift)


def _candidates(text: Column, fixed: Column) -> Column:
    """Possible identifiers outside of the fixed spans, with what the labelers and the classifier look at."""

    def value_alone(match: Column) -> Column:
        value = F.regexp_replace(match["value"], f"^{INTRODUCTION}", "")
        introduction = F.left(match["value"], F.length(match["value"]) - F.length(value))
        return F.struct(
            match["kind"].alias("kind"), (match["end"] - F.length(value)).alias("start"), match["end"].alias("end"), value.alias("value"),
            F.right(F.concat(match["before"], introduction), F.lit(BEFORE)).alias("before"),
        )

    introduced = F.transform(_matches(text, INTRODUCED, "identifier", in_context=True), value_alone)
    others = lambda near: _apart(_matches(text, CANDIDATE, "identifier", in_context=True), near)
    found = let(introduced, lambda near: _apart(F.array_sort(F.concat(near, others(near))), fixed))

    def describe(c: Column) -> Column:
        value, before = c["value"], F.lower(c["before"])
        digits, length = F.length(_digits(value)), F.length(value)
        listed = lambda words: F.regexp_like(before, F.lit(rf"{_one_of(words)}[^\p{{L}}]*$"))
        return F.struct(
            c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"), value.alias("value"),
            F.when(F.regexp_like(value, F.lit("^(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$")), 1)
            .when((digits >= 4) & (length - digits >= 4), 1)
            .when((digits == length) | (length < LONG), 0).otherwise(-1).alias("form"),
            F.when(listed(PRIVATE_WORDS), 1).when(listed(PUBLIC_WORDS), 0).otherwise(-1).alias("words"),
            F.when(F.regexp_like(before, F.lit("[=:]\\s*[\"']?$")), 1).otherwise(-1).alias("writing"),
            F.least(F.floor(length / 8), F.lit(9)).cast("int").alias("length_step"),
            F.floor(10 * digits / length).cast("int").alias("digit_share"),
            F.regexp_like(value, F.lit("[A-Za-z]")).cast("int").alias("letters"),
        )

    return F.transform(found, describe)


#: Texts without any of this have no spans.
_WORTH_IT = "[0-9@]|(?iu:password|passwort|contraseña|secret|bic)"
FEATURES = ("length_step", "digit_share", "letters")


def _log_odds(seen: tuple[float, float], totals: tuple[float, float], expected: tuple[float, float]) -> float:
    """How much more often something is seen with personal than with other values, eased towards the expected shares."""
    weights = [EXPECTED_VOTES + EXPECTED_SHARE * total for total in totals]
    yes, no = ((n + w * share) / (total + w) for n, total, w, share in zip(seen, totals, weights, expected))
    return log(yes) - log(no)


def vote_odds(patterns: dict[tuple[int, ...], int], chance: dict[tuple[int, ...], float]) -> list[dict[int, float]]:
    """For each labeler, the log odds of personal data that its votes stand for."""
    yes = sum(n * chance[p] for p, n in patterns.items())
    totals = (yes, sum(patterns.values()) - yes)
    odds = []
    for i, expected in enumerate(VOTES.values()):
        odds.append({-1: 0.0})
        for vote, shares in expected.items():
            right = sum(n * chance[p] for p, n in patterns.items() if p[i] == vote)
            wrong = sum(n * (1 - chance[p]) for p, n in patterns.items() if p[i] == vote)
            odds[i][vote] = _log_odds((right, wrong), totals, shares)
    return odds


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability of personal data for each pattern of votes (1 yes, 0 no, -1 no vote).

    Expectation-maximisation over labelers that err independently: the
    probabilities weigh the votes, and the weighted votes re-estimate how often
    each labeler says yes for personal and for other data.  It starts from the
    share of yes votes.  How common personal data is does not count, so that
    many plain numbers do not outvote a few accounts.
    """
    chance = {p: (1 + sum(v == 1 for v in p)) / (2 + sum(v >= 0 for v in p)) for p in patterns}
    for _ in range(rounds):
        odds = vote_odds(patterns, chance)
        chance = {p: 1 / (1 + exp(-sum(o[v] for o, v in zip(odds, p)))) for p in patterns}
    return chance


def train(docs: DataFrame, text_col: str = "text") -> dict:
    """The span classifier: log odds for each vote and each feature value, learned from the candidates of all documents."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    worth_it = docs.select(text.alias("text")).where(F.regexp_like("text", F.lit(_WORTH_IT)))
    spans = worth_it.withColumn("fixed", fixed_spans(F.col("text"))).select(F.inline(_candidates(F.col("text"), F.col("fixed"))))
    cells = [(r, r["n"]) for r in spans.groupBy(*VOTES, *FEATURES).agg(F.count(F.lit(1)).alias("n")).collect()]
    patterns: dict[tuple[int, ...], int] = {}
    for cell, n in cells:
        votes = tuple(cell[v] for v in VOTES)
        patterns[votes] = patterns.get(votes, 0) + n
    chance = estimate_reliability(patterns)
    totals = [0.0, 0.0]
    seen: dict = {f: {} for f in FEATURES}
    for cell, n in cells:
        p = chance[tuple(cell[v] for v in VOTES)]
        for c, weight in enumerate((n * p, n * (1 - p))):
            totals[c] += weight
            for f in FEATURES:
                seen[f].setdefault(cell[f], [0.0, 0.0])[c] += weight
    # The features describe one value and overlap, so each counts in part.  None is expected to tell anything.
    odds = {f: {value: _log_odds(w, totals, [sum(w) / sum(totals)] * 2) / len(FEATURES) for value, w in values.items()} for f, values in seen.items()}
    return {"votes": dict(zip(VOTES, vote_odds(patterns, chance))), "looks": odds}


def _is_personal(span: Column, model: dict) -> Column:
    def total(odds_of: dict) -> Column:
        score = F.lit(0.0)
        for feature, values in odds_of.items():
            value = F.lit(0.0)
            for key, odds in values.items():
                value = F.when(span[feature] == key, float(odds)).otherwise(value)
            score = score + value
        return score

    return total(model["votes"]) + total(model["looks"]) > 0


def find_personal_data(docs: DataFrame, text_col: str = "text", model: dict | None = None) -> DataFrame:
    """docs with a column personal_data: spans (kind, start, end, value), by kind and then by place.

    Places are code points, ends exclusive.  Kinds come in the order email,
    ip, card, phone, identifier; the first four follow fixed rules, the last
    is judged by the classifier (trained on docs unless a model is given).
    Null and empty texts have no spans.  Other columns pass through (an
    earlier personal_data is replaced), repeated rows included.
    """
    model = model or train(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.expr(f"cast(array() as {_SPANS})")
    learned = F.filter(_candidates(text, F.col("personal_data")), lambda c: _is_personal(c, model))
    plain = F.transform(learned, lambda c: F.struct(*(c[n].alias(n) for n in ("kind", "start", "end", "value"))))
    worth_it = F.regexp_like(text, F.lit(_WORTH_IT))
    docs = docs.withColumn("personal_data", F.when(worth_it, fixed_spans(text)).otherwise(none))
    return docs.withColumn("personal_data", F.when(worth_it, F.concat("personal_data", plain)).otherwise(none))


def _cut(blocks: Column, begin: Column, end: Column) -> Column:
    """The characters from begin to end of a text in blocks, read from the blocks that hold them."""
    first = F.floor(begin / BLOCK)
    held = F.array_join(F.slice(blocks, (first + 1).cast("int"), (F.floor(end / BLOCK) - first + 1).cast("int")), "")
    return F.substring(held, (begin - first * BLOCK + 1).cast("int"), (end - begin).cast("int"))


def redact(text: Column, spans: Column) -> Column:
    """text with every span replaced by its kind in brackets; overlapping spans become the first of them."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))

    def replace(spans: Column, ends: Column, blocks: Column) -> Column:
        def part(s: Column, i: Column) -> Column:
            at = F.coalesce(F.get(ends, i - 1), F.lit(0).cast("long"))
            return F.when(s["start"] >= at, F.concat(_cut(blocks, at, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

        rest = _cut(blocks, F.element_at(ends, -1), F.length(text).cast("long"))
        return F.concat(F.array_join(F.transform(spans, part), ""), rest)

    ends = lambda spans: running(F.transform(spans, lambda s: s["end"]), F.size(spans), F.greatest)
    redacted = let(ordered, lambda s: let(ends(s), lambda e: let(blocks, lambda b: replace(s, e, b))))
    return F.when(F.size(spans) == 0, text).otherwise(redacted)
