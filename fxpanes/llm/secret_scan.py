"""Find secrets in texts by their form, and by tests of how random a token is.

Three forms are known: values assigned to a password, key or token, access key
ids, and long hexadecimal strings. Beyond them, every long token that could
encode random bytes is a candidate. Its encoding (hexadecimal, also in groups as in
a UUID, base 32, digits with letters of one case, or base 64) is inferred from its
characters, and three tests ask whether they look drawn at random from that
encoding's alphabet: a chi-squared test that all symbols are equally likely, a runs
test above and below the middle of the alphabet, and a test of serial correlation.

Candidates shown not to be random are discarded, the others are secrets. How
small a p-value must be follows from all candidates of the corpus of about the
same length, so that among the discarded ones at most a set share was random.

Everything here is Spark SQL expressions; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpanes.llm.placing import BLOCK, before, named_once, starts

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: The place in ``KINDS`` of random tokens, the only kind without a form of its own.
RANDOM = KINDS.index("random")
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
#: A place behind the end of every text.
NOWHERE = 2**31 - 1

#: For each known form its pattern, the group that is measured and the characters it needs.
FORMS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: A part of a path, address or name: a word, perhaps in camel case or with a number behind it, or a number.
PART = r"(?<![A-Za-z0-9])(?:[A-Za-z][a-z]*(?:[A-Z][a-z]+){0,5}[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]{1,8})(?![A-Za-z0-9])"

#: Alphabets in the order of the values their symbols encode.
HEXADECIMAL = "0123456789abcdef"
BASE32 = "abcdefghijklmnopqrstuvwxyz234567"
BASE36 = "0123456789abcdefghijklmnopqrstuvwxyz"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE64 = LETTERS + "0123456789+/"

#: P-values are counted by their power of two, up to this one.
LEAST_POWER = 64


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches, leftmost first and not overlapping, that are long enough."""
    matches = F.struct(
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("measured"),
    )

    def placed(m: Column) -> Column:
        gaps = F.slice(m["gaps"], F.lit(1), F.size(m["found"]))
        begins = starts(F.zip_with(gaps, m["found"], lambda gap, value: gap + F.length(value)))
        begins = F.zip_with(begins, gaps, lambda at, gap: at + gap)
        spans = F.zip_with(
            begins,
            m["found"],
            lambda begin, value: F.struct(
                begin.alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                (begin + F.length(value)).alias("end"),
                value.alias("value"),
            ),
        )
        return F.array_compact(F.zip_with(spans, m["measured"], lambda span, length: F.when(length >= least, span)))

    return F.when(text.rlike(pattern), named_once(matches, placed)).otherwise(F.array().cast(SPANS))


def _apart(candidates: Column, known: Column) -> Column:
    """The candidates that overlap no span of a known form."""

    def free(spans: Column) -> Column:
        of_known = lambda name, none: F.transform(spans, lambda s: F.when(s["kind"] < RANDOM, s[name]).otherwise(none))
        last_end = before(of_known("end", 0), F.greatest)
        next_start = F.reverse(before(F.reverse(of_known("start", NOWHERE)), F.least, NOWHERE))
        after = F.zip_with(spans, last_end, lambda s, end: F.when((s["kind"] == RANDOM) & (s["start"] >= end), s))
        return F.array_compact(F.zip_with(after, next_start, lambda s, start: F.when(s["end"] <= start, s)))

    # Spans that start alike are sorted by kind, known forms first.
    together = named_once(F.sort_array(F.concat(known, candidates)), free)
    return F.when((F.size(known) > 0) & (F.size(candidates) > 0), together).otherwise(candidates)


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, within a few hundredths of itself."""
    above = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z > 0, above).otherwise(1 - above)


def randomness(token: Column) -> Column:
    """The least p-value of the three tests, times three: small if the token is not random."""
    body = F.regexp_replace(token, "=+$", "")
    joined = F.translate(body, "-_", "")
    # Digits in groups are dates and numbers, and a few hexadecimal digits between dashes are no key.
    grouped = body.rlike("^([0-9a-f_-]+|[0-9A-F_-]+)$") & body.rlike("[A-Fa-f]") & (F.length(joined) >= 20)
    one_case = grouped | body.rlike("^([a-z0-9]+|[A-Z0-9]+)$")
    plain = F.when(one_case, F.lower(joined)).otherwise(F.translate(body, "-_", "+/"))
    alphabet = (
        F.when(~one_case & body.rlike("^[A-Za-z]+$"), LETTERS)
        .when(~one_case, BASE64)
        .when(plain.rlike("^[0-9a-f]+$"), HEXADECIMAL)
        .when(plain.rlike("^[a-z2-7]+$"), BASE32)
        .otherwise(BASE36)
    )

    def tests(read: Column) -> Column:
        values, m = read["values"], read["symbols"]
        n = F.size(values).cast("double")
        pairs = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values)), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
        total = lambda array, value: F.aggregate(array, F.lit(0.0), lambda sum_, item: sum_ + value(item))
        squares = total(F.array_distinct(values), lambda v: F.pow(F.size(F.filter(values, lambda w: w == v)), F.lit(2)))
        uneven = (m / n * squares - n - (m - 1)) / F.sqrt(2 * (m - 1) * (n - 1) / n)
        changes = total(pairs, lambda p: F.when((p["x"] * 2 < m) != (p["y"] * 2 < m), 1.0).otherwise(0.0))
        runs = (2 * changes - (n - 1)) / F.sqrt(n - 1)
        middle = (m - 1) / 2
        products = total(pairs, lambda p: (p["x"] - middle) * (p["y"] - middle))
        serial = products / ((m * m - 1) / 12) / F.sqrt(n - 1)
        return F.least(F.lit(1.0), 3 * F.least(_tail(uneven), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial))))

    def decoded(t: Column) -> Column:
        values = F.transform(F.split(t["plain"], ""), lambda c: (F.instr(t["alphabet"], c) - 1).cast("double"))
        return F.struct(values.alias("values"), F.length(t["alphabet"]).cast("double").alias("symbols"))

    # One-element arrays name the alphabet and the values once, so that later steps don't derive them again.
    inferred = F.array(F.struct(plain.alias("plain"), alphabet.alias("alphabet")))
    return F.transform(F.transform(inferred, decoded), tests)[0]


def _power(p: Column) -> Column:
    """The power of two below a p-value: 0 for 1 down to ``LEAST_POWER`` for the smallest."""
    return F.least(F.lit(LEAST_POWER), F.floor(-F.log2(F.greatest(p, F.lit(1e-300))))).cast("int")


def _length_class(span: Column) -> Column:
    return F.floor(F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def _with_candidates(texts: DataFrame, text: str) -> DataFrame:
    """Adds ``__known``, spans of the known forms, and ``__tested``, further candidates with their p-values."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    known = F.concat(*(_spans(whole, kind, *form) for kind, form in FORMS.items()))
    # Letters of one case, or with a capital only at the start, are words: too short for the tests to tell from random letters.
    # The same holds for paths and addresses, whose parts are all words or numbers.
    path = lambda value: value.rlike("[+/_-]") & ~F.regexp_replace(value, PART, "").rlike("[A-Za-z0-9]")
    no_words = lambda span: span["value"].rlike("[0-9]|^[^a-z]*[a-z].*[A-Z]") & ~path(span["value"])
    return (
        texts.withColumn("__known", known)
        .withColumn("__tested", F.filter(_spans(whole, "random", CANDIDATE, 0, 20), no_words))
        .withColumn("__tested", _apart(F.col("__tested"), F.col("__known")))
        .withColumn(
            "__tested", F.transform("__tested", lambda s: F.struct(s.alias("span"), _power(randomness(s["value"])).alias("power")))
        )
    )


def discard_powers(candidates: DataFrame, share: float) -> dict[int, int]:
    """For each length class the power of two from which candidates are discarded.

    Per class, the weakest power is taken at which the candidates expected by
    chance are at most ``share`` of those found, which is the step-up rule for
    false discoveries on a grid. Classes without such a power discard none.
    """
    counts = (
        candidates.select(F.explode("__tested").alias("c"))
        .groupBy(_length_class(F.col("c.span")).alias("length"), F.col("c.power").alias("power"))
        .count()
        .collect()  # a row for each length class and power at most
    )
    powers = {}
    for length in {row["length"] for row in counts}:
        own = {row["power"]: row["count"] for row in counts if row["length"] == length}
        for power in range(1, LEAST_POWER + 1):
            if sum(own.values()) * 2.0**-power <= share * sum(n for p, n in own.items() if p >= power):
                powers[length] = power
                break
    return powers


def with_secrets(texts: DataFrame, text: str = "text", share: float = 0.01, name: str = "secrets") -> DataFrame:
    """``texts`` with a column ``name``, an array of ``start, kind, end, value`` by start and kind.

    ``start`` and ``end`` count characters from 0, ``end`` is exclusive, ``kind``
    is a place in ``KINDS``. Known forms are always reported; random tokens only
    where they overlap none of them. ``share`` bounds the random tokens among
    those discarded. Null and empty texts have no secrets. All rows and other
    columns are kept; a column named ``name`` is replaced.
    """
    found = _with_candidates(texts, text)
    powers = discard_powers(_with_candidates(texts.select(text), text), share)
    limits = F.create_map(*(F.lit(x) for pair in (powers or {0: LEAST_POWER + 1}).items() for x in pair))
    least = lambda c: F.coalesce(F.element_at(limits, _length_class(c["span"])), F.lit(LEAST_POWER + 1))
    random = F.transform(F.filter("__tested", lambda c: c["power"] < least(c)), lambda c: c["span"])
    return found.withColumn(name, F.array_sort(F.concat("__known", random))).drop("__known", "__tested")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def _joined(whole: Column, kept: Column, mark: str) -> Column:
    """The ``kept`` stretches of a text, structs of ``start`` and ``end`` in order, with ``mark`` between them.

    Finding a place means reading the text up to it. So a block of stretches is cut
    out first, and each stretch is then found within it.
    """

    def blocks(named: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor((F.size(named) - 1) / BLOCK).cast("int"))
        own = F.transform(places, lambda place: F.slice(named, place * BLOCK + 1, F.lit(BLOCK)))

        def cut(block: Column) -> Column:
            begin = block[0]["start"]
            part = F.substring(whole, begin + 1, F.element_at(block, -1)["end"] - begin)
            stretch = lambda text, s: F.substring(text, s["start"] - begin + 1, s["end"] - s["start"])
            return named_once(part, lambda text: F.array_join(F.transform(block, lambda s: stretch(text, s)), mark))

        return F.array_join(F.transform(own, cut), mark)

    return named_once(kept, blocks)


def redacted(texts: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``texts`` with every secret replaced by ``mark``; texts without any stay as they are.

    Secrets that overlap share one mark.
    """
    found = with_secrets(texts, text, name="__secrets")
    whole, spans = F.col(text), F.col("__secrets")
    stretch = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
    last_end = before(F.transform(spans, lambda s: s["end"]), F.greatest)
    gaps = F.zip_with(spans, last_end, lambda s, end: F.when(s["start"] >= end, stretch(end, s["start"])))
    rest = stretch(F.array_max(F.transform(spans, lambda s: s["end"])), F.length(whole))
    kept = F.concat(F.array_compact(gaps), F.array(rest))
    clean = F.when(F.size(spans) > 0, _joined(whole, kept, mark)).otherwise(whole)
    return found.withColumn(text, clean).select(texts.columns)
