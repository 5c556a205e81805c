"""Personal data in texts: candidates from patterns, judged by boosted trees.

Generators propose spans that may overlap.  E-mail and IP addresses, payment cards
and phone numbers that pass their checks are always reported, and so are national
phone, identity and account numbers and access keys that pass a check or are named by
the words before them.  Long mixed strings that nothing names are judged by gradient
boosted trees.  These learn from the candidates whose surroundings say what they are,
but only see format and layout, so they find keys that no rule names.  All of them are
used: four fifths to fit the trees, the others to set the threshold.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.components import written

#: Length of an IBAN by country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "PT", 26: "IS|TR", 27: "FR|GR|IT|MC|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC",
}
_IBAN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, codes in IBAN_COUNTRIES.items())
#: North American numbers, then numbers with a leading zero.
_NATIONAL = (
    r"(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[\x20.-])[2-9][0-9]{2}[\x20.-][0-9]{4}"
    r"|(?:\(0[1-9][0-9]{0,4}\)\x20?|0[1-9][0-9]{0,4}[\x20./-])[0-9]{2,8}(?:[\x20./-][0-9]{2,8}){0,4}"
)
#: Social security numbers of the United States and France, and Spanish identity numbers.
_IDENTITY = r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[12]\x20?[0-9]{2}\x20?[0-9]{2}\x20?[0-9]{2}\x20?[0-9]{3}\x20?[0-9]{3}\x20?[0-9]{2}|[0-9XYZ][0-9]{7}-?[A-Z]"

#: Kinds in the order in which spans of equal start are listed, with their patterns.
#: Possessive quantifiers keep the patterns linear on long runs of one character class.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": rf"(?<![0-9A-Za-z+]|[0-9][\x20.,/-])(?:{_NATIONAL})(?![0-9A-Za-z])",
    "identity": rf"(?<![0-9A-Za-z-])(?:{_IDENTITY})(?![0-9A-Za-z-])",
    "account": rf"(?<![0-9A-Za-z])(?:{_IBAN})(?![0-9A-Za-z])",
    "number": r"(?<![0-9])[0-9]{9,}+",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+",
}
BASE = ("email", "ip", "card", "phone")
#: A text without these cannot hold the kind, which spares most texts the search.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
SPAN = ["key", "start", "rank", "kind", "stop"]
CONTEXT_CHARS = 24
VALUE_CHARS = 80

#: Words right before a number that say whose it is, and the least digits of such a number.
NAMES = (
    r"(?i)(?<![a-z])(?:tel|phone|telephone|mobile|cell|fax|call|telefon|téléphone|teléfono|handy|móvil|ssn|social security|passport|identity|dni|nie|nir"
    r"|account|acct|iban|konto|kontonummer|card|(?:insurance|compte|cuenta)\W+n)\W*(?:(?:no|nr|n|number|nummer|num|numéro|número|card|is)\W*)*$"
)
NAMED_DIGITS = 7

#: What comes right before long mixed strings that are no secrets: their usual names, or the rest of a path.
OTHER_STRINGS = r"""(?i)((commit|revision|sha[0-9-]*|md5|hash|checksum|digest|etag|uuid|guid|build|version|file|image|href|src|url)\W*|[\w.-]/)$"""

#: Total weight of the candidates that trees learn from.
TOTAL_WEIGHT = 20_000
MIN_PRECISION = 0.98

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_MATCH = "array<struct<rank:int,kind:string,place:int,gap:int,length:int,value:string,before:string,after:string,valid:boolean>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True if a string of digits passes the Luhn check."""
    backwards = F.reverse(digits)
    places = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(backwards, i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(places, F.lit(0), lambda total, x: total + x.cast("int") - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _iban(value: Column) -> Column:
    """True if the check digits of an IBAN are right."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.left(plain, F.lit(4)))
    codes = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: F.ascii(F.substring(moved, i, F.lit(1))))
    return F.aggregate(codes, F.lit(0), lambda rest, c: F.when(c < 58, rest * 10 + c - 48).otherwise(rest * 100 + c - 55) % 97) == 1


def _identity(value: Column) -> Column:
    """True if an identity number is in use (United States) or has the right check characters (France, Spain)."""
    plain = F.regexp_replace(value, "[^0-9A-Z]", "")
    french = F.left(plain, F.lit(13)).try_cast("long") % 97 + F.right(plain, F.lit(2)).try_cast("long") == 97
    place = F.translate(F.left(plain, F.lit(8)), "XYZ", "012").try_cast("int") % 23 + 1
    spanish = F.substring(F.lit("TRWAGMYFPDXBNJZSQVHLCKE"), place, F.lit(1)) == F.right(plain, F.lit(1))
    american = value.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$")
    return F.coalesce(F.when(F.length(plain) == 15, french).when(plain.rlike("[A-Z]$"), spanish).otherwise(american), F.lit(False))


def _passes(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind in ("card", "number"):
        return F.when(size.between(12, 19), luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return size.between(9, 15)
    if kind == "local_phone":  # and no date
        return size.between(9, 12) & ~value.rlike("^[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}")
    if kind == "identity":
        return _identity(value)
    if kind == "account":
        return _iban(value)
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")  # a secret has both, or it is a word or a number


def matches_of(text: Column, kind: str) -> Column:
    """The leftmost non-overlapping matches of a kind, each with its length, the characters since the one before, and its surroundings."""
    pattern = PATTERNS[kind]
    # What depends on the whole text is an argument of the functions below: inside them it would be computed for every match.
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.arrays_zip(values.alias("value"), gaps.alias("gap"), F.slice(gaps, 2, 1 << 30).alias("next"))
    found = F.transform(
        F.filter(steps, lambda step: step["value"].isNotNull()),
        lambda step, place: F.struct(
            F.lit(list(PATTERNS).index(kind)).alias("rank"), F.lit(kind).alias("kind"), place.alias("place"),
            F.char_length(step["gap"]).alias("gap"), F.char_length(step["value"]).alias("length"),
            F.left(step["value"], F.lit(VALUE_CHARS)).alias("value"), F.right(step["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(step["next"], F.lit(CONTEXT_CHARS)).alias("after"), _passes(kind, step["value"]).alias("valid"),
        ),
    )
    sure = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True)
    return F.when(sure & (F.regexp_instr(text, F.lit(pattern)) > 0), found).otherwise(F.array()).cast(_MATCH)


def placed_matches(found: DataFrame) -> DataFrame:
    """Matches (key, found) as rows with their positions in code points, end exclusive: running sums over each text's matches of a kind."""
    rows = found.select("key", F.explode("found").alias("m")).select("key", "m.*")
    stop = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("key", "rank").orderBy("place")).cast("int")
    rows = rows.withColumn("stop", stop).withColumn("start", F.col("stop") - F.col("length"))
    return rows.select("key", "start", "rank", "kind", "stop", "value", "before", "after", "valid")


def _checked() -> Column:
    return F.col("valid") & (F.col("kind") != "secret")


def _owned() -> Column:
    """True for numbers that the words before them call a phone, identity, account or card number."""
    return ~F.col("kind").isin("secret", "email", "ip") & (F.length(_digits(F.col("value"))) >= NAMED_DIGITS) & F.col("before").rlike(NAMES)


def _features(candidates: DataFrame) -> DataFrame:
    """Format and context of candidates as numbers."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    size = F.greatest(F.length(value), F.lit(1))
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / size
    columns = {
        "length": (F.col("stop") - F.col("start")).cast("double"),
        "digits": share("[^0-9]"),
        "upper": share("[^A-Z]"),
        "hex": share("[^0-9a-f]"),
        "marks": share("[A-Za-z0-9]"),
        "at_sign": F.contains(value, F.lit("@")).cast("double"),
        "plus": F.startswith(value, F.lit("+")).cast("double"),
        "switches": F.regexp_count(value, F.lit("[0-9][A-Za-z]")) / size,
        "separators": F.regexp_count(value, F.lit("[_-]")) / size,
        "vowels": F.regexp_count(value, F.lit("(?i)[aeiou]")) / size,
        "quoted": after.rlike(r"""^["']""").cast("double"),
        "joined": (before.rlike(r"\w$") | after.rlike(r"^\w")).cast("double"),
    }
    table = candidates.withColumns(columns)
    return VectorAssembler(inputCols=list(columns), outputCol="features", handleInvalid="keep").transform(table)


def _label() -> Column:
    """What a candidate's surroundings and checks tell: 1 for personal data, 0 for anything else, null where they tell nothing."""
    named = F.col("before").rlike(r"""(?i)(token|key|secret|passw|auth)\w*\s*[=:]\s*["']?$""")
    other = F.col("before").rlike(OTHER_STRINGS) | F.col("after").rlike(r"^[/.]\w")
    return F.when(F.col("kind") == "secret", F.when(named, 1).when(other, 0)).otherwise((_checked() | _owned()).cast("int")).cast("double")


def balanced(table: DataFrame, total: float) -> DataFrame:
    """All candidates with a weight of at most 1; together they weigh ``total``, or their number if that is less.

    Kinds and labels have equal shares; what a rare one leaves goes to the others.
    So a source full of numbers does not outweigh the few keys elsewhere.
    """
    groups = sorted(table.groupBy("kind", "label").count().collect(), key=lambda r: r["count"])
    weight, left = F.lit(1.0), float(total)
    for i, r in enumerate(groups):
        share = min(left / (len(groups) - i), r["count"])
        left -= share
        weight = F.when((F.col("kind") == r["kind"]) & (F.col("label") == r["label"]), share / r["count"]).otherwise(weight)
    return table.withColumn("weight", weight)


def _free(chosen: DataFrame, base: DataFrame) -> DataFrame:
    """The chosen spans that overlap no base span of their text."""
    spans = chosen.select(*SPAN, F.lit(False).alias("sure")).unionByName(base.select(*SPAN, F.lit(True).alias("sure")))
    so_far = lambda order: Window.partitionBy("key").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.max(F.when(F.col("sure"), F.col("stop"))).over(so_far(F.asc("start")))
    after = F.min(F.when(F.col("sure"), F.col("start"))).over(so_far(F.desc("start")))
    apart = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(after >= F.col("stop"), F.lit(True))
    return spans.withColumn("apart", apart).where("apart and not sure").select(*SPAN)


def judge_candidates(candidates: DataFrame, max_labelled: float = TOTAL_WEIGHT, min_precision: float = MIN_PRECISION) -> DataFrame:
    """Spans of the candidates, beside checked ones of the base kinds, that are personal data by their surroundings or by the trees.

    Every labelled candidate is used.  The trees learn from four fifths, weighted so that
    all kinds count and no more than max_labelled in total; the other fifth sets the lowest
    threshold with the asked precision, each candidate counting once.
    The trees judge what has no label.  If there are too few to learn from, they select nothing.
    """
    table = _features(candidates).withColumn("label", _label())
    named, open_ = table.where(~(F.col("kind").isin(*BASE) & F.col("valid")) & (F.col("label") > 0)), table.where("label is null")
    known = balanced(table.where("label is not null"), max_labelled).withColumn("draw", F.xxhash64("key", "start", "kind"))
    known = written(known.select("features", "label", "draw", "weight"), "labelled")
    fit, held = known.where("pmod(draw, 5) > 0"), known.where("pmod(draw, 5) = 0")
    if fit.select("label").distinct().count() < 2:
        return named.select(*SPAN)
    model = GBTClassifier(weightCol="weight", maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(fit)
    scored = lambda df: model.transform(df).withColumn("score", F.round(vector_to_array("probability")[1], 3))
    tally = scored(held).groupBy("score").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("score")).collect()
    threshold, right, every = 2.0, 0.0, 0
    for r in tally:
        right, every = right + r["right"], every + r["all"]
        if right >= min_precision * every:
            threshold = r["score"]
    found = scored(open_).where(F.col("score") >= max(threshold, 0.5))
    return named.select(*SPAN).unionByName(_free(found, named))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, base and spans, both arrays of (start, rank, kind, stop) in text order.

    ``base`` holds the checked e-mail and IP addresses, cards and phone numbers;
    ``spans`` adds what the trees select and what overlaps no base span.  Positions
    are code points, the end is exclusive.  A null text counts as empty.  Other
    columns of the input are ignored.  The time is in proportion to the texts and
    their matches, also for a single text with very many of them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", F.monotonically_increasing_id().alias("key"), F.concat(*[matches_of(text, kind) for kind in PATTERNS]).alias("found")
    )
    found = written(found, "matches")
    matches = written(placed_matches(found), "candidates")
    settled = F.col("kind").isin(*BASE) & F.col("valid")
    base = matches.where(settled)
    no_card = (F.col("kind") == "card") & ~F.col("valid")
    candidates = matches.where("valid or kind <> 'secret'").withColumns({
        "kind": F.when(no_card, "number").otherwise(F.col("kind")), "rank": F.when(no_card, list(PATTERNS).index("number")).otherwise(F.col("rank")),
    })
    more = _free(judge_candidates(candidates), base)
    listed = lambda spans, name: spans.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "rank", "kind", "stop"))).alias(name))
    spans = base.select(*SPAN).unionByName(more)
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int>>")
    table = found.select("id", "key").join(listed(base, "base"), "key", "left").join(listed(spans, "spans"), "key", "left")
    return table.select(F.col("id").alias(id_col), F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], state).otherwise(
            F.struct(span["stop"].alias("at"), F.concat(state["out"], gap, F.lit("<"), span["kind"], F.lit(">")).alias("out"))
        )

    return F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
