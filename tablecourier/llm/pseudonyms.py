"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, phone numbers, network addresses and dates are permuted by a Feistel
network over their own domain: a card number stays a valid card number, a date stays a
date, and equal values get equal pseudonyms in every document. Numbers that fail their
check (card check digit, address range, calendar) are no personal data and stay. Mail
addresses and assigned secrets get a keyed digest in their own format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
MAIL = r"(?<![\w.+%-])[\w.+%-]++@[\w-]+(?:\.[\w-]+)+"
SECRET = (r"\b(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)\s{0,3}[:=]\s{0,3}"
          r"[\x22\x27]?(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+[\x22\x27]?")
ADDRESS = r"(?<![\w.@-])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"
DATE = r"(?<![\w.@/-])(?:\d{4}-\d\d-\d\d|\d\d([./])\d\d\1\d{4})(?![\w@/-])"
# groups of 4-4-4-4, 4-6-5 or 4-6-4 digits, or one unbroken run: numbers beside a card stay outside
CARD = (r"(?<![\w.@-])(?:\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{4,5}|\d{13,19})(?![\w@])")
# 4-4-4-4-3, or a number that stands alone in any groups
LONG_CARD = (r"(?<![\w.@-])(?:\d{4}(?:[ -]\d{4}){3}[ -]\d{3}|(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d))(?![\w@])")
_NEXT = rf"(?:(?![ -]{CARD})[ ./()-]{{0,2}}\d)"
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PHONE = (
    r"(?<![\w.@+-])(?:"
    # with a country code: the fixed lengths of some countries, then any length
    rf"\+(?:1{_NEXT}{{10}}|3[34](?: ?\(0\))?{_NEXT}{{9}}|44(?: ?\(0\))?{_NEXT}{{10}}|[1-9]{_NEXT}{{7,14}})(?![\w@])|"
    r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w@])|"
    # with a leading zero: pairs, an area code before one or two groups, or unbroken
    r"0[1-9](?:[ .-]\d\d){4}(?![\w@])|\(?0[1-9]\d{1,3}\)?[ /-]{1,2}(?:\d{3,4}[ -]\d{3,4}|\d{5,8})(?![\w@])|0[1-9]\d{8,9}(?![\w@])|"
    # nine digits from 6, 7, 8 or 9 on
    r"[6-9]\d\d(?:(?: \d\d){3}|(?: \d{3}){2})(?![\w@]| \d))")
VALUE = "|".join([MAIL, SECRET, ADDRESS, DATE, CARD, PHONE])
# dates permute within spans of 28 years from 1901 on: 10,227 days each, up to the end of 2096
FIRST_DAY, SPAN_FACTORS, SPANS = "1901-01-01", (21, 487), 7


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def permute(value: Column, left_size: Column, right_size: Column, domain: str, key: str) -> Column:
    """A keyed permutation of the numbers from 0 up to ``left_size * right_size``."""
    a, b, value = left_size.cast("long"), right_size.cast("long"), value.cast("long")

    def turn(s: Column, k: Column) -> Column:
        step = F.conv(F.substring(_digest(key, F.lit(domain), k, s.a, s.r), 1, 15), 16, 10).cast("long")
        return F.struct(s.r.alias("l"), F.pmod(s.l + F.pmod(step, s.a), s.a).alias("r"), s.b.alias("a"), s.a.alias("b"))

    start = F.struct(_div(value, b).alias("l"), F.pmod(value, b).alias("r"), a.alias("a"), b.alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s.l * s.b + s.r)


def _permute_digits(digits: Column, domain: str, key: str) -> Column:
    """Permute texts of up to 18 digits among those of the same length."""
    n = F.length(digits)
    half = (n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    return F.lpad(permute(digits.cast("long"), size(half), size(n - half), domain, key).cast("string"), n, F.lit("0"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(template: Column, digits: Column) -> Column:
    """The template with its digits replaced in order."""
    def place(i: Column) -> Column:
        so_far = _digits(F.substring(template, F.lit(1), i))
        c = F.substring(template, i, F.lit(1))
        return F.when(c.rlike(r"\d"), F.substring(digits, F.length(so_far), F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), place), "")


def _check_digit(payload: Column) -> Column:
    """The last digit of a card number, from those before it (Luhn's rule)."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(payload), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def _replace_cards(text: Column, key: str) -> Column:
    """The text with its card numbers replaced, and how many there were.

    Every place where a card number may start is checked, so a number before or after it
    hides none. Where two would overlap, the first is taken.
    """
    def valid(card: Column) -> Column:
        digits = _digits(card)
        return _check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1)

    def replace(state: Column, card: Column) -> Column:
        place = F.concat(F.lit(r"(?<![\w.@-])"), card, F.lit(r"(?![\w@])"))
        digits = _digits(card)
        new = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), "card", key)
        return F.struct(F.regexp_replace(state["text"], place, _refill(card, F.concat(new, _check_digit(new)))).alias("text"),
                        (state["n"] + F.regexp_count(state["text"], place)).alias("n"))

    starts = [F.regexp_extract_all(text, F.lit(rf"(?=({p}))\d"), F.lit(1)) for p in (CARD, LONG_CARD)]
    cards = F.array_distinct(F.filter(F.concat(*starts), valid))
    return F.aggregate(cards, F.struct(text.alias("text"), F.lit(0).alias("n")), replace)


def _phone(value: Column, key: str) -> Column:
    """Country code and leading zero stay, so that a number is the same with and without them."""
    digits = _digits(value)
    front = F.when(value.startswith("+"), F.regexp_extract(digits, f"^{COUNTRY}0?", 0)).otherwise(
        F.regexp_extract(digits, "^0?", 0))
    own = F.substring(digits, F.length(front) + 1, F.length(digits))
    return _refill(value, F.concat(front, _permute_digits(own, "phone", key)))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    new = permute(number, F.lit(65536), F.lit(65536), "address", key)
    octets = F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.call_function(
        "mod", _div(new, F.pow(F.lit(2), s).cast("long")), F.lit(256)).cast("string"))
    return F.when(F.array_max(parts) < 256, F.array_join(octets, ".")).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Dates with the day first or, where only that gives a date, with the month first."""
    def shifted(pattern: str) -> tuple[Column, Column]:
        text = F.translate(value, "./", "--")
        days = F.datediff(F.try_to_date(text, pattern), F.lit(FIRST_DAY).cast("date"))
        span = SPAN_FACTORS[0] * SPAN_FACTORS[1]
        new = permute(F.pmod(days, F.lit(span)), F.lit(SPAN_FACTORS[0]), F.lit(SPAN_FACTORS[1]), "date", key)
        day = F.date_add(F.lit(FIRST_DAY).cast("date"), (days - F.pmod(days, F.lit(span)) + new).cast("int"))
        return days.between(0, span * SPANS - 1), _refill(value, _digits(F.date_format(day, pattern)))

    (iso, new_iso), (day, new_day), (month, new_month) = map(shifted, ("yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy"))
    first = value.rlike(r"^\d{4}-")
    return F.when(first & iso, new_iso).when(~first & day, new_day).when(~first & month, new_month).otherwise(value)


def _mail(value: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.substring(_digest(key, F.lit("mail"), F.lower(value)), 1, 16),
                    F.lit("@example.invalid"))


def _secret(value: Column, key: str) -> Column:
    parts = r"^(.*?[:=]\s*[\x22\x27]?)([\w+/-]+)([\x22\x27]?)$"
    part = lambda k: F.regexp_extract(value, parts, k)
    digest = _digest(key, F.lit("secret"), part(2))
    return F.concat(part(1), F.rpad(digest, F.length(part(2)), digest), part(3))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``VALUE``; card numbers have theirs already."""
    return (F.when(value.contains("@"), _mail(value, key))
            .when(value.rlike("^[A-Za-z]"), _secret(value, key))
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(value, key))
            .when(value.rlike(f"^{DATE}$"), _date(value, key))
            .when(value.rlike(f"^{CARD}$"), value)
            .otherwise(_phone(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Return ``docs`` with personal data in ``text`` replaced, and ``n_values`` replaced.

    Null text stays null, with zero values. Whoever holds ``key`` can link and undo
    pseudonyms, so keep it secret and use one key for all texts that are to stay linked.
    A column of ``docs`` named ``n_values`` is replaced.
    """
    text = F.col("text")
    cards = F.when(text.rlike(CARD) | text.rlike(LONG_CARD), _replace_cards(text, key)).otherwise(
        F.struct(text.alias("text"), F.lit(0).alias("n")))
    # as an item of a list the cards are replaced once, not once a use
    docs = docs.drop("n_values").select(F.struct("*").alias("row"), F.explode(F.array(cards)).alias("cards"))
    text = F.col("cards.text")
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(VALUE), F.lit(0)))
    docs = docs.select("row", "cards", found.alias("found"))
    docs = docs.withColumn("new", F.transform("found", lambda v: pseudonym(v, key)))
    between = F.split(F.col("cards.text"), VALUE, -1)
    text = F.when(F.size("found") > 0, F.array_join(F.zip_with(
        between, F.concat("new", F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")).otherwise(F.col("cards.text"))
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return docs.select(F.col("row").withField("text", text).alias("row"),
                       (F.col("cards.n") + F.when(F.size("found") > 0, changed).otherwise(0)).cast("long").alias("n_values")
                       ).select("row.*", "n_values")


def pseudonyms_job(spark: SparkSession, folder: str, key: str = "rotate-me") -> DataFrame:
    """Every document with its personal data replaced."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, key)
