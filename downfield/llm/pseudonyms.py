"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, IP addresses and dates are validated, then moved to
another valid value of the same format by a keyed Feistel permutation. A
permutation never merges two values, and equal values get equal pseudonyms in
every document, so records stay linked without showing the value. E-mail
addresses and access keys have no number range to permute; a keyed digest
replaces their letters and digits one by one, each by one of its own kind.

All of it is DataFrame expressions. Texts without a match are returned as they are.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm.quality_rules import bind

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

#: What each kind looks like. None holds a capturing group. "digits" is a run of numbers that may hold cards, and
#: beside them phone numbers and dates; it ends before a short number that begins an address, a slashed date or the like.
FORMATS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|[0-9a-f]{40})(?![A-Za-z0-9])",
    "ip": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\w)",
    "date": r"(?<![\w/-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})(?![\w/-])",
    "phone": r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    "digits": r"(?<![\w-])(?=\d(?:[ -]*\d){12})\d[\d -]*\d(?![\w-])(?!(?<= \d{1,3})[./]\d)",
}
CARD = r"^[ -]*\d(?:[ -]?\d){12,18}$"
ISSUED = r"^(?:4\d{12}(?:\d{3})?|(?:5[1-5]|2[2-7]|35)\d{14}|3[47]\d{13}|3[0689]\d{12}|6\d{15,18})$"  # how issuers number cards
ANY = "|".join(FORMATS.values())
HINT = "[0-9@]|AKIA|[a-f]{40}"  # every match of ANY has one; most texts don't, and this is quick to see
FIRST_DAY, DAYS = "1900-01-01", 73_049  # to 2099-12-31


def keyed_number(key: Column | str, *parts: Column) -> Column:
    """A number of 60 bits that depends on the key and all parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(number: Column, left: int, right: int, key: Column | str, kind: str) -> Column:
    """Move a number in [0, left * right) to another one there, reversibly under the key.

    A Feistel network over number = l * right + r: by turns l moves by a keyed
    function of r, and r by one of l, each within its own range.
    """
    start = F.struct(F.floor(number / right).cast("long").alias("l"), F.pmod(number, F.lit(right)).cast("long").alias("r"))

    def turn(s: Column, i: Column) -> Column:
        on_left = i % 2 == 0
        moved = keyed_number(key, F.lit(kind), i, F.when(on_left, s["r"]).otherwise(s["l"]))
        return F.struct(F.when(on_left, (s["l"] + moved % left) % left).otherwise(s["l"]).alias("l"),
                        F.when(on_left, s["r"]).otherwise((s["r"] + moved % right) % right).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["l"] * right + s["r"])


def check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string, modulo 10; 0 for a valid card number."""
    return F.aggregate(F.reverse(F.filter(F.split(digits, ""), lambda c: c != "")), F.struct(F.lit(0).alias("sum"), F.lit(1).alias("by")),
                       lambda s, c: F.struct(
                           (s["sum"] + F.when(s["by"] == 1, c.cast("int")).otherwise(
                               (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int"))).alias("sum"),
                           (3 - s["by"]).alias("by")),
                       lambda s: s["sum"] % 10)


def refill(shape: Column, digits: Column) -> Column:
    """The shape with its digits replaced, in order, by the given ones."""
    return F.aggregate(F.filter(F.split(shape, ""), lambda c: c != ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
                       lambda s, c: F.when(c.between("0", "9"), F.struct(
                           F.concat(s["out"], F.substring(digits, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at")))
                       .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))),
                       lambda s: s["out"])


def permuted_digits(digits: Column, key: Column | str, kind: str) -> Column:
    """Permute a string of 12 to 18 digits among those of its length."""
    result = F.lit(None).cast("string")
    for n in range(12, 19):
        half = n // 2
        result = F.when(F.length(digits) == n, F.lpad(
            permute(digits.cast("long"), 10 ** half, 10 ** (n - half), key, f"{kind}{n}").cast("string"), n, "0")).otherwise(result)
    return result


def card(found: Column, key: Column | str) -> Column:
    """Permute all digits but the last, which keeps the number valid; other numbers stay."""
    digits = F.regexp_replace(found, r"\D", "")
    moved = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    last = (10 - check_sum(F.concat(moved, F.lit("0")))) % 10
    return F.when(check_sum(digits) == 0, refill(found, F.concat(moved, last.cast("string")))).otherwise(found)


def card_places(numbers: Column) -> Column:
    """Where cards stand in a list of numbers: structs of first number (from 1) and how many, in order.

    A card is a stretch of whole numbers that passes the check. Of stretches that overlap, one
    numbered as issuers do wins, then the first, then the longest. Other valid stretches count only if
    they are the whole list or have no number under three digits, or most tables would hold some.
    """
    def stretch(at: Column, n: Column) -> Column:
        taken = F.slice(numbers, at, n)
        return bind(F.array_join(taken, ""), lambda shape: bind(F.regexp_replace(shape, r"\D", ""), lambda digits: F.when(
            shape.rlike(CARD) & (digits.rlike(ISSUED) | (n == F.size(numbers)) | ~F.exists(taken, lambda x: x.rlike(r"^\D*\d{1,2}$"))),
            F.when(check_sum(digits) == 0, F.struct((~digits.rlike(ISSUED)).alias("odd"), at.alias("at"), (-n).alias("less"))))))

    valid = F.filter(F.flatten(F.transform(F.sequence(F.lit(1), F.size(numbers)), lambda at: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(19), F.size(numbers) - at + 1)), lambda n: stretch(at, n)))), lambda x: x.isNotNull())
    none = F.array().cast("array<struct<at:int,n:int>>")
    return F.array_sort(F.aggregate(F.array_sort(valid), none, lambda chosen, x: F.when(
        F.exists(chosen, lambda c: (c["at"] < x["at"] - x["less"]) & (x["at"] < c["at"] + c["n"])), chosen).otherwise(
        F.concat(chosen, F.array(F.struct(x["at"].alias("at"), (-x["less"]).alias("n")))))))


def parts(text: Column, pattern: str) -> Column:
    """Text cut into structs of text and whether it matches the pattern."""
    return F.flatten(F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), lambda gap, hit: F.array(
        F.struct(gap.alias("text"), F.lit(False).alias("hit")), F.struct(F.coalesce(hit, F.lit("")).alias("text"), hit.isNotNull().alias("hit")))))


def digit_parts(run: Column) -> Column:
    """A run of numbers cut like parts: its cards, and the phone numbers and dates between them."""
    between = f"{FORMATS['date']}|{FORMATS['phone']}"

    def cut(numbers: Column, places: Column) -> Column:
        joined = lambda at, n: F.array_join(F.slice(numbers, at, n), "")
        after = lambda place: F.coalesce(place["at"] + place["n"], F.lit(1))  # the first number after a card
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(places)), lambda k: bind(
            F.struct(after(F.get(places, k - 1)).alias("at"), F.get(places, k).alias("card")), lambda x: F.concat(
                parts(joined(x["at"], F.coalesce(x["card"]["at"], F.size(numbers) + 1) - x["at"]), between),
                F.when(x["card"].isNotNull(), F.array(F.struct(joined(x["card"]["at"], x["card"]["n"]).alias("text"), F.lit(True).alias("hit"))))
                .otherwise(F.array().cast("array<struct<text:string,hit:boolean>>"))))))

    return bind(F.split(run, r"(?<=\d)(?=[ -])"), lambda numbers: bind(card_places(numbers), lambda places: cut(numbers, places)))


def phone(found: Column, key: Column | str) -> Column:
    """Permute the ten national digits; a country code stays."""
    digits = F.regexp_replace(found, r"\D", "")
    national = F.right(digits, F.lit(10))
    moved = F.lpad(permute(national.cast("long"), 10 ** 5, 10 ** 5, key, "phone").cast("string"), 10, "0")
    return refill(found, F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), moved))


def ip(found: Column, key: Column | str) -> Column:
    """Permute an address among all addresses."""
    number = F.aggregate(F.split(found, r"\."), F.lit(0).cast("long"), lambda n, x: n * 256 + x.cast("long"))
    moved = permute(number, 1 << 16, 1 << 16, key, "ip")
    return F.array_join(F.transform(F.array(*[F.lit(256 ** i) for i in (3, 2, 1, 0)]),
                                    lambda unit: (F.floor(moved / unit) % 256).cast("string")), ".")


def date(found: Column, key: Column | str) -> Column:
    """Permute a valid date among the days of 1900 to 2099; month before day in slashed dates."""
    dashed = found.contains("-")
    day = F.when(dashed, F.try_to_date(found, "yyyy-MM-dd")).otherwise(F.try_to_date(found, "M/d/yyyy"))
    number = F.datediff(day, F.lit(FIRST_DAY))
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(number, 319, 229, key, "date").cast("int"))
    return F.when(number.between(0, DAYS - 1), F.when(dashed, F.date_format(moved, "yyyy-MM-dd"))
                  .otherwise(F.date_format(moved, "M/d/yyyy"))).otherwise(found)


def letters(found: Column, key: Column | str, kind: str) -> Column:
    """Replace each letter and digit by a keyed one of its kind; longer texts take more digests."""
    small, large = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def other(c: Column, i: Column) -> Column:
        number = keyed_number(key, F.lit(kind), found, i)
        pick = lambda chars: F.substring(F.lit(chars), (number % len(chars) + 1).cast("int"), F.lit(1))
        return (F.when(c.between("0", "9"), pick("0123456789")).when(c.between("a", "z"), pick(small))
                .when(c.between("A", "Z"), pick(large)).otherwise(c))

    return F.array_join(F.transform(F.filter(F.split(found, ""), lambda c: c != ""), other), "")


def pseudonym(found: Column, key: Column | str) -> Column:
    """The pseudonym of one value. Of an e-mail address, the domain's last part stays."""
    is_a = lambda kind: found.rlike(f"^(?:{FORMATS[kind]})$")
    name, ending = F.regexp_extract(found, r"^(.*)(\.[^.]*)$", 1), F.regexp_extract(found, r"^(.*)(\.[^.]*)$", 2)
    hexadecimal = F.substring(F.sha2(F.concat(F.lit(key), found), 256), 1, 40)
    return (F.when(found.contains("@"), F.concat(letters(name, key, "email"), ending))
            .when(found.rlike("^[0-9a-f]{40}$"), hexadecimal)
            .when(found.startswith("AKIA"), F.concat(F.lit("AKIA"), letters(F.substring(found, 5, 16), key, "access_key")))
            .when(is_a("ip"), ip(found, key)).when(is_a("date"), date(found, key))
            .when(is_a("phone"), phone(found, key)).otherwise(card(found, key)))


def pseudonymize(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace personal data in a text column; every other column stays.

    count names a column for how many values were replaced. A null text stays
    null, with a count of 0. Numbers that fail their check (cards) and impossible
    dates are no personal data and stay. Columns of docs named _key, _parts or _new are dropped.
    """
    # As the result of a subquery, the key shows neither in query plans nor in logs of them.
    docs = docs.withColumn("_key", docs.sparkSession.createDataFrame([(key,)], "key string").scalar())
    key = F.col("_key")
    body = F.col(text)
    single = rf"[^\d -]|^(?:{FORMATS['access_key']}|{FORMATS['date']}|{FORMATS['phone']})$"
    work = docs.withColumn("_parts", F.when(body.rlike(HINT) & body.rlike(ANY), F.flatten(F.transform(parts(body, ANY), lambda x: F.when(
        x["hit"] & ~x["text"].rlike(single), digit_parts(x["text"])).otherwise(F.array(x))))))
    work = work.withColumn("_new", F.transform("_parts", lambda x: F.when(x["hit"], pseudonym(x["text"], key)).otherwise(x["text"])))
    if count:
        work = work.withColumn(count, F.when(F.col("_parts").isNotNull(), F.size(F.filter(
            F.arrays_zip(F.col("_parts.text").alias("a"), F.col("_new").alias("b")), lambda x: x["a"] != x["b"]))).otherwise(0))
    return work.withColumn(text, F.coalesce(F.array_join("_new", ""), body)).drop("_parts", "_new", "_key")


_own_keys: dict[str, str] = {}


def secret_key(spark: SparkSession) -> str:
    """The pseudonym key from the session setting spark.downfield.pseudonymKey.

    Without it every application draws a key of its own: values stay linked within its
    results, but not with those of others.
    """
    return spark.conf.get("spark.downfield.pseudonymKey", None) or _own_keys.setdefault(
        spark.sparkContext.applicationId, secrets.token_hex(32))


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with personal data in its text replaced, and how many values were."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pseudonymize(docs, secret_key(spark), count="n_replaced")
