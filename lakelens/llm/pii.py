"""Personal data in texts: patterns propose spans, validators confirm them and
nearby words adjust their score.

E-mail addresses, IPv4 addresses, payment cards (Luhn check) and international
phone numbers stand on their own. Bank accounts (IBAN) must pass their mod-97
check. National phone numbers and social security numbers look like many other
numbers, so they count only when a word close before them says what they are.

All steps are Spark expressions. Defined cases: a null or empty text has no
spans; repeated rows are scanned each; an empty table gives an empty result;
other columns are ignored by the job and kept by ``with_personal_data``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm import spans
from lakelens.sources.tables import read_table

# A match can only begin where its first run of characters begins or where the
# previous match ended, so a long run that leads nowhere is read once.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
NATIONAL_PHONE = r"(?<![0-9+][\x20.-]?)\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])"
SOCIAL_SECURITY = r"(?<![0-9][\x20.-]?)[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\x20.-]?[0-9])"

# An IPv4 part of at most 255, with any leading zeros.
IP_VALID = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"

PHONE_WORDS = r"(?i)\b(?:phone|tel|call|mobile|cell|fax|whatsapp)\b"
SECURITY_WORDS = r"(?i)\b(?:ssn|social security)\b"

# Scores before context, and what a fitting word nearby adds. Spans below the
# threshold are dropped.
CONTEXT_BONUS, THRESHOLD = 0.4, 0.5

# The kinds that stand on their own, in the order in which spans list them.
SURE_KINDS = ("email", "ip", "card", "phone")


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """The Luhn check: from the right, every second digit counts double, with
    the digits of the product added."""
    total = F.aggregate(
        F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(1).alias("times")),
        lambda s, d: F.struct(
            (s["sum"] + F.when(s["times"] == 1, d.cast("int")).otherwise(
                F.floor(d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10)).alias("sum"),
            (F.lit(3) - s["times"]).alias("times")),
        lambda s: s["sum"])
    return total % 10 == 0


def mod97_valid(account: Column) -> Column:
    """The IBAN check: first four characters last, letters as 10 to 35, and the
    number must leave 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(
        c.rlike("[0-9]"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def _scored(found: Column, base: float, words: str) -> Column:
    scored = F.transform(found, lambda m: m.withField(
        "score", F.lit(base) + F.when(m["before"].rlike(words), CONTEXT_BONUS).otherwise(0.0)))
    return F.filter(scored, lambda m: m["score"] >= THRESHOLD)


def personal_data(text: Column) -> Column:
    """All confirmed spans of a text as ``array<{start, order, kind, end, text,
    score}>``, sorted by start and then kind."""

    def digits(m: Column) -> Column:
        return F.length(digits_of(m["text"]))

    ip = F.filter(spans.matches(text, IP), lambda m: m["text"].rlike(IP_VALID))
    card = F.filter(spans.matches(text, CARD), lambda m: F.when(
        digits(m).between(14, 19), luhn_valid(digits_of(m["text"]))).otherwise(False))
    phone = F.filter(spans.matches(text, PHONE, "+"), lambda m: digits(m).between(10, 15))
    iban = F.filter(spans.matches(text, IBAN), lambda m: mod97_valid(m["text"]))
    national = _scored(spans.matches(text, NATIONAL_PHONE), 0.3, PHONE_WORDS)
    security = _scored(spans.matches(text, SOCIAL_SECURITY, "-"), 0.3, SECURITY_WORDS)
    return F.array_sort(F.concat(
        spans.labelled(spans.matches(text, EMAIL, "@"), "email", 0, F.lit(0.9)),
        spans.labelled(ip, "ip", 1, F.lit(0.7)),
        spans.labelled(card, "card", 2, F.lit(0.9)),
        spans.labelled(phone, "phone", 3, F.lit(0.8)),
        spans.labelled(iban, "iban", 4, F.lit(0.95)),
        spans.labelled(national, "national_phone", 5),
        spans.labelled(security, "social_security", 6)))


def with_personal_data(df: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """The table with a column of each text's confirmed spans."""
    return df.withColumn(out_col, personal_data(F.col(text_col)))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs).select("doc_id", "personal_data")
    sure = F.filter("personal_data", lambda s: s["order"] < len(SURE_KINDS))
    return found.select(
        "doc_id", *[spans.count_of(F.col("personal_data"), kind).alias(f"n_{kind}") for kind in SURE_KINDS],
        F.sha2(spans.listing(sure), 256).alias("base_sha256"), spans.listing(F.col("personal_data")).alias("spans"))
