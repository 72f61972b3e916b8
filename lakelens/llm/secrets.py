"""Credentials in texts: known forms, and strings that look randomly generated.

Three known forms stand on their own: a value assigned to a name such as
``password`` or ``token``, a cloud access key id, and a long hexadecimal string.
Other keys are found by a battery of randomness tests. A candidate is a long
token of letters and digits; its characters suggest an encoding (hexadecimal,
lower- or upper-case letters with digits, or base 64). Under the hypothesis that
each character of that alphabet is equally likely, three statistics follow about
a standard normal law: the chi-squared distance of the character counts from
uniformity, the number of runs above and below the alphabet's middle, and the
correlation of neighbouring characters. A random key passes all three.

Short tokens pass such tests by chance. So each candidate also gets a p-value for
being ordinary text: the probability ratio of its characters under ordinary text
and under the uniform law, which ordinary text undercuts with at most that
probability (Markov's inequality) and which shrinks with every further
character. The candidates of one text are then accepted by the
Benjamini-Hochberg rule, which bounds the share of false discoveries.

All steps are Spark expressions. Defined cases: a null or empty text has no
secrets; repeated rows are scanned each; an empty table gives an empty result;
other columns are ignored by the job and kept by ``with_secrets``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm import spans
from lakelens.sources.tables import read_table

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)""")
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
# A whole token of 20 characters or more with a digit in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"

KINDS = ("assign", "access", "hex")

# Alphabets of the encodings, smallest first; a token belongs to the first that
# holds all its characters.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = (DIGITS + LOWER[:6], DIGITS + LOWER[:6].upper(), DIGITS + LOWER, DIGITS + LOWER.upper(),
             LOWER.upper() + LOWER + DIGITS + "+/")

# Letters per thousand letters of English text, a to z.
LETTERS = (82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1)
# Shares of lower-case letters, capitals, digits and signs in ordinary tokens that hold digits.
SHARES = {"lower": 0.55, "upper": 0.1, "digit": 0.25, "sign": 0.1}

# The battery's statistics are squared and added; a random token exceeds this
# limit once in a thousand times (chi-squared law with 3 degrees of freedom).
BATTERY_LIMIT = 16.27
FALSE_DISCOVERIES = 0.01


def _text_log_probability(c: Column) -> Column:
    """Natural logarithm of a character's probability in ordinary tokens."""
    lower = F.array(*[F.lit(SHARES["lower"] * n / 1000) for n in LETTERS])
    return F.ln(F.when(c.between("a", "z"), F.get(lower, F.ascii(c) - 97))
                .when(c.between("0", "9"), SHARES["digit"] / 10)
                .when(c.between("A", "Z"), SHARES["upper"] / 26)
                .otherwise(SHARES["sign"] / 5))


def _alphabet(token: Column) -> Column:
    """The smallest alphabet that holds the token; "-" and "_" stand for "+" and
    "/" and closing "=" signs are padding, both already rewritten."""
    chosen = F.lit(ALPHABETS[-1])
    for alphabet in reversed(ALPHABETS[:-1]):
        chosen = F.when(F.translate(token, alphabet, "") == "", alphabet).otherwise(chosen)
    return chosen


def randomness(token: Column) -> Column:
    """``{deviation, p_text}`` of a token: the summed squares of the battery's
    statistics under randomness, and the p-value for being ordinary text."""
    plain = F.translate(F.regexp_replace(token, "=+$", ""), "-_=", "+//")
    prepared = F.struct(F.split(plain, "").alias("chars"), _alphabet(plain).alias("alphabet"))

    def measured(t: Column) -> Column:
        codes = F.transform(t["chars"], lambda c: (F.instr(t["alphabet"], c) - 1).cast("double"))
        return F.struct(codes.alias("codes"), F.size(t["chars"]).cast("double").alias("n"),
                        F.length(t["alphabet"]).cast("double").alias("a"), t["chars"].alias("chars"))

    def tested(t: Column) -> Column:
        n, a, codes = t["n"], t["a"], t["codes"]
        zero = F.lit(0.0)
        squares = F.aggregate(F.array_distinct(codes), zero, lambda s, c: s + F.pow(
            F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0)))
        uniform = (a / n * squares - n - (a - 1)) / F.sqrt(2 * (a - 1) * (n - 1) / n)
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                           lambda x, y: F.struct(x.alias("x"), y.alias("y")))
        changes = F.aggregate(pairs, zero, lambda s, p: s + F.when(
            (p["x"] < a / 2) != (p["y"] < a / 2), 1.0).otherwise(0.0))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, spread = (a - 1) / 2, (a * a - 1) / 12
        serial = F.aggregate(pairs, zero, lambda s, p: s + (p["x"] - middle) * (p["y"] - middle)) / (spread * F.sqrt(n - 1))
        ratio = F.aggregate(t["chars"], zero, lambda s, c: s + _text_log_probability(c)) + n * F.ln(a)
        return F.struct((uniform * uniform + runs * runs + serial * serial).alias("deviation"),
                        F.least(F.lit(1.0), F.exp(ratio)).alias("p_text"))

    # One-element arrays let later steps name a value instead of computing it again.
    return F.transform(F.transform(F.array(prepared), measured), tested)[0]


def random_tokens(text: Column) -> Column:
    """Matches of randomly generated tokens, with a score of one minus their p-value."""
    measured = F.transform(spans.matches(text, CANDIDATE), lambda m: m.withField("test", randomness(m["text"])))

    def discoveries(found: Column) -> Column:
        ranked = F.transform(F.array_sort(F.transform(found, lambda m: m["test"]["p_text"])),
                             lambda p, i: F.when(p <= FALSE_DISCOVERIES * (i + 1) / F.size(found), p))
        return F.transform(F.array(F.coalesce(F.array_max(ranked), F.lit(-1.0))), lambda limit: F.filter(
            found, lambda m: (m["test"]["p_text"] <= limit) & (m["test"]["deviation"] <= BATTERY_LIMIT)))[0]

    accepted = F.transform(F.array(measured), discoveries)[0]
    return F.transform(accepted, lambda m: m.withField("score", 1 - m["test"]["p_text"]))


def secrets_of(text: Column) -> Column:
    """All secrets of a text as ``array<{start, order, kind, end, text, score}>``,
    sorted by start and then kind."""
    assign = F.filter(spans.matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["text"], ASSIGN, 1)) >= 8)
    return F.array_sort(F.concat(
        spans.labelled(assign, "assign", 0, F.lit(1.0)),
        spans.labelled(spans.matches(text, ACCESS, "AKIA"), "access", 1, F.lit(1.0)),
        spans.labelled(spans.matches(text, HEX), "hex", 2, F.lit(1.0)),
        spans.labelled(random_tokens(text), "random", 3)))


def with_secrets(df: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """The table with a column of each text's secrets."""
    return df.withColumn(out_col, secrets_of(F.col(text_col)))


def redact_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in their text replaced by ``mask`` and
    ``n_chars`` following; all rows and columns stay."""
    # A one-element array names the secrets, so they are searched for once.
    masked = F.transform(F.array(secrets_of(F.col("text"))), lambda found: spans.masked(F.col("text"), found, mask))[0]
    clean = documents.withColumn("text", masked)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_secrets(docs).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["order"] < len(KINDS))
    return found.select(
        "doc_id", *[spans.count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans.listing(known), 256).alias("base_sha256"), spans.listing(F.col("secrets")).alias("spans"))
