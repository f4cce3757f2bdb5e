"""Personal data in texts: proposed by form, confirmed by checksum, weighed by the words near it.

Regular expressions propose spans.  A check on the digits (Luhn for cards, mod 97 for
account numbers) drops those that only look the part.  What is left gets a score,
raised by words such as "born" or "call" beside it.  Sound forms like an e-mail
address count on their own; a bare date or a local phone number only in context.

All steps are DataFrame functions on a single row, so a text never meets another
and no rows are shuffled.  Arrays are zipped before a lambda reads them: one that it
reads by index could be worked out again for each element.  Patterns read each character a few times at most, and
work on a text grows in proportion to its length.  A missing text counts as empty
and has no personal data; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
BEFORE, AFTER = 40, 20
CONTEXT_BONUS = 0.4

#: Letters of countries by the length of their account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT", 26: "IS TR", 27: "FR GR IT MC SM", 28: "AL AZ CY DO GT HU LB PL", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT SC",
}
_IBAN = "|".join(
    rf"(?:{'|'.join(names.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, names in IBAN_COUNTRIES.items()
)
_LOCAL = "A-Za-z0-9._%+-"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]+", "")


def _luhn(found: Column) -> Column:
    return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))


def _mod_97(found: Column) -> Column:
    """Whether the number, first four characters last and letters as 10 to 35, leaves 1 when divided by 97."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    signs = F.regexp_extract_all(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), F.lit("."), F.lit(0))
    value = lambda sign: F.when(sign < "A", F.ascii(sign) - 48).otherwise(F.ascii(sign) - 55)
    return F.aggregate(signs, F.lit(0), lambda rest, s: (rest * F.when(s < "A", 10).otherwise(100) + value(s)) % 97) == 1


class Form(NamedTuple):
    """``alone`` is the score of a span that passes ``check``, without context words."""

    pattern: str
    check: Callable[[Column], Column]
    alone: float
    context: str


#: Forms that count wherever they stand.  Their patterns take runs of characters whole, so that no text is read again and again.
SOUND = {
    "email": Form(
        rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.6, r"mail|contact|write|@"
    ),
    "ip": Form(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"), 0.5, r"\bip\b|address|host|client|login|visitor",
    ),
    "card": Form(r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.6, r"card|visa|master|amex|credit|debit|karte|carte|tarjeta|paid"),
    "phone": Form(
        r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.6, r"phone|tel|call|fax|mobile|cell|whatsapp|handy|móvil"
    ),
}
#: Forms that the checksum or the context has to bear out.
WEAK = {
    "iban": Form(rf"\b(?:{_IBAN})(?![A-Z0-9])", _mod_97, 0.6, r"iban|account|bank|konto|compte|cuenta"),
    "ssn": Form(
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3, r"ssn|social|security|tax"
    ),
    "local_phone": Form(
        r"(?<![0-9+(/.-])(?<!\+[0-9]{1,3}\x20)\(?[0-9]{2,5}\)?[\x20/.-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9/.-])",
        lambda m: F.length(_digits(m)).between(8, 12), 0.2, r"phone|\btel|\bcall|\bfax|mobile|\bcell|whatsapp|handy|móvil",
    ),
    "birth_date": Form(
        r"(?<![0-9./-])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2})(?![0-9./-])",
        lambda m: F.lit(True), 0.1, r"\bborn|birth|\bdob\b|geboren|geburt|\bnée?\b|naissance|nacid|nacimiento",
    ),
}
FORMS = SOUND | WEAK
SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


def _running_sums(df: DataFrame, column: str, block: int = 64) -> DataFrame:
    """``df`` with the sum up to and with each of the numbers in the array ``column`` in its place.

    Sums run within blocks, then over the blocks, as extending one array step by step
    would copy it each time.
    """
    last = lambda sums: F.element_at(sums, -1)
    extend = lambda sums, x: F.concat(sums, F.array(last(sums) + x))
    zero = F.array(F.lit(0).cast("long"))
    starts = F.when(F.size(column) > 0, F.sequence(F.lit(1), F.size(column), F.lit(block)))
    df = df.withColumn("_inside", F.transform(starts, lambda at: F.aggregate(F.slice(column, at, F.lit(block)), zero, extend)))
    before = F.slice(F.aggregate("_inside", zero, lambda sums, b: extend(sums, last(b))), F.lit(1), F.size("_inside"))
    shifted = F.zip_with("_inside", before, lambda b, base: F.transform(F.slice(b, F.lit(2), F.lit(block)), lambda x: x + base))
    return df.withColumn(column, F.flatten(shifted)).drop("_inside")


def _proposed(df: DataFrame, form: Form, text: str) -> DataFrame:
    """Add ``_found``, the matches in ``text``, ``_gaps``, what stands around them, and ``_scores`` (0: failed its check)."""
    df = df.withColumn("_found", F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)))
    df = df.withColumn("_gaps", F.when(F.size("_found") > 0, F.split(text, form.pattern)))
    near = lambda i: F.concat_ws(" ", F.right(F.get("_gaps", i), F.lit(BEFORE)), F.left(F.get("_gaps", i + 1), F.lit(AFTER)))
    bonus = lambda i: F.when(F.lower(near(i)).rlike(form.context), CONTEXT_BONUS).otherwise(0.0)
    return df.withColumn("_scores", F.transform("_found", lambda m, i: F.when(form.check(m), form.alone + bonus(i)).otherwise(0.0)))


def with_personal_data(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs`` with ``personal_data``, in place of any column of that name.

    It lists ``kind``, ``start``, ``end`` and ``score`` of the spans in ``text`` that
    score ``least_score`` or more, by kind in the order of ``FORMS``, then by start.
    Places count characters; ends are exclusive.  Spans of different kinds may overlap.
    """
    kept = [c for c in docs.columns if c != "personal_data"]
    df = docs.select(F.struct(*kept).alias("_doc"), F.coalesce("text", F.lit("")).alias("_text"))
    for kind, form in FORMS.items():
        df = _proposed(df, form, "_text")
        sizes = F.zip_with("_found", "_gaps", lambda m, gap: (F.length(gap) + F.coalesce(F.length(m), F.lit(0))).cast("long"))
        df = _running_sums(df.withColumn("_ends", sizes), "_ends")
        span = lambda x: F.struct(F.lit(kind).alias("kind"), (x["_ends"] - F.length(x["_found"])).alias("start"), x["_ends"].alias("end"), x["_scores"].alias("score"))
        good = F.filter(F.arrays_zip("_found", "_scores", "_ends"), lambda x: x["_scores"] >= least_score)
        spans = F.coalesce(F.transform(good, span), F.array()).cast(SPANS)
        df = df.withColumn(f"_{kind}", spans).drop("_found", "_gaps", "_scores", "_ends")
    return df.select("_doc.*", F.concat(*[F.col(f"_{kind}") for kind in FORMS]).alias("personal_data"))


def without_personal_data(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs`` with the kind in brackets, such as ``[email]``, in place of personal data in ``text``; missing texts stay missing.

    Kinds are replaced one after the other, so of two that overlap the first stands.
    """
    df = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("text").alias("_text"))
    for kind, form in FORMS.items():
        df = _proposed(df, form, "_text")
        said = lambda x: F.concat(x["_gaps"], F.when(x["_scores"] >= least_score, f"[{kind}]").otherwise(F.coalesce(x["_found"], F.lit(""))))
        parts = F.transform(F.arrays_zip("_found", "_gaps", "_scores"), said)
        df = df.select("_doc", F.coalesce(F.array_join(parts, ""), "_text").alias("_text"))
    return df.select(*[F.col("_text").alias("text") if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each sound form every document has, and where all of it is."""
    found = with_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        *[F.size(F.filter("personal_data", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in SOUND],
        F.sha2(listed(F.filter("personal_data", lambda s: s.kind.isin(*SOUND))), 256).alias("base_sha256"),
        listed("personal_data").alias("spans"),
    )
