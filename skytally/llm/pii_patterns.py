"""Regex-based detection of email addresses, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

_DIGITS_SQL = "translate(found, ' ().+-', '')"
_LUHN_SUM_SQL = f"""aggregate(
    transform(split(reverse({_DIGITS_SQL}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, product) -> total + product % 10 + int(product > 9))"""


class PiiPattern(NamedTuple):
    """A PII detection rule. Every match of `pattern` contains `cue`, which is used as a prefilter.

    `check` validates a match and `value` normalises it for comparison. Both are SQL expressions
    over the matched text, `found`.
    """

    name: str
    cue: str
    pattern: str
    check: str
    value: str


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
PII_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        "lower(found)",
    ),
    PiiPattern(
        "ip",
        ".",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(found, '[.]'), part -> nvl(try_cast(part AS int), 256) <= 255)",
        "found",
    ),
    PiiPattern(
        "card",
        "",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"if(length({_DIGITS_SQL}) BETWEEN 14 AND 19, {_LUHN_SUM_SQL} % 10 = 0, false)",
        _DIGITS_SQL,
    ),
    PiiPattern(
        "phone",
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS_SQL}) BETWEEN 10 AND 15",
        _DIGITS_SQL,
    ),
)


def find_mentions(corpus: DataFrame) -> DataFrame:
    """Return `kind`, `start`, exclusive `end` and `entity` for each mention in a `doc`'s `text`.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
    without a retry. Mentions from duplicate rows are deduplicated and counted in `copies`.
    """
    matches_by_kind = (
        struct(
            lit(rule.name).alias("kind"),
            when(col("text").contains(rule.cue), matches(rule.pattern)).alias(
                "matches"
            ),
        )
        for rule in PII_PATTERNS
    )
    when_clauses = " ".join(
        f"WHEN '{rule.name}' THEN if({rule.check}, '{rule.name}:' || {rule.value}, NULL)"
        for rule in PII_PATTERNS
    )
    return (
        corpus.where(col("text").rlike("[0-9@]"))
        .select("doc", inline(array(*matches_by_kind)))
        .transform(locate, "doc", "kind")
        .withColumn("entity", expr(f"CASE kind {when_clauses} END"))
        .where("entity IS NOT NULL")
        .drop("found")
    )


def matches(pattern: str) -> Column:
    """Extract the matches in `text`, each as `found` with the length of the preceding `gap`."""
    extracted = regexp_extract_all("text", lit(pattern), 0)
    gap_lengths = transform(split("text", pattern), lambda gap: length(gap))
    return arrays_zip(extracted.alias("found"), gap_lengths.alias("gap"))


def locate(rows: DataFrame, *keys: str) -> DataFrame:
    """Explode `matches` into one row per key and match, with `start` and `end` in code points."""
    end = F.sum(col("gap") + length("found")).over(
        Window.partitionBy(*keys).orderBy("number")
    )
    return (
        rows.select(*keys, posexplode_outer("matches").alias("number", "match"))
        .select(*keys, "number", "match.*")
        .where("found IS NOT NULL")
        .groupBy(*keys, "number", "found", "gap")
        .agg(count("*").alias("copies"))
        .withColumn("end", end.cast("int"))
        .selectExpr(*keys, "copies", "found", "end - length(found) AS start", "end")
    )
