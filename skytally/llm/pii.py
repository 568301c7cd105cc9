"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Masking an address is not enough if the words around it give it away. The addresses and numbers
that `pii_patterns` finds are the protected entities. An entity `e` carries the information
`IC(e) = -log p(e)`, of which a term `t` discloses `PMI(e, t) = log p(e, t) / (p(e) p(t))`. All
probabilities are shares of the corpus's documents.

A term that discloses too much of an entity is masked throughout the documents that mention that.
It is generalised to its first characters, as in `941*`, or removed if even those disclose too much.
Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnull,
    lead,
    left,
    length,
    lit,
    log,
    lower,
    nvl,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skytally.llm.corpus import select_keyed_texts
from skytally.llm.pii_patterns import PII_PATTERNS, find_mentions, locate, matches
from skytally.llm.staging import Stored, attach, materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"
_TERM_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class DisclosureConfig:
    """When a term gives an entity away.

    `threshold` is the share of the entity's information from which it does. The two co-occur if
    one document holds both, however far apart. Every entity is scored: for one in a single text,
    the term's frequency in the corpus decides. A generalised term keeps its first `stem`
    characters.
    """

    threshold: float = 0.9
    stem: int = 3


def sanitise(docs: DataFrame, disclosure: DisclosureConfig | None = None) -> DataFrame:
    """One row per row of `docs`: `doc_id`, the masked `spans`, and the sanitised `text`.

    A span has a `kind`, a `start` and exclusive `end` in code points, and a `replacement`. Spans
    are ordered by start and then by kind. Those of different kinds may overlap.

    A null text is empty, and long ones are searched whole. Null and repeated ids are judged by
    their own text, and repeated rows all count as documents. Other columns are ignored, and an
    empty table gives an empty result.
    """
    corpus = select_keyed_texts(docs)
    mentions = materialize(find_mentions(corpus), "mentions")
    direct = mentions.rows.selectExpr("*", "'[' || upper(kind) || ']' AS replacement")
    indirect = _find_disclosing_terms(
        corpus, mentions, disclosure or DisclosureConfig()
    )
    edits = materialize(
        _collect_edits(direct.select(*indirect.columns).union(indirect)), "edits"
    )
    span = "struct(edit.kind, edit.start, edit.end, edit.replacement)"
    return attach(corpus, edits, ["doc"], "left").select(
        "doc.doc_id",
        expr(f"transform(nvl(edits, array()), edit -> {span}) AS spans"),
        when(isnull("edits"), col("text")).otherwise(_apply_edits()).alias("text"),
    )


def _find_disclosing_terms(
    corpus: DataFrame, mentions: Stored, rules: DisclosureConfig
) -> DataFrame:
    """The spans of the terms that give an entity away, each with its `replacement`."""
    entities = materialize(_select_representative_entities(mentions), "entities")
    terms = materialize(
        attach(corpus, entities.select("doc"), ["doc"], "left_semi")
        .select("doc", matches(_TERM_PATTERN).alias("matches"))
        .transform(locate, "doc")
        .select("doc", "start", "end", lower("found").alias("term")),
        "terms",
    ).rows
    term = col("term")
    forms = terms.select(
        "doc", explode(array(term, _generalise_term(term, rules))).alias("form")
    )
    forms = materialize(forms.distinct(), "forms").rows
    wanted = materialize(forms.select("form").distinct(), "wanted")
    frequencies = materialize(
        _compute_document_frequencies(corpus, wanted, rules), "frequencies"
    )
    information = log(lit(float(corpus.count())) / col("with_entity"))

    def discloses(with_both: Column) -> Column:
        disclosed = information + log(with_both / col("with_form"))
        return (information > 0) & (disclosed >= rules.threshold * information)

    # The two share at most the entity's documents. A pair that fails even then needs no count.
    pairs = attach(attach(forms, frequencies, ["form"]), entities, ["doc"])
    pairs = materialize(pairs.where(discloses(col("with_entity"))), "pairs").rows
    risky = (
        pairs.groupBy("entity", "form", "with_entity", "with_form")
        .agg(F.sum("copies").alias("with_both"))
        .where(discloses(col("with_both")))
    )
    unsafe = attach(
        pairs, materialize(risky.select("entity", "form"), "risky"), ["entity", "form"]
    )
    unsafe = materialize(
        unsafe.select("doc", "form", lit(True).alias("unsafe")).distinct(), "unsafe"
    )

    masked = attach(terms, unsafe.select("doc", term="form"), ["doc", "term"])
    generalised = masked.withColumn("form", _generalise_term(term, rules))
    is_safe = isnull("unsafe") & (length("term") > rules.stem)
    return attach(generalised, unsafe, ["doc", "form"], "left").select(
        "doc",
        lit(TERM_KIND).alias("kind"),
        "start",
        "end",
        when(is_safe, col("form"))
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("replacement"),
    )


def _select_representative_entities(mentions: Stored) -> DataFrame:
    """Each `doc` with its entities, and the number of documents `with_entity`.

    Entities of the same documents are disclosed by the same terms, so one stands for them all, and
    a long list of addresses makes few pairs. Sets of documents are compared by two 64-bit hashes.
    """
    mentioned = mentions.rows.select("doc", "copies", "entity").distinct()
    hashes = (bit_xor(xxhash64(lit(seed), "doc")) for seed in range(2))
    representatives = (
        mentioned.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), array(*hashes).alias("documents"))
        .groupBy("with_entity", "documents")
        .agg(F.min("entity").alias("entity"))
        .drop("documents")
    )
    return attach(
        mentioned, materialize(representatives, "representatives"), ["entity"]
    )


def _generalise_term(term: Column, rules: DisclosureConfig) -> Column:
    return concat(left(term, lit(rules.stem)), lit("*"))


def _compute_document_frequencies(
    corpus: DataFrame, wanted: Stored, rules: DisclosureConfig
) -> DataFrame:
    """In how many of all documents each `wanted` form occurs."""
    stems = array_distinct(
        transform("terms", lambda term: _generalise_term(term, rules))
    )
    # Terms are set apart first, because the small form of a sigma depends on what follows it.
    spaced = lower(regexp_replace("text", _TERM_SEPARATOR_PATTERN, " "))
    terms = corpus.select(array_distinct(split(spaced, " ")).alias("terms"))
    forms = terms.select(explode(concat("terms", stems)).alias("form"))
    with_form = count("*").alias("with_form")
    if wanted.is_small:
        return (
            attach(forms, wanted, ["form"], "left_semi").groupBy("form").agg(with_form)
        )
    return attach(forms.groupBy("form").agg(with_form), wanted, ["form"])


def _collect_edits(spans: DataFrame) -> DataFrame:
    """Each document's spans in order, with the position up to which earlier ones have `covered`.

    A term that overlaps a mention is removed, as its first characters could be part of that.
    """
    kinds = lit([*(kind.name for kind in PII_PATTERNS), TERM_KIND])
    earlier = Window.partitionBy("doc").orderBy("start", "rank")
    covered = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = (col("start") < col("covered")) | (
        lead("start").over(earlier) < col("end")
    )
    removed = when((col("kind") == TERM_KIND) & overlaps, REDACTION_PLACEHOLDER)
    edit = struct("start", "rank", "kind", "end", "replacement", "covered")
    return (
        spans.withColumn("rank", array_position(kinds, col("kind")))
        .withColumn("covered", nvl(covered, lit(0)))
        .withColumn("replacement", removed.otherwise(col("replacement")))
        .where(f"kind != '{TERM_KIND}' OR end > covered")
        .groupBy("doc")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def _apply_edits() -> Column:
    """Apply the `edits`. In UTF-32, cutting out a piece does not need a scan from the start."""

    def piece(start: str, end: str) -> str:
        cut = f"substring(wide, 4 * {start} + 1, 4 * greatest({end} - {start}, 0))"
        return f"decode(X'0000FEFF' || {cut}, 'UTF-32')"

    replacement = "if(edit.end > edit.covered, edit.replacement, '')"
    step = f"{piece('edit.covered', 'edit.start')} || {replacement}"
    rest = piece("array_max(edits.end)", "length(text)")
    edited = f"array_join(transform(edits, edit -> {step}), '') || {rest}"
    return expr(f"transform(array(encode(text, 'UTF-32')), wide -> {edited})[0]")
