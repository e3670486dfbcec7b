"""Detect and mask PII, along with the terms that could re-identify it after masking.

Protected entities are matched by regex: addresses, numbers, and any caller-supplied terms.
Masking them is not enough if the text still contains a term correlated with the entity in the
corpus, such as a rare surname next to an email address. Following C-sanitisation (Sánchez and
Batet, 2016), an entity ``c`` has information content ``IC(c) = -log p(c)``, a term ``t`` reveals
``PMI(c, t) = log(p(c, t) / (p(c) p(t)))`` of it, and ``PMI / IC`` is the term's disclosure score.
Probabilities are fractions of all documents, and co-occurrence is counted per document.

Only DataFrame functions are used. All texts are scanned for term counts, but spans are
extracted only from those that contain PII.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from recordsync.llm.corpus import doc_id_join_key, select_texts
from recordsync.operators.skew import skew_aware_join
from recordsync.sources.storage import stage

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_WORD_CHAR_PATTERN}++"
_DOCUMENT_KEY_COLUMNS = ["key", "fingerprint"]
# A document with more entities than this is treated as a directory: its entities are not paired with terms individually.
_DIRECTORY_THRESHOLD = 16
_TASKS_PER_DOCUMENT = 16


@dataclass(frozen=True)
class EntityKind:
    """An entity type: a regex, a validator for its matches, and a normaliser that maps equivalent matches to one entity."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda match: lit(True)
    normal_form: Callable[[Column], Column] = lambda match: lower(match)
    # Substring required for a match, used as a cheap pre-filter before running the regex.
    needs: str = ""


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    """Check for 14 to 19 digits with a valid Luhn checksum (every second digit from the right is doubled and digit-summed)."""
    reversed_digits = split(reverse(_extract_digits(match)), "")
    luhn_digits = transform(
        reversed_digits,
        lambda digit, i: when(
            i % 2 == 1, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    checksum = aggregate(
        luhn_digits, lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return when(
        length(_extract_digits(match)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


# Possessive quantifiers and lookbehinds find the same leftmost matches as the plain patterns,
# but in linear time and without recursion, however long a run of letters or digits is.
PII_ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: forall(
            split(match, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    EntityKind("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    EntityKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits, needs="+"
    ),
)


def protected_terms(terms: Sequence[str], name: str = "protected") -> EntityKind:
    """Build a case-insensitive entity kind that treats the given words or phrases, such as diagnoses, as PII."""
    escaped_terms = (
        r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"
        for term in sorted(terms, key=len, reverse=True)
    )
    return EntityKind(
        name,
        f"(?iu)(?<!{_WORD_CHAR_PATTERN})(?:{'|'.join(escaped_terms)})(?!{_WORD_CHAR_PATTERN})",
    )


def sanitise(
    docs: DataFrame,
    kinds: Sequence[EntityKind] = PII_ENTITY_KINDS,
    *,
    generalise_from: float = 0.9,
    remove_from: float = 1.0,
    min_support: int = 2,
) -> DataFrame:
    """Return each row's ``doc_id``, ``spans`` (``kind``, ``start``, ``end``, ``replacement``) and sanitised ``text``.

    Span offsets are in code points, end exclusive. Spans are sorted by start, then by the order of
    ``kinds``. Each entity is replaced by its kind, e.g. ``[EMAIL]``. Every term in the same document
    is scored, regardless of distance, and risky terms are redacted throughout that document with
    kind ``term``: a disclosure score of at least ``generalise_from`` replaces the term with
    ``[NUMBER]``, ``[NAME]`` or ``[WORD]``, and at least ``remove_from`` removes it. A score of 1 means
    the term occurs only in documents that contain the entity. Any rare word can do that once by
    chance, so a term that co-occurs with the entity in fewer than ``min_support`` rows is only
    generalised.

    Texts without entities are unchanged, and null texts become empty. IDs may be null or duplicated;
    duplicate rows are all counted and get the same result. Empty input produces an empty result.
    Texts are searched in full regardless of length; redaction materialises an array of all their characters.
    """
    texts = select_texts(docs).select(
        "*", doc_id_join_key().alias("key"), xxhash64("text").alias("fingerprint")
    )
    has_entity = reduce(
        Column.__or__, (exists(_find_matches(kind), kind.is_valid) for kind in kinds)
    )
    pii_docs = stage(
        texts.where(has_entity)
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "text")
        .agg(count("*").alias("rows")),
        "private",
    )

    mentions = [
        _extract_mentions(pii_docs, rank, kind) for rank, kind in enumerate(kinds)
    ]
    mentions = stage(reduce(DataFrame.union, mentions), "mentions")
    should_remove = (col("disclosure") >= remove_from) & (col("n_both") >= min_support)
    risky_terms = _find_risky_terms(
        pii_docs, mentions, texts, min(generalise_from, remove_from), should_remove
    )
    term_spans = _find_term_spans(pii_docs, stage(risky_terms, "terms")).withColumn(
        "rank", lit(len(kinds))
    )

    span_columns = ["start", "rank", "end", "kind", "replacement"]
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS)
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_entity = col("rank") < len(kinds)
    prev_entity_end = coalesce(
        F.max(when(is_entity, col("end"))).over(preceding_window), lit(0)
    )
    spans = (
        mentions.select(*_DOCUMENT_KEY_COLUMNS, *span_columns)
        .unionByName(term_spans)
        .withColumn("done", coalesce(F.max("end").over(preceding_window), lit(0)))
        .withColumn(
            "shown",
            col("start") >= when(is_entity, prev_entity_end).otherwise(col("done")),
        )
        .where(is_entity | (col("end") > col("done")))
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            sort_array(collect_list(struct(*span_columns, "done", "shown"))).alias(
                "found"
            )
        )
    )
    spans_expr = "transform(coalesce(found, array()), s -> struct(s.kind, s.start, s.end, s.replacement))"
    return texts.join(spans.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id", expr(spans_expr).alias("spans"), _redact_spans().alias("text")
    )


def _find_matches(kind: EntityKind) -> Column:
    matches = regexp_extract_all("text", lit(kind.pattern), 0)
    return when(contains("text", lit(kind.needs)), matches).otherwise(array())


def _explode_term_hashes() -> Column:
    """Explode ``text`` into one row per distinct ``term`` hash."""
    hashes = transform(
        regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0),
        lambda term: xxhash64(term),
    )
    return explode(array_distinct(hashes)).alias("term")


def _locate_matches(
    df: DataFrame, pattern: str, *passthrough_columns: str
) -> DataFrame:
    """Return one row per ``match`` in ``text``, with its ``start`` and ``end`` offsets and the text ``before`` it."""
    split_texts = df.select(
        *_DOCUMENT_KEY_COLUMNS,
        *passthrough_columns,
        regexp_extract_all("text", lit(pattern), 0).alias("match"),
        split("text", pattern).alias("before"),
    )
    cumulative_window = (
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        split_texts.select(
            *_DOCUMENT_KEY_COLUMNS,
            *passthrough_columns,
            posexplode(arrays_zip("match", "before")),
        )
        .select(*_DOCUMENT_KEY_COLUMNS, *passthrough_columns, "pos", "col.*")
        .where("match IS NOT NULL")
        .withColumn("width", length("before") + length("match"))
        .withColumn("end", F.sum("width").over(cumulative_window))
        .withColumn("start", col("end") - length("match"))
    )


def _extract_mentions(pii_docs: DataFrame, rank: int, kind: EntityKind) -> DataFrame:
    """Return the valid matches of one entity kind, each with its ``entity`` hash."""
    return (
        _locate_matches(
            pii_docs.where(contains("text", lit(kind.needs))), kind.pattern, "rows"
        )
        .where(kind.is_valid(col("match")))
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "rows",
            "start",
            "end",
            lit(rank).alias("rank"),
            lit(kind.name).alias("kind"),
            lit(f"[{kind.name.upper()}]").alias("replacement"),
            xxhash64(lit(kind.name), kind.normal_form(col("match"))).alias("entity"),
        )
    )


def _group_entities(mentions: DataFrame) -> DataFrame:
    """Collapse each document's entities into as few groups as possible for counting term co-occurrences.

    In a regular document, a ``group`` contains the entities that occur in exactly the same documents.
    In a directory, it contains those that occur in the same ``directories``, wherever else they appear.
    Both are identified by a hash of those documents. ``n_least`` and ``n_most`` are the minimum and
    maximum document frequencies of the group's entities.
    """
    doc_entities = (
        mentions.select(*_DOCUMENT_KEY_COLUMNS, "rows", "entity")
        .repartition(*_DOCUMENT_KEY_COLUMNS)
        .distinct()
    )
    is_directory = (
        count("*").over(Window.partitionBy(*_DOCUMENT_KEY_COLUMNS))
        > _DIRECTORY_THRESHOLD
    )
    doc_entities = stage(
        doc_entities.withColumn("is_directory", is_directory), "entities"
    )
    doc_hash = xxhash64(*_DOCUMENT_KEY_COLUMNS)
    entity_stats = doc_entities.groupBy("entity").agg(
        F.sum("rows").alias("n_entity"),
        bit_xor(doc_hash).alias("holders"),
        bit_xor(when(col("is_directory"), doc_hash)).alias("directories"),
    )
    return (
        skew_aware_join(
            doc_entities,
            stage(entity_stats, "counts"),
            ["entity"],
            _DOCUMENT_KEY_COLUMNS,
            "inner",
        )
        .withColumn("group", expr("if(is_directory, directories, holders)"))
        .groupBy(
            *_DOCUMENT_KEY_COLUMNS,
            "group",
            coalesce("directories", "holders").alias("directories"),
            "is_directory",
        )
        .agg(F.min("n_entity").alias("n_least"), F.max("n_entity").alias("n_most"))
    )


def _find_risky_terms(
    pii_docs: DataFrame,
    mentions: DataFrame,
    texts: DataFrame,
    least: float,
    should_remove: Column,
) -> DataFrame:
    """Return each document's terms with a disclosure score >= ``least`` for any of its entities, with a removal flag."""
    total_docs = texts.count()

    def compute_disclosure(cooccurrence_expr: str) -> Column:
        # PMI / IC, rearranged to be exactly 1 when the term occurs only with the entity. For equal
        # counts, the rarest entity scores highest. An entity present in every document scores 0.
        return expr(
            f"coalesce(1 - try_divide(ln(n_term / {cooccurrence_expr}), ln({total_docs} / n_least)), 0)"
        )

    term_counts = stage(
        texts.select(_explode_term_hashes())
        .groupBy("term")
        .agg(count("*").alias("n_term")),
        "counts",
    )
    doc_terms = skew_aware_join(
        pii_docs.select(*_DOCUMENT_KEY_COLUMNS, "rows", _explode_term_hashes()),
        term_counts,
        ["term"],
        _DOCUMENT_KEY_COLUMNS,
        "inner",
    )
    doc_terms = doc_terms.withColumn("part", pmod("term", lit(_TASKS_PER_DOCUMENT)))
    entity_groups = _group_entities(mentions).withColumn(
        "part", expr(f"explode(sequence(0L, {_TASKS_PER_DOCUMENT - 1}))")
    )

    # Co-occurrence is bounded by the smaller frequency. Prune pairs that miss the threshold even at that bound.
    candidate_pairs = doc_terms.join(
        entity_groups.hint("shuffle_hash"), [*_DOCUMENT_KEY_COLUMNS, "part"]
    ).drop("part")
    candidate_pairs = stage(
        candidate_pairs.where(compute_disclosure("least(n_term, n_most)") >= least),
        "pairs",
    )
    pair_columns = ["group", "directories", "is_directory", "term", "n_least", "n_term"]
    pair_counts = stage(
        candidate_pairs.groupBy(*pair_columns).agg(F.sum("rows").alias("n_both")),
        "counts",
    )

    # Add directory co-occurrences to pairs from regular documents; the resulting score applies to those directories too.
    directory_counts = pair_counts.where("is_directory").selectExpr(
        "directories", "term", "n_both AS n_listed"
    )
    risky_pairs = (
        pair_counts.join(directory_counts, ["directories", "term"], "left")
        .withColumn(
            "n_both", expr("n_both + if(is_directory, 0, coalesce(n_listed, 0))")
        )
        .withColumn("disclosure", compute_disclosure("n_both"))
        .where(col("disclosure") >= least)
        .withColumn("group", explode(array_distinct(array("group", "directories"))))
        .groupBy("group", "term")
        .agg(bool_or(should_remove).alias("is_removed"))
    )
    risky_terms = skew_aware_join(
        candidate_pairs,
        stage(risky_pairs, "disclosures"),
        ["group", "term"],
        _DOCUMENT_KEY_COLUMNS,
        "inner",
    )
    return risky_terms.groupBy(*_DOCUMENT_KEY_COLUMNS, "term").agg(
        bool_or("is_removed").alias("is_removed")
    )


def _find_term_spans(pii_docs: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Return the span and replacement for every occurrence of each document's risky terms."""
    replacement = (
        when(col("is_removed"), "")
        .when(col("match").rlike(r"\p{N}"), "[NUMBER]")
        .when(col("match").rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    # Repartition by document once so that tokenising, locating terms and joining do not shuffle the texts again.
    affected_docs = pii_docs.repartition(*_DOCUMENT_KEY_COLUMNS).join(
        risky_terms, _DOCUMENT_KEY_COLUMNS, "semi"
    )
    term_matches = _locate_matches(affected_docs, _TERM_PATTERN).withColumn(
        "term", xxhash64(lower("match"))
    )
    removal_by_term = map_from_entries(
        collect_list(struct("term", "is_removed"))
    ).alias("by_term")
    return (
        term_matches.join(
            risky_terms.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(removal_by_term),
            _DOCUMENT_KEY_COLUMNS,
        )
        .withColumn("is_removed", try_element_at("by_term", col("term")))
        .where("is_removed IS NOT NULL")
        .select(
            *_DOCUMENT_KEY_COLUMNS,
            "start",
            "end",
            lit("term").alias("kind"),
            replacement.alias("replacement"),
        )
    )


def _redact_spans() -> Column:
    """Return the text with the ``found`` spans replaced.

    Overlapping spans use only the first span's replacement, except that a term never suppresses an entity's placeholder.
    """

    def apply_replacements(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, (start + 1).cast("int"), (end - start).cast("int")), ""
            )

        parts = transform(
            "found",
            lambda span: when(
                span.shown,
                concat(
                    slice_text(span.done, greatest(span.start, span.done)),
                    span.replacement,
                ),
            ),
        )
        return concat(
            array_join(parts, ""), slice_text(array_max("found.end"), size(chars))
        )

    # Slicing a character array takes time proportional to the slice rather than to the whole text.
    redacted_text = transform(array(split("text", "")), apply_replacements)[0]
    return when(col("found").isNull(), col("text")).otherwise(redacted_text)
