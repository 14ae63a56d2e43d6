"""Mask PII, and the terms that could re-identify it, using only Spark SQL.

Identifiers (email, IP, card, phone) are detected by regex; each distinct one is a protected entity c.
Masking c is not enough if a term t in its documents rarely occurs anywhere else. Following Sánchez and Batet
("C-sanitized: a privacy model for document redaction and sanitization", 2016), the fraction of c's
information that t discloses is

    PMI(c; t) / IC(c)  =  log(p(c | t) / p(c)) / -log p(c)

with probabilities estimated over all documents. It approaches 1 when t often co-occurs with c and never
occurs without it. A pseudo-count of 0.5 occurrences without c discounts low-frequency terms.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from deedworks.functions.expressions import sql_literal, aliased_exprs
from deedworks.llm.documents import sql_let, select_texts
from deedworks.llm.workspace import with_scratch_cleanup
from deedworks.operators.groups import over_clause
from deedworks.operators.joins import null_safe_join
from deedworks.operators.staging import stage, stage_with_metrics

GENERALISE_AT, REMOVE_AT = 0.9, 0.97

_ENTITIES_PER_SALT = 32

_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_LUHN_SUM = """aggregate(sequence(1, length(digits)), 0, (total, place) -> total + if(
    place % 2 = 1,
    int(substring(digits, -place, 1)),
    array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(substring(digits, -place, 1))]))"""

# Maps each kind to a cheap pre-filter on the text, a regex, and a validation check for matches. Lookbehinds
# and possessive quantifiers keep matching linear and avoid stack overflows on long runs of letters or digits.
IDENTIFIER_PATTERNS = {
    "email": (
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        "has_digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(span.value, '[.]'), part -> try_cast(part AS int) <= 255)",
    ),
    "card": (
        "has_digit",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        sql_let(
            f"if(length(digits) <= 19, {_LUHN_SUM} % 10 = 0, false)", digits=_DIGITS
        ),
    ),
    "phone": (
        "has_digit",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) IN (9, 10, 11, 12, 13, 14, 15)",
    ),
}

_TERM_PATTERN = r"[a-z\p{L}\p{M}\p{N}]++"
_EMPTY_SPANS = (
    "CAST(array() AS array<struct<kind: string, start: int, end: int, value: string>>)"
)
_ROW_HASH = "xxhash64(doc_id, text)"

# Disclosure score of the term in ``span``, or null if it is below the threshold.
# Uses binary search because Spark map lookups are linear.
_DISCLOSURE_LOOKUP = sql_let(
    """aggregate(strides, 0,
        (at, stride) -> if(get(disclosures, at + stride).term <= sought, at + stride, at),
        at -> if(disclosures[at].term = sought, disclosures[at].disclosure, NULL))""",
    sought="lower(span.value)",
)

_PLACEHOLDER = r"""CASE
    WHEN span.start < done THEN ''
    WHEN span.kind != 'term' THEN concat('[', upper(span.kind), ']')
    WHEN {disclosure} >= {remove_at} THEN '[REMOVED]'
    WHEN span.value RLIKE '^\\pN' THEN '[NUMBER]'
    WHEN span.value != lower(span.value) THEN '[NAME]'
    ELSE '[WORD]'
END"""


def sanitise(
    docs: DataFrame, generalise_at: float = GENERALISE_AT, remove_at: float = REMOVE_AT
) -> DataFrame:
    """Return ``doc_id``, the PII ``spans``, and the ``sanitised`` text for each input row.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``value``. Spans are ordered
    by kind (email, ip, card, phone, term), then by start. A term co-occurs with an identifier when
    both appear in the same text, at any distance. If its disclosure score is at least ``generalise_at``,
    it is replaced by its class ([NAME], [NUMBER], [WORD]) in every document with that identifier; at
    ``remove_at`` or above, it is replaced by [REMOVED]. Overlapping spans share the placeholder of the
    first span, or of the longest on a tie.

    Documents without identifiers are unchanged. Null ids are kept, and duplicate rows each count
    as a document and get the same result.
    """
    rows = select_texts(docs).selectExpr("*", "struct(doc_id) AS carried")
    return _sanitise(rows, generalise_at, remove_at).select(
        "carried.*", "spans", "sanitised"
    )


def sanitise_documents(
    docs: DataFrame, generalise_at: float = GENERALISE_AT, remove_at: float = REMOVE_AT
) -> DataFrame:
    """Return all rows and columns of ``docs`` with ``text`` masked as in ``sanitise``. Null texts stay null."""
    rows = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(text, '') AS text",
        "struct(text IS NULL AS missing, struct(* EXCEPT (text)) AS others) AS carried",
    )
    masked = _sanitise(rows, generalise_at, remove_at)
    restored = masked.selectExpr(
        "carried.others.*", "if(carried.missing, NULL, sanitised) AS text"
    )
    return restored.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))


def _sanitise(rows: DataFrame, generalise_at: float, remove_at: float) -> DataFrame:
    sensitive_terms = _find_sensitive_terms(
        rows.select("doc_id", "text"), generalise_at
    )
    joined = rows.withColumn("row_hash", expr(_ROW_HASH)).join(
        sensitive_terms, "row_hash", "left"
    )
    term_spans = sql_let(
        f"filter({_matches('blanked', 'term', _TERM_PATTERN)}, span -> {_DISCLOSURE_LOOKUP} IS NOT NULL)",
        blanked=_blank_identifiers(),
    )
    spans = sql_let(
        f"if(disclosures IS NULL, identifiers, concat(identifiers, {term_spans}))",
        identifiers=_find_identifier_spans(),
    )
    masked_text = _replace_spans(
        "spans",
        _PLACEHOLDER.format(disclosure=_DISCLOSURE_LOOKUP, remove_at=float(remove_at)),
    )
    return joined.withColumn("spans", expr(spans)).selectExpr(
        "carried", "spans", f"{masked_text} AS sanitised"
    )


@with_scratch_cleanup
def _find_sensitive_terms(texts: DataFrame, threshold: float) -> DataFrame:
    """Return the sorted ``disclosures`` that reach ``threshold`` for each ``row_hash`` that has any.

    ``strides`` holds the step sizes for a binary search over them.
    """
    inverse_freq = f"({texts.count()} / entity_docs)"
    holders = stage(_extract_entities_and_terms(texts), "holders")
    # A term in more documents than this cannot reach the threshold, even if it is in all of the entity's documents.
    max_term_docs = f"entity_docs * pow({inverse_freq}, {1 - float(threshold)}D)"
    mentions, metrics = stage_with_metrics(
        _select_entity_mentions(holders, max_term_docs),
        "mentions",
        max_term_docs="coalesce(max(max_term_docs), 0)",
    )
    vocabulary = sql_let(_extract_terms(), identifiers=_find_identifier_spans())
    terms = (
        texts.selectExpr(f"explode({vocabulary}) AS term")
        .groupBy("term")
        .agg(*aliased_exprs(term_docs="count(*)"))
    )
    cooccurrences = _sightings(
        holders, mentions, terms.filter(col("term_docs") <= metrics["max_term_docs"])
    )

    pair_counts = cooccurrences.groupBy(
        "entity", "term", "stand_in", "entity_docs", "term_docs"
    ).agg(
        *aliased_exprs(
            in_directories="count_if(listed)", elsewhere="count_if(NOT listed)"
        )
    )
    group_window = over_clause(["stand_in", "term"])
    pair_counts = pair_counts.selectExpr(
        "*", f"elsewhere + sum(in_directories) {group_window} AS together"
    )
    scored = pair_counts.selectExpr(
        "*",
        f"1 + try_divide(ln(together / (term_docs + 0.5D)), ln({inverse_freq})) AS own",
    )
    with_group_max = scored.selectExpr(
        "entity", "term", "own", f"max(own) {group_window} AS highest"
    )
    sensitive_pairs = with_group_max.filter(col("highest") >= threshold)
    by_row_and_term = null_safe_join(
        cooccurrences, sensitive_pairs, ["entity", "term"], "inner"
    ).groupBy("row_hash", "term")
    max_scores = by_row_and_term.agg(
        *aliased_exprs(disclosure="max(if(listed, highest, own))")
    ).filter(col("disclosure") >= threshold)
    return max_scores.groupBy("row_hash").agg(
        *aliased_exprs(
            disclosures="sort_array(collect_list(struct(term, disclosure)))",
            strides="transform(sequence(length(bin(count(*))) - 1, 0), level -> shiftleft(1, level))",
        )
    )


def _extract_entities_and_terms(texts: DataFrame) -> DataFrame:
    """Return one row per text that has identifiers, with its distinct ``entities`` and ``terms``."""
    entity_hash = f"xxhash64(span.kind, if(span.kind IN ('card', 'phone'), {_DIGITS}, lower(span.value)))"
    entities_and_terms = f"""array(named_struct(
        'entities', array_distinct(transform(identifiers, span -> {entity_hash})), 'terms', {_extract_terms()}))"""
    rows = texts.selectExpr(
        "text", "monotonically_increasing_id() AS row_no", f"{_ROW_HASH} AS row_hash"
    )
    extracted = sql_let(
        f"if(size(identifiers) = 0, NULL, {entities_and_terms})",
        identifiers=_find_identifier_spans(),
    )
    return rows.selectExpr("row_no", "row_hash", f"inline({extracted})")


def _select_entity_mentions(holders: DataFrame, max_term_docs: str) -> DataFrame:
    """Return the (``row_no``, ``entity``) pairs to join with each row's terms, along with ``entity_docs``.

    A text with many entities is treated as a directory, and its mentions are flagged as ``listed``. Entities
    that appear in exactly the same directories, grouped by a 128-bit hash, co-occur with the same terms there.
    Within directories, the rarest one therefore represents the whole group (``stand_in``). Another entity can
    only score higher if it also co-occurs with the term outside directories, where every mention is kept.
    """
    mentions = holders.selectExpr(
        "row_no", f"size(entities) > {_ENTITIES_PER_SALT} AS listed", "entities"
    ).selectExpr("row_no", "listed", "explode(entities) AS entity")
    hash_template = "coalesce(bit_xor(if(listed, xxhash64({}, row_no), NULL)), entity)"
    entities = mentions.groupBy("entity").agg(
        *aliased_exprs(
            entity_docs="count(*)",
            low=hash_template.format(0),
            high=hash_template.format(1),
        )
    )
    entity_groups = entities.groupBy("low", "high").agg(
        *aliased_exprs(
            stand_in="min(struct(entity_docs, entity)).entity",
            shared_limit=f"max({max_term_docs})",
        )
    )
    enriched = null_safe_join(
        mentions,
        null_safe_join(entities, entity_groups, ["low", "high"], "inner"),
        ["entity"],
        "inner",
    )
    return enriched.filter("NOT listed OR entity = stand_in").selectExpr(
        *mentions.columns,
        "stand_in",
        "entity_docs",
        f"if(listed, shared_limit, {max_term_docs}) AS max_term_docs",
    )


def _sightings(holders: DataFrame, mentions: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each mention with every term in its text that is rare enough to disclose the entity.

    The join is salted: a text with many entities is spread over several tasks, each with a subset of
    its entities and all of its rare terms.
    """
    row_stats = mentions.groupBy("row_no").agg(
        *aliased_exprs(
            row_limit="max(max_term_docs)",
            salts=f"ceil(count(*) / {_ENTITIES_PER_SALT})",
        )
    )
    row_terms = holders.join(row_stats, "row_no").selectExpr(
        "* EXCEPT (entities, terms)", "explode(terms) AS term"
    )
    rare_terms = stage(
        null_safe_join(row_terms, terms, ["term"], "inner").filter(
            "term_docs <= row_limit"
        ),
        "rare-terms",
    )
    replicated_terms = rare_terms.selectExpr(
        "* EXCEPT (row_limit, salts)", "explode(sequence(0L, salts - 1)) AS salt"
    )
    salted_mentions = null_safe_join(
        mentions, row_stats, ["row_no"], "inner"
    ).selectExpr(*mentions.columns, "pmod(entity, salts) AS salt")
    # Repartition explicitly: both inputs are small relative to the join output, so Spark would coalesce them.
    join_keys = ["row_no", "salt"]
    num_partitions = int(holders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = replicated_terms.repartition(num_partitions, *join_keys).join(
        salted_mentions.repartition(num_partitions, *join_keys), join_keys
    )
    return stage(
        pairs.filter("term_docs <= max_term_docs").drop(*join_keys, "max_term_docs"),
        "sightings",
    )


def _extract_terms() -> str:
    """Build SQL for the distinct lowercase terms of ``text``, excluding its ``identifiers``."""
    return f"array_distinct(regexp_extract_all(lower({_blank_identifiers()}), {sql_literal(_TERM_PATTERN)}, 0))"


def _find_identifier_spans() -> str:
    """Build SQL for the valid identifier spans of every kind in ``text``."""
    span_exprs = (
        f"if({prefilter}, filter({_matches('text', kind, pattern)}, span -> {is_valid}), {_EMPTY_SPANS})"
        for kind, (prefilter, pattern, is_valid) in IDENTIFIER_PATTERNS.items()
    )
    return sql_let(f"concat({', '.join(span_exprs)})", has_digit="text RLIKE '[0-9]'")


def _matches(text: str, kind: str, pattern: str) -> str:
    """Build SQL for the leftmost non-overlapping matches as spans, with offsets from gap and match lengths."""
    spans = sql_let(
        f"""zip_with(found, ends, (value, stop) ->
            named_struct('kind', '{kind}', 'start', stop - length(value), 'end', stop, 'value', value))""",
        gaps=f"split({text}, {sql_literal(pattern)})",
        steps="transform(found, (value, i) -> length(gaps[i]) + length(value))",
        ends=_prefix_scan("steps", "{} + {}"),
    )
    return sql_let(
        f"if(size(found) = 0, {_EMPTY_SPANS}, {spans})",
        found=f"regexp_extract_all({text}, {sql_literal(pattern)}, 0)",
    )


def _prefix_scan(array_expr: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan of a non-empty array of non-negative integers, in O(log n) steps."""
    step = combine_template.format(
        "own", "coalesce(get(so_far, i - shiftleft(1, level)), 0)"
    )
    return f"""aggregate(sequence(0, int(log2(size({array_expr})))), {array_expr},
        (so_far, level) -> transform(so_far, (own, i) -> {step}))"""


def _blank_identifiers() -> str:
    """Build SQL that overwrites the ``identifiers`` in ``text`` with spaces, preserving all other offsets."""
    return _replace_spans(
        "identifiers", "repeat(' ', span.end - greatest(span.start, done))"
    )


def _replace_spans(spans: str, replacement: str) -> str:
    """Build SQL that replaces each ``span`` in ``text``; ``done`` is the largest end offset of earlier spans."""
    part = sql_let(
        f"concat({_utf32_substring('done', 'span.start')}, {replacement})",
        done="coalesce(get(reach, i - 1), 0)",
    )
    rewritten = sql_let(
        f"concat(array_join(transform(ordered, (span, i) -> {part}), ''), substring(text, array_max(reach) + 1))",
        wide="encode(text, 'UTF-32')",
        ordered=f"array_sort({spans}, (a, b) -> if(a.start = b.start, b.end - a.end, a.start - b.start))",
        reach=_prefix_scan("ordered.end", "greatest({}, {})"),
    )
    return f"if(size({spans}) = 0, text, {rewritten})"


def _utf32_substring(start: str, end: str) -> str:
    """Build SQL that slices the UTF-32 text ``wide`` by code point, avoiding the scan that UTF-8 would need."""
    return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"
