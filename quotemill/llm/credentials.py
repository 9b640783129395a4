"""Detect and redact secrets by linking the parts of a credential, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong candidates are unambiguous and always
reported. Weak candidates, such as a user name, a short password or an address, look like ordinary text on their own and
are reported only with a complementary part in the same scope. For a named candidate (assigned to a credential keyword),
that part can be anywhere in the scope. For an unnamed one, proximity is the only signal, so a range join must find it nearby.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from quotemill.llm.documents import (
    document_key,
    document_keys,
    keyed_texts,
    sanitize_text,
)
from quotemill.operators.joins import broadcast_if_small, lookup
from quotemill.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

MAX_GAP = 200
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """A rule that finds leftmost non-overlapping matches of `pattern`, dropping any with group 1 shorter than `min_value`.

    Every match contains one of the `literals`, so texts without them are skipped. A weak match counts as a named
    candidate if it also matches the `named` regex.
    """

    kind: str
    role: str | None
    pattern: str
    literals: tuple[str, ...] = ("",)
    strong: bool = False
    min_value: int = 0
    named: str | None = None


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_NAME = r"(?i)(?<![a-z0-9])"
_BASE64 = r"[A-Za-z0-9+/_-]"
_SCHEME = r"[a-z][a-z0-9+]{1,20}://"
_HOST = rf"(?:host(?:name)?|server|endpoint){_ASSIGNMENT}"
_ASSIGNMENT_OPERATORS = (":", "=")
_ALWAYS_MATCH = "^"

# Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}({_VALUE}+)",
        _ASSIGNMENT_OPERATORS,
        strong=True,
        min_value=8,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", ("AKIA",), strong=True),
    Detector("hex", SECRET, r"[0-9a-f]{32,}", strong=True),
    Detector(
        "url_login",
        SECRET,
        rf"{_NAME}{_SCHEME}[^\s/:@]*+:[^\s/@]++@[\w.:-]*\w",
        ("://",),
        strong=True,
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"{_NAME}(?:user(?:_?name|[_ ]?id)?|login|uid|account_?(?:name|s?id)|(?:client|app|tenant|key)_?id)"
        rf"{_ASSIGNMENT}[\w.@-]+\w",
        _ASSIGNMENT_OPERATORS,
        named=_ALWAYS_MATCH,
    ),
    Detector(
        "passcode",
        SECRET,
        rf"{_NAME}(?:(?:pwd|pass(?:phrase|code)?|pin|(?:secret|access|account|private)_?key){_ASSIGNMENT}"
        rf"""|(?:password|passwd|secret){_ASSIGNMENT}(?!{_VALUE}{{8}}))[^\s"',;]{{4,}}""",
        _ASSIGNMENT_OPERATORS,
        named=_ALWAYS_MATCH,
    ),
    Detector(
        "opaque",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*?[0-9])(?={_BASE64}*?[a-z])(?={_BASE64}*?[A-Z]){_BASE64}+=*",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"{_NAME}(?:{_HOST}(?:{_SCHEME})?|{_SCHEME}"
        r"|(?=(?:\d{1,3}\.){3}\d{1,3}:\d))[\w.-]*\w(?::\d+)?",
        _ASSIGNMENT_OPERATORS,
        named=rf"(?i)^{_HOST}",
    ),
)

# A scope ends at a blank line, or before a config file's section header or document separator.
_SCOPE_BREAK = Detector(
    "break", None, r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,80}\]\r?\n|---)", ("\n",)
)
_ALL_DETECTORS = (*DETECTORS, _SCOPE_BREAK)


def scan_secrets(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return each row's `doc_id` and `findings`, an array of (`start`, `end`, `kind`) sorted by start, then detector.

    Offsets are in code points and `end` is exclusive. Findings of different kinds may overlap. Named candidates are linked
    anywhere in their scope, and unnamed ones within `max_gap` code points. Null or empty text has no findings, and
    duplicate rows get identical findings. Text is never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    sorted_findings = sort_array(
        collect_list(struct("start", "detector", "end", "kind"))
    )
    findings = transform(
        sorted_findings, lambda finding: finding.dropFields("detector")
    ).alias("findings")
    findings_by_doc = _find_secrets(docs, max_gap).groupBy("key").agg(findings)
    return lookup(document_keys(docs), findings_by_doc, ["key"], "left").select(
        "key.doc_id", coalesce("findings", array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    max_gap: int = MAX_GAP,
    length_column: str | None = None,
) -> DataFrame:
    """Return all rows of `docs`, replacing each span of overlapping or adjacent findings with one `placeholder`.

    Texts without findings (including nulls) and all other columns are unchanged, except that `length_column`, if given,
    is set to the new length of each redacted text.
    """
    preceding = (
        Window.partitionBy("key")
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = _find_secrets(docs, max_gap).withColumn(
        "covered", F.max("end_byte").over(preceding)
    )
    starts_span = col("covered").isNull() | (col("start_byte") > col("covered"))
    clean_span = struct(
        zeroifnull("covered").alias("start"), col("start_byte").alias("end")
    )
    edits = broadcast_if_small(
        findings.groupBy("key").agg(
            sort_array(collect_list(when(starts_span, clean_span))).alias("clean"),
            F.max("end_byte").alias("tail"),
        )
    )

    def apply_redactions(content: Column) -> Column:
        """Rebuild the text from its clean spans. Slice by byte offset, since seeking to a code point takes linear time."""
        segments = transform(
            "clean",
            lambda span: substr(
                content, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        with_tail = array_append(segments, substr(content, col("tail") + 1))
        return array_join(with_tail.cast("array<string>"), placeholder)

    redacted = transform(
        array(sanitize_text("row.text").cast("binary")), apply_redactions
    )[0]
    updated_row = col("row").withField("text", redacted)
    if length_column:
        updated_row = updated_row.withField(
            length_column, length(redacted).cast(docs.schema[length_column].dataType)
        )
    joined = docs.select(
        document_key(docs).alias("key"), struct("*").alias("row")
    ).join(edits, "key", "left")
    return joined.select(
        when(isnull("tail"), col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def _find_secrets(docs: DataFrame, max_gap: int) -> DataFrame:
    """Return all strong candidates, plus the weak candidates confirmed by a complementary part.

    A secret complements an identifier or an endpoint, and vice versa. Named candidates only need checking against the first
    and last complementary part in their scope. Unnamed ones are joined on buckets of `max_gap` code points, which bounds
    the join fan-out even when a text consists entirely of candidates.
    """
    candidates = materialize(_find_candidates(docs))

    def explode_buckets(margin: int) -> Column:
        first, last = (
            floor(offset / max(max_gap, 1))
            for offset in (col("start") - margin, col("end") + margin)
        )
        return explode(sequence(first, last)).alias("stretch")

    is_secret = col("role") == SECRET
    unnamed = candidates.filter(~col("strong") & ~col("named"))
    unnamed_buckets = unnamed.select(
        "*", explode_buckets(max_gap), (~is_secret).alias("by_secret")
    )
    span = struct("start", "end").alias("by")
    complements = candidates.select(
        "key", "scope", explode_buckets(0), is_secret.alias("by_secret"), span
    )
    gap = greatest(col("by.start") - col("end"), col("start") - col("by.end"))
    linked = unnamed_buckets.join(
        complements, ["key", "scope", "stretch", "by_secret"]
    ).filter(gap.between(0, max_gap))

    def has_other_in_scope(condition: Column) -> Column:
        scope_window = Window.partitionBy("key", "scope")
        first_end = F.min(when(condition, col("end")))
        last_start = F.max(when(condition, col("start")))
        return (first_end.over(scope_window) <= col("start")) | (
            last_start.over(scope_window) >= col("end")
        )

    has_complement = when(is_secret, has_other_in_scope(~is_secret)).otherwise(
        has_other_in_scope(is_secret)
    )
    named = candidates.withColumn("complemented", has_complement).filter(
        col("named") & col("complemented")
    )
    confirmed = named.select(candidates.columns).unionByName(
        linked.select(candidates.columns).distinct()
    )
    return candidates.filter("strong").unionByName(confirmed)


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per document `key` and match, with its code point offsets, byte offsets and `scope`.

    Spark's regex functions do not return match offsets, so these are computed as running sums of gap and match lengths.
    Only the lengths are shuffled, never the texts.
    """
    scanned = keyed_texts(docs).withColumn("found", concat(*map(_matches, DETECTORS)))
    needs_scopes = exists(
        "found", lambda match: ~_detector_attribute("strong", match["detector"])
    )
    with_breaks = when(needs_scopes, concat("found", _matches(_SCOPE_BREAK))).otherwise(
        col("found")
    )
    matches = scanned.select("key", inline(with_breaks)).distinct().repartition("key")

    running_window = Window.partitionBy("key", "detector").orderBy("index")
    end = F.sum(col("gap") + col("length")).over(running_window)
    end_byte = F.sum(col("gap_bytes") + col("bytes")).over(running_window)
    with_offsets = matches.withColumns({"end": end, "end_byte": end_byte}).filter(
        "valid"
    )
    annotated = with_offsets.select(
        "key",
        "detector",
        *(
            _detector_attribute(name, col("detector")).alias(name)
            for name in ("kind", "role", "strong")
        ),
        "named",
        (col("end") - col("length")).alias("start"),
        "end",
        (col("end_byte") - col("bytes")).alias("start_byte"),
        "end_byte",
    )
    is_break = col("kind") == _SCOPE_BREAK.kind
    scope = count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    return annotated.withColumn("scope", scope).filter(~is_break)


def _matches(detector: Detector) -> Column:
    """Return an array of structs holding the length of each match in `text` and of the gap before it."""
    text, pattern = col("text"), detector.pattern

    def build_match_struct(pair: Column, index: Column) -> Column:
        match, gap = pair["match"], pair["gap"]
        value = regexp_extract(match, pattern, 1) if detector.min_value else match
        return struct(
            lit(_ALL_DETECTORS.index(detector)).alias("detector"),
            index.alias("index"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            octet_length(gap).alias("gap_bytes"),
            octet_length(match).alias("bytes"),
            (length(value) >= detector.min_value).alias("valid"),
            (match.rlike(detector.named) if detector.named else lit(False)).alias(
                "named"
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    gaps = split(text, pattern)
    pairs = arrays_zip(matches.alias("match"), gaps.alias("gap"))
    match_structs = transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), build_match_struct
    )
    contains_literal = reduce(or_, map(text.contains, detector.literals))
    return when(contains_literal & text.rlike(pattern), match_structs).otherwise(
        array()
    )


def _detector_attribute(name: str, detector: Column) -> Column:
    return get(array(*(lit(getattr(rule, name)) for rule in _ALL_DETECTORS)), detector)
