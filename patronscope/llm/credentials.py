"""Detect secrets by linking the components of a credential, using only Spark SQL.

High-confidence matches are always reported. Weak matches, such as a short password, a username
or a URL, are common in harmless text, so they are reported only if a complementary match is
nearby in the same scope: a paragraph or a section of a configuration file.

Texts are scanned once, and only match positions enter the interval join. Its partner side is
pre-aggregated into position buckets, which keeps the join linear even for a dump of keys.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
)

from patronscope.llm.frames import DOCUMENT, FULL_TEXT_SQL, unwrap_rows
from patronscope.llm.spans import (
    sort_spans_sql,
    let_sql,
    find_matches_sql,
    prefix_scan_sql,
    drop_nested_spans_sql,
)
from patronscope.workspace import materialize

CERTAIN_KINDS = ("assign", "access", "hex")
# Maps each weak match kind to the kinds that can confirm it.
COMPLEMENTS = {
    "account": ("assign", "password", "key"),
    "password": ("access", "account", "endpoint"),
    "key": ("access", "account"),
    "endpoint": ("assign", "access", "password"),
}
KINDS = (*CERTAIN_KINDS, *COMPLEMENTS)


@dataclass(frozen=True)
class _SecretPattern:
    """A regex with a cheap SQL prefilter on the text and a SQL predicate on each ``match``."""

    kind: str
    pattern: str
    worthwhile: str = "true"
    valid: str = "true"


_ASSIGNMENT = r"""["']? *+[:=] *+["']?"""
_VALUE = r"""[^\s"',;&<>{}$*]"""
_SECRET_PATTERNS = (
    _SecretPattern(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}[A-Za-z0-9+/_.=-]+",
        worthwhile="assigns",
        valid="right(match.value, 12) RLIKE '^[A-Za-z0-9+/_.=-]+$'"
        " AND length(match.value) - regexp_instr(match.value, '[:=]') >= 12",
    ),
    _SecretPattern(
        "access", r"AKIA[A-Z0-9]{14,}", worthwhile="contains(whole, 'AKIA')"
    ),
    _SecretPattern("hex", r"[0-9a-f]{16,}"),
    _SecretPattern(
        "account",
        r"(?i)(?<![a-z])(?:user(?:_?(?:name|id))?|login|uid|(?:client|app|account|key)_?s?id)"
        rf"{_ASSIGNMENT}{_VALUE}{{2,}}",
        worthwhile="assigns",
    ),
    _SecretPattern(
        "account", r"ASIA[A-Z0-9]{16}(?![A-Z0-9])", worthwhile="contains(whole, 'ASIA')"
    ),
    _SecretPattern(
        "account", r"(?<=://)[^\s:/@]++(?=:[^\s/@]++@)", worthwhile="has_url"
    ),
    _SecretPattern(
        "password",
        r"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|secret)_?key)"
        rf"{_ASSIGNMENT}{_VALUE}[^\s\"',;]{{3,}}",
        worthwhile="assigns",
    ),
    _SecretPattern(
        "password", r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]++(?=@)", worthwhile="has_url"
    ),
    _SecretPattern(
        "key",
        r"[A-Za-z0-9+/_-]{32,}+={0,2}",
        valid="match.value RLIKE '^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[^/]'"
        " AND NOT endswith(match.before, '.')",
    ),
    _SecretPattern(
        "endpoint", r"(?<=://|@)[\w.-]++(?::[0-9]++)?+(?![:@])", worthwhile="has_url"
    ),
    _SecretPattern(
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}[\w.-]++(?::[0-9]+)?+(?!:)",
        worthwhile="assigns",
    ),
)
# A scope ends at a blank line or before a [section] header.
_SCOPE_END = r"\n[ \t\r]*+(?=\n|\[[^\[\]\n]++\][ \t\r]*+\n)"


def find_secrets(
    docs: DataFrame, reach: int = 300, passthrough_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``certain``) for every row.

    Spans are sorted by start. A weak match is reported if it is within ``reach`` characters of a
    complementary match in the same scope and is not nested in another span. The span of an
    assignment includes the name. Include ``text`` in ``passthrough_columns`` to pass the result
    to :func:`patronscope.llm.spans.redact`.

    Texts are scanned in full, and null or empty texts have no spans. Each row is processed
    independently, including duplicate rows and rows with duplicate or null ids. Other columns
    are not read, and empty input gives an empty result.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    scanned = docs.select(
        struct("doc_id", *passthrough_columns).alias(DOCUMENT),
        monotonically_increasing_id().alias("row"),
        expr(_scoped_matches_sql()).alias("parts"),
    )
    # Materialise so that the generated row ids stay stable if a task is rerun.
    scanned = materialize(scanned, "credential-parts")
    has_weak = expr("exists(parts, part -> NOT part.certain)")
    candidates = scanned.filter(has_weak)
    resolved = candidates.join(_link_weak_matches(candidates, reach), "row", "left")
    resolved = resolved.unionByName(scanned.filter(~has_weak), allowMissingColumns=True)
    spans_sql = """transform(
        concat(filter(parts, part -> part.certain), coalesce(linked, array())),
        part -> named_struct(
            'kind', part.kind, 'start', part.start, 'end', part.end, 'certain', part.certain))"""
    spans = expr(sort_spans_sql(drop_nested_spans_sql(spans_sql), KINDS))
    return unwrap_rows(resolved.withColumn("spans", spans), "spans")


def _scoped_matches_sql() -> str:
    """Build SQL that finds all pattern matches in a text and tags each with its ``scope`` index."""

    def markers_sql(kind_sql: str, matches_sql: str) -> str:
        marker = (
            f"named_struct('start', match.start, 'end', match.end, 'kind', {kind_sql})"
        )
        return f"transform({matches_sql}, match -> {marker})"

    match_exprs = (
        markers_sql(
            f"'{rule.kind}'",
            f"filter({find_matches_sql('whole', rule.pattern, rule.worthwhile)}, match -> {rule.valid})",
        )
        for rule in _SECRET_PATTERNS
    )
    scope_ends = markers_sql(
        "string(NULL)", find_matches_sql("whole", _SCOPE_END, "size(unscoped) > 1")
    )
    scoped = f"""transform(marks, (mark, nth) -> named_struct(
        'kind', mark.kind, 'start', mark.start, 'end', mark.end,
        'certain', mark.kind IN {CERTAIN_KINDS}, 'scope', scopes[nth]))"""
    return let_sql(
        f"filter({scoped}, part -> part.kind IS NOT NULL)",
        whole=FULL_TEXT_SQL,
        assigns="contains(whole, '=') OR contains(whole, ':')",
        has_url="assigns AND contains(whole, '://')",
        unscoped=f"concat({', '.join(match_exprs)})",
        marks=f"sort_array(concat(unscoped, {scope_ends}))",
        scopes=prefix_scan_sql(
            "transform(marks, mark -> int(mark.kind IS NULL))", "{} + {}"
        ),
    )


def _link_weak_matches(scanned: DataFrame, reach: int) -> DataFrame:
    """Collect each row's weak matches within ``reach`` of a complementary match as ``linked``.

    Positions are grouped into buckets narrower than any search window. A bucket's minimum start
    and maximum end therefore determine exactly whether one of its matches overlaps the window.
    """

    def explode_buckets_sql(start: str, end: str) -> str:
        return f"explode(sequence(greatest({start}, 0) DIV {reach}, {end} DIV {reach})) AS cell"

    matches = scanned.selectExpr("row", "explode(parts) AS part")
    bucket_bounds = (
        matches.selectExpr(
            "row", "part.*", explode_buckets_sql("part.start", "part.end")
        )
        .groupBy("row", "scope", "cell", "kind")
        .agg(F.min("start").alias("earliest"), F.max("end").alias("latest"))
    )
    complements = map_from_arrays(
        lit([*COMPLEMENTS]), lit([*map(list, COMPLEMENTS.values())])
    )
    weak_matches = (
        matches.filter("NOT part.certain")
        .selectExpr(
            "*", f"part.start - {reach}L AS low", f"part.end + {reach}L AS high"
        )
        .selectExpr("*", "part.scope", explode_buckets_sql("low", "high"))
        .withColumn("wanted", complements[col("part.kind")])
    )
    confirmed = weak_matches.join(bucket_bounds, ["row", "scope", "cell"]).filter(
        "earliest <= high AND latest >= low AND array_contains(wanted, kind)"
    )
    return confirmed.groupBy("row").agg(collect_set("part").alias("linked"))
