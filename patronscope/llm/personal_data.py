"""Detect personal data (PII) with regex candidates and gradient-boosted trees in Spark SQL.

High-recall patterns generate candidate spans, which may overlap. A span that passes its pattern's
strict validation is marked certain. The rest are scored from format and context features, and are
reported if they reach the threshold calibrated for their kind. The trees are compiled into the
query, so detection is a single projection without a shuffle or Python workers.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from patronscope.functions.expressions import text_literal
from patronscope.llm.forest import BoostingParams, Forest
from patronscope.llm.frames import FULL_TEXT_SQL, hash_sample
from patronscope.llm.personal_data_examples import generate_example_sentences
from patronscope.llm.spans import (
    sort_spans_sql,
    let_sql,
    find_matches_sql,
    drop_nested_spans_sql,
)

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birthdate")

_DIGITS_SQL = "regexp_replace(match.value, '[^0-9]', '')"
_LUHN_CHECK_SQL = let_sql(
    """length(digits) BETWEEN 13 AND 19 AND aggregate(
        transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
        0, (total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0""",
    digits=_DIGITS_SQL,
)


@dataclass(frozen=True)
class _CandidateGenerator:
    """A regex with a cheap SQL prefilter (``worthwhile``) and a SQL validator (``certain``)."""

    kind: str
    pattern: str
    worthwhile: str = "has_digit"
    certain: str = "false"


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
_CANDIDATE_GENERATORS = (
    _CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        worthwhile="contains(whole, '@')",
        certain="true",
    ),
    _CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at | @ )[a-z0-9-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z0-9-]{2,}+)++",
        worthwhile=r"whole RLIKE r'(?i)[ \[(](?:at|@)[ \])]++[a-z0-9-]++(?:\.\w|[ \[(]++dot)'",
    ),
    _CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        certain="forall(split(match.value, '[.]'), part -> (try_cast(part AS INT) <= 255) IS TRUE)",
    ),
    _CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
    ),
    _CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        certain=f"length({_DIGITS_SQL}) >= 14 AND {_LUHN_CHECK_SQL}",
    ),
    _CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain=f"length({_DIGITS_SQL}) BETWEEN 10 AND 15",
    ),
    _CandidateGenerator(
        "phone", r"(?<![0-9])\(?[0-9](?:(?:\) ?|[ ./-])?[0-9]){6,11}(?![0-9])"
    ),
    _CandidateGenerator(
        "ssn", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    _CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
    ),
    _CandidateGenerator(
        "birthdate",
        r"(?<![0-9])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
    ),
)

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write to|kontakt|courriel|correo",
    "ip": "ip|ipv6|address|client|host|adresse",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|teléfono|móvil",
    "ssn": "ssn|social security|tax id",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "birthdate": "born|birth|birthday|dob|geboren|geburtsdatum|naissance|nacimiento",
}
# Preceding keywords and trailing units that suggest a number is not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|serial|tracking|isbn|sku|part|ticket|version|build|timestamp|total|published"
    "|bestellung|rechnung|commande|facture|pedido|factura"
)
_UNITS = "%|€|usd|eur|dollars|euros|bytes|kg|km|ms|views|people"


def _preceded_by_sql(keywords: str) -> str:
    """Build a SQL predicate that checks for a keyword in the four words before a match."""
    pattern = rf"(?iU)\b(?:{keywords})\W+(?:\w+\W+){{0,3}}$"
    return f"match.before RLIKE {text_literal(pattern)}"


def _features_sql(generator: _CandidateGenerator) -> list[str]:
    """Build SQL expressions for the format and context features of a match."""
    return [
        *(str(generator is other) for other in _CANDIDATE_GENERATORS),
        "length(match.value)",
        f"length({_DIGITS_SQL})",
        *(
            f"regexp_count(match.value, {text_literal(pattern)})"
            for pattern in ("[0-9]+", "[A-Za-z]", " ", "-", "[.]", r"[\[(]", "(?i)dot")
        ),
        "length(regexp_extract(match.value, '[0-9]+', 0))",
        "length(regexp_extract(reverse(match.value), '[0-9]+', 0))",
        _LUHN_CHECK_SQL if generator.kind == "card" else "false",
        r"match.before RLIKE r'(?:\w|[0-9][ .,:/-])\z'"
        r" OR match.after RLIKE r'^(?:\w|[.,:/-][0-9])'",
        "match.after RLIKE '^ [0-9]'",
        _preceded_by_sql(_CONTEXT_KEYWORDS[generator.kind]),
        _preceded_by_sql(_NON_PII_KEYWORDS),
        rf"match.after RLIKE r'(?i)^ ?(?:{_UNITS})(?!\w)'",
    ]


def _candidates_sql() -> str:
    """Build SQL for all candidate spans in a text, including ``certain`` and ``features``."""
    candidate_exprs = []
    for generator in _CANDIDATE_GENERATORS:
        features = ", ".join(
            f"double({feature})" for feature in _features_sql(generator)
        )
        candidate_exprs.append(
            f"""
            transform({find_matches_sql("whole", generator.pattern, generator.worthwhile)}, match ->
                named_struct('kind', '{generator.kind}', 'start', match.start, 'end', match.end,
                             'certain', {generator.certain}, 'features', array({features})))"""
        )
    return let_sql(
        f"concat({', '.join(candidate_exprs)})",
        whole=FULL_TEXT_SQL,
        has_digit="whole RLIKE '[0-9]'",
    )


@dataclass(frozen=True)
class PersonalDataModel:
    """A tree ensemble that scores candidate spans, with a score threshold for each PII kind."""

    forest: Forest
    thresholds: Mapping[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``spans``: ``kind``, ``start``, ``end``, ``certain`` and ``score``, ordered by start.

        Spans marked ``certain`` are always kept and score 1. Any other span is dropped if it is
        nested in a reported span; for identical offsets, the higher score is kept. Pass the result
        to :func:`patronscope.llm.spans.redact` to replace the spans.

        Texts are not truncated, and null or empty texts have no spans. Returns one row per input
        row, including duplicates, and overwrites any existing ``spans`` column.
        """
        features = [
            f"each.features[{i}]"
            for i in range(len(_features_sql(_CANDIDATE_GENERATORS[0])))
        ]
        scored = f"""transform({_candidates_sql()}, each -> named_struct(
            'kind', each.kind, 'start', each.start, 'end', each.end, 'certain', each.certain,
            'score', IF(each.certain, 1D, {self.forest.probability_sql(features)})))"""
        thresholds_sql = ", ".join(
            f"'{kind}', {self.thresholds[kind]!r}D" for kind in KINDS
        )
        accepted = (
            f"filter({scored}, span -> span.score >= map({thresholds_sql})[span.kind])"
        )
        spans = sort_spans_sql(drop_nested_spans_sql(accepted, "span.score"), KINDS)
        return docs.withColumn("spans", expr(spans))


def fit_personal_data_model(
    labelled_df: DataFrame,
    min_precision: float = 0.97,
    max_training_rows: int = 100_000,
    boosting: BoostingParams = BoostingParams(n_trees=40, depth=5, learning_rate=0.3),
) -> PersonalDataModel:
    """Fit a model on ``text`` and its ground-truth ``spans``, each with kind, start and end.

    At most ``max_training_rows`` candidates are used. Candidates from two thirds of the texts
    train the trees. The rest calibrate each kind's threshold to maximise recall at
    ``min_precision``. A kind that cannot reach that precision reports only ``certain`` spans.
    """
    label_sql = (
        "exists(truth, span -> (span.kind, span.start, span.end) = (kind, start, end))"
    )
    candidates_df = labelled_df.selectExpr(
        "xxhash64(text) AS text_hash", "spans AS truth", f"inline({_candidates_sql()})"
    ).selectExpr(
        "xxhash64(text_hash, kind, start, end) AS key",
        "pmod(text_hash, 3) = 0 AS held_out",
        "kind",
        f"{label_sql} IS TRUE AS label",
        "features",
    )
    sample = hash_sample(candidates_df, "key", max_training_rows).collect()
    features = np.array([row.features for row in sample]).reshape(
        -1, len(_features_sql(_CANDIDATE_GENERATORS[0]))
    )
    labels, held_out = (
        np.array([row[name] for row in sample], bool) for name in ("label", "held_out")
    )
    forest = boosting.fit(features[~held_out], labels[~held_out])

    scores = forest.probabilities(features)
    thresholds = {}
    for kind in KINDS:
        calibration_mask = held_out & np.array(
            [row.kind == kind for row in sample], bool
        )
        thresholds[kind] = calibrate_threshold(
            scores[calibration_mask], labels[calibration_mask], min_precision
        )
    return PersonalDataModel(forest, thresholds)


def default_personal_data_model(spark: SparkSession) -> PersonalDataModel:
    """Fit a model on the built-in synthetic examples, for use when no labelled data exists."""
    return fit_personal_data_model(generate_example_sentences(spark))


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the threshold that maximises recall at ``min_precision``, or 1 if none qualifies.

    The threshold is the midpoint between the lowest accepted score and the next lower score.
    """
    negated_scores, score_ranks = np.unique(-scores, return_inverse=True)
    n_accepted = np.cumsum(np.bincount(score_ranks))
    true_positives = np.cumsum(np.bincount(score_ranks, labels))
    objective = true_positives * (true_positives >= min_precision * n_accepted)
    if not objective.any():
        return 1.0
    return float(np.append(-negated_scores, 0)[objective.argmax() :][:2].mean())
