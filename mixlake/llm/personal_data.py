"""Detect personally identifiable information (PII) in text using weak supervision.

Regexes extract candidate spans, and three families of labelling functions vote on each: format regexes, gazetteers of
words and prefixes, and context cues. Vote patterns are counted across the corpus, and expectation-maximisation uses
those counts to estimate each labeller's accuracy. The resulting probabilistic labels train a logistic regression span
classifier. Candidates that pass strict validation are always reported; the classifier adds further detections.

All row-level work uses column expressions. Only the counts are collected to the driver, and their number does not
grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    exp,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)

from mixlake.llm.gazetteers import Gazetteers
from mixlake.llm.label_model import LabelModel
from mixlake.llm.spans import let, find_matches, redact_spans
from mixlake.llm.training import SparseMatrix, fit_logistic

STRICT_KINDS = ("email", "ip", "card", "phone")
LABELLERS = ("form", "strict_check", "boundary", "gazetteer", "cue", "company")

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NEVER_MATCH_PATTERN = "(?!)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn_check(digits: Column) -> Column:
        def luhn_term(pos: Column) -> Column:
            digit = substring(digits, -pos, 1)
            return (
                when(pos % 2 == 0, translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        checksum = aggregate(
            sequence(lit(1), length(digits)),
            lit(0),
            lambda acc, pos: acc + luhn_term(pos),
        )
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn_check)


class Kind(NamedTuple):
    """Detection rules for one kind of PII.

    ``candidate`` extracts spans, and ``form`` matches the expected format. ``listed`` and ``unlisted`` match known PII
    and non-PII values; ``cues`` and ``counter_cues`` match preceding words that suggest PII and non-PII, respectively.
    """

    candidate: str
    form: str
    cues: str
    counter_cues: str = (
        "order|invoice|serial|isbn|tracking|ref|reference|part|model|sku|total"
    )
    listed: str = _NEVER_MATCH_PATTERN
    unlisted: str = _NEVER_MATCH_PATTERN
    strict_check: Callable[[Column], Column] | None = None


def _any_word_pattern(words: Sequence[str]) -> str:
    return (
        "(?:"
        + ("|".join(rf"\Q{word}\E" for word in words) or _NEVER_MATCH_PATTERN)
        + ")"
    )


def build_pii_kinds(gazetteers: Gazetteers = Gazetteers()) -> dict[str, Kind]:
    """Return the PII kinds by name. Patterns avoid backtracking over long runs to limit run time and stack usage."""
    phone_cues = (
        "phone|tel|telephone|telefon|teléfono|téléphone|mobile|cell|call|fax|whatsapp"
    )
    given, surname, non_person = map(
        _any_word_pattern,
        (gazetteers.given_names, gazetteers.surnames, gazetteers.not_persons),
    )
    return {
        "email": Kind(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            form=r"\.[A-Za-z]{2,}$",
            cues="e-?mail|mailto|contact|write|correo|courriel",
            listed=r"(?i)@(?:gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\.",
            unlisted=rf"(?i)^{_any_word_pattern(gazetteers.role_mailboxes)}@",
            strict_check=lambda value: lit(True),
        ),
        "ip": Kind(
            r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
            form=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
            cues="ip|address|host|client|login",
            counter_cues="version|release|build|section|chapter",
            unlisted=r"^(?:0|10|127|255|192\.168)\.",
            strict_check=lambda value: value.rlike(
                rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
            ),
        ),
        "card": Kind(
            r"[0-9](?:[\x20-]?[0-9])++",
            form=r"^(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{3}([\x20-]?)[0-9]{6}\2[0-9]{5})$",
            cues="card|visa|mastercard|amex|credit|debit|tarjeta|carte|karte",
            listed="^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
            unlisted="^",
            strict_check=_is_card_number,
        ),
        "phone": Kind(
            r"\+[0-9][\x20().0-9-]+[0-9]",
            form=r"^\+[1-9](?:[\x20().-]{0,2}[0-9]){7}",
            cues=phone_cues,
            listed=r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
            strict_check=lambda value: length(_extract_digits(value)).between(9, 15),
        ),
        "local_phone": Kind(
            r"(?<![0-9+])(?:\([0-9]{2,4}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{3,4}(?![0-9])",
            form=r"^(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
            cues=phone_cues,
            unlisted=r"^\(?8(?:00|33|44|55|66|77|88)",
        ),
        "national_id": Kind(
            r"(?<![0-9])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{8}-?[A-Z])(?![0-9])",
            form="^(?:(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}|[0-9]{8}-?[A-HJ-NP-TV-Z])$",
            cues="ssn|social security|dni|nif|id|passport|taxpayer",
        ),
        "address": Kind(
            r"(?<![0-9])[0-9]{1,5}+(?:\x20\p{Lu}\p{Ll}++){1,3}\x20(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way)\b",
            form="^[1-9]",
            cues="address|lives?|living|resides?|home|ship|deliver",
            listed="(?:Street|Avenue|Road|Lane)$",
        ),
        "name": Kind(
            r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?:\x20\p{Lu}\p{Ll}++){1,3}+",
            form=rf"(?iu)(?:^|\x20){given}\x20",
            cues=r"(?:mr|mrs|ms|dr|prof|sr|sra|herr|frau|mme|dear|named?|name is|signed|regards)(?=\W*$)",
            counter_cues=r"(?:the|in|at|near)(?=\W*$)",
            listed=rf"(?iu)^(?!.*\b{non_person}\b).*(?:\b{given}\x20|\x20{surname}$)",
            unlisted="^",
        ),
    }


KINDS = tuple(build_pii_kinds())


def _vote(positive: Column, negative: Column) -> Column:
    return when(positive, 1).when(negative, -1).otherwise(0)


def _label_candidates(name: str, kind: Kind, matches: Column) -> Column:
    def has_preceding_cue(match: Column, words: str) -> Column:
        return match["before"].rlike(rf"(?iU)\b(?:{words})\b")

    def label(match: Column, is_valid: Column) -> Column:
        value = match["value"]
        embedded = match["before"].rlike(r"(?:[\p{L}\p{N}_]|[0-9][.,])\z") | match[
            "after"
        ].rlike(r"^[\p{L}\p{N}_]")
        votes = array(
            _vote(value.rlike(kind.form), lit(True)),
            _vote(is_valid, ~is_valid),
            _vote(lit(False), embedded),
            _vote(value.rlike(kind.listed), value.rlike(kind.unlisted)),
            _vote(
                has_preceding_cue(match, kind.cues),
                has_preceding_cue(match, kind.counter_cues),
            ),
        )
        span_fields = [
            match["start"].alias("start"),
            match["end"].alias("end"),
            lit(name).alias("kind"),
        ]
        return struct(
            *span_fields,
            coalesce(is_valid, lit(False)).alias("strict"),
            votes.alias("votes"),
        )

    validate = kind.strict_check or (lambda value: lit(None).cast("boolean"))
    return transform(
        matches,
        lambda match: let(
            validate(match["value"]), lambda is_valid: label(match, is_valid)
        ),
    )


def find_candidate_spans(text: Column, gazetteers: Gazetteers = Gazetteers()) -> Column:
    """Return the candidate spans in ``text``, each with a ``strict`` flag and the ``votes`` of ``LABELLERS``."""

    def match_all_kinds(has_digit: Column) -> Column:
        prefilters = {"email": text.contains("@"), "name": None}
        candidates = []
        for name, kind in build_pii_kinds(gazetteers).items():
            matches = find_matches(
                text, kind.candidate, prefilters.get(name, has_digit)
            )
            if name == "card":
                matches = F.filter(matches, lambda match: length(match["value"]) >= 12)
            candidates.append(_label_candidates(name, kind, matches))
        return concat(*candidates)

    def append_votes(spans: Column, n_strict: Column) -> Column:
        def append_vote(span: Column) -> Column:
            cooccurs = (n_strict > span["strict"].cast("int")) & (span["votes"][0] > 0)
            return span.withField(
                "votes", array_append(span["votes"], cooccurs.cast("int"))
            )

        return transform(spans, append_vote)

    def add_cooccurrence_votes(spans: Column) -> Column:
        return let(
            size(F.filter(spans, lambda span: span["strict"])),
            lambda n_strict: append_votes(spans, n_strict),
        )

    return let(
        let(text.rlike(r"\A[^0-9]*+[0-9]"), match_all_kinds), add_cooccurrence_votes
    )


@dataclass(frozen=True)
class SpanClassifier:
    """PII classifier with estimated ``LABELLERS`` accuracies and log-odds weights per kind and per labeller vote."""

    labellers: LabelModel
    of_kinds: Sequence[float]
    of_votes: Sequence[float]
    lists: Gazetteers

    def spans(self, text: Column, threshold: float = 0.5) -> Column:
        """Return PII spans sorted by position, with ``start``, ``end``, ``kind``, ``strict`` and ``probability``."""

        def score_span(span: Column) -> Column:
            kind_weight = lit(list(self.of_kinds))[
                array_position(lit(list(KINDS)), span["kind"]) - 1
            ]
            vote_weights = transform(
                span["votes"],
                lambda vote, i: lit(list(self.of_votes))[3 * i + vote + 1],
            )
            log_odds = aggregate(
                vote_weights, kind_weight, lambda acc, weight: acc + weight
            )
            return span.dropFields("votes").withField(
                "probability", 1 / (1 + exp(-log_odds))
            )

        scored = transform(find_candidate_spans(text, self.lists), score_span)
        return sort_array(
            F.filter(
                scored, lambda span: span["strict"] | (span["probability"] > threshold)
            )
        )


def fit_span_classifier(
    docs: DataFrame, gazetteers: Gazetteers = Gazetteers()
) -> SpanClassifier:
    """Fit a classifier on all candidate votes in ``docs``. If there are no candidates, it reports only strict spans."""
    candidates = docs.select(inline(find_candidate_spans(col("text"), gazetteers)))
    patterns = sorted(candidates.groupBy("kind", "votes").count().collect())
    votes = np.array([row["votes"] for row in patterns], int).reshape(
        -1, len(LABELLERS)
    )
    counts = np.array([row["count"] for row in patterns], float)
    # A one-sided labeller is self-consistent under either class, so scale the prior strength with the data size.
    prior_model = LabelModel(
        0.5, np.full(len(LABELLERS), 0.85), np.full(len(LABELLERS), 0.85)
    )
    label_model = prior_model.refined(
        votes, counts, trust=10 + counts.sum() / 20, learn_prior=False
    )
    log_odds = np.zeros(len(KINDS) + 3 * len(LABELLERS))
    if patterns:
        kind_idx = [KINDS.index(row["kind"]) for row in patterns]
        columns = np.column_stack(
            [kind_idx, len(KINDS) + 3 * np.arange(len(LABELLERS)) + votes + 1]
        )
        rows = np.repeat(np.arange(len(patterns)), columns.shape[1])
        features = SparseMatrix(
            rows, columns.ravel(), np.ones(columns.size), (len(patterns), len(log_odds))
        )
        log_odds = fit_logistic(
            features,
            label_model.posterior(votes),
            np.log1p(counts),
            penalty=1e-4,
            steps=500,
        )
    return SpanClassifier(
        label_model,
        log_odds[: len(KINDS)].tolist(),
        log_odds[len(KINDS) :].tolist(),
        gazetteers,
    )


def scan_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add or replace the ``spans`` column with the PII detected by ``classifier.spans``.

    Returns one row per input row, including duplicates. Text is never truncated, and null or empty text has no spans.
    Spans of different kinds may overlap. The probability threshold is exclusive.
    """
    return docs.withColumn("spans", classifier.spans(col("text")))


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span with a placeholder. Text without PII, null text and other columns are unchanged."""
    return docs.withColumn(
        "text", redact_spans(col("text"), classifier.spans(col("text")))
    )
