"""Declarative business classification rules, rendered as SQL CASE expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from mixlake.functions.literals import literal

Label = str | int


@dataclass(frozen=True)
class CaseRules:
    """An ordered mapping of labels to conditions. The first match applies; a null condition does not match.

    Conditions reference their inputs through ``{name}`` placeholders, which ``of`` binds to columns::

        SIZE = CaseRules({"large": "{volume} >= 100"}, otherwise="small")
        orders.selectExpr(SIZE.of(volume="order_qty"))
    """

    cases: Mapping[Label, str]
    otherwise: Label | None

    @property
    def labels(self) -> list[Label]:
        """All non-null labels the rules can produce."""
        return [label for label in (*self.cases, self.otherwise) if label is not None]

    def of(self, value: str | None = None, **inputs: str) -> str:
        """Build the CASE expression that labels each row. A single positional input binds to ``{value}``."""
        bindings = {
            name: f"({sql})"
            for name, sql in {"value": value, **inputs}.items()
            if sql is not None
        }
        branches = (
            f"WHEN {condition.format(**bindings)} THEN {literal(label)}"
            for label, condition in self.cases.items()
        )
        return f"CASE {' '.join(branches)} ELSE {literal(self.otherwise)} END"


def bucket_by_lower_bound(
    lower_bounds: Mapping[Label, float], otherwise: Label
) -> CaseRules:
    """Build rules that bucket a value by inclusive lower bounds, given in descending order."""
    return CaseRules(
        {label: f"{{value}} >= {bound}" for label, bound in lower_bounds.items()},
        otherwise,
    )


def bucket_by_upper_bound(
    upper_bounds: Mapping[Label, float], otherwise: Label
) -> CaseRules:
    """Build rules that bucket a value by inclusive upper bounds, given in ascending order."""
    return CaseRules(
        {label: f"{{value}} <= {bound}" for label, bound in upper_bounds.items()},
        otherwise,
    )


def map_labels(mapping: Mapping[Label, Label], otherwise: Label) -> CaseRules:
    """Build rules that map one set of labels to another. The mapping must be one-to-one."""
    return CaseRules(
        {new: f"{{value}} = {literal(old)}" for old, new in mapping.items()}, otherwise
    )
