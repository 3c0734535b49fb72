"""Load checks from a TOML config, so they can be added without writing code.

    [[check]]
    table = "deliveries"
    rule = "accepted_range"
    column = "parcels"
    low = 1
    where = "is_contactless"
    severity = "warn"

`rule` is the rule's name in snake_case. The remaining keys are passed as arguments to that rule
or to `Check`.
"""

from __future__ import annotations

import inspect
import tomllib
from collections.abc import Iterator, Mapping
from dataclasses import fields
from typing import Any

from martwright.checks.rule import Rule
from martwright.checks.suite import Check
from martwright.functions.arguments import require_choice


def checks_from_toml(text: str) -> list[Check]:
    """Parse checks from TOML. Any imported concrete `Rule` subclass can be referenced, including custom rules."""
    rule_classes = {
        rule.kind(): rule
        for rule in _iter_subclasses(Rule)
        if not inspect.isabstract(rule)
    }
    return [
        _parse_check(entry, rule_classes)
        for entry in tomllib.loads(text).get("check", [])
    ]


def _parse_check(
    entry: Mapping[str, Any], rule_classes: Mapping[str, type[Rule]]
) -> Check:
    require_choice("rule", entry.get("rule", ""), sorted(rule_classes))
    check_kwargs = {
        field.name: entry[field.name] for field in fields(Check) if field.name in entry
    }
    rule_kwargs = {
        name: value for name, value in entry.items() if name not in check_kwargs
    }
    try:
        return Check(
            **check_kwargs | {"rule": rule_classes[entry["rule"]](**rule_kwargs)}
        )
    except TypeError as error:
        raise ValueError(
            f"the check {dict(entry)} is not well declared: {error}"
        ) from error


def _iter_subclasses(base_class: type[Rule]) -> Iterator[type[Rule]]:
    for subclass in base_class.__subclasses__():
        yield subclass
        yield from _iter_subclasses(subclass)
