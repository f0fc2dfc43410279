"""Code lookups against small static mappings, evaluated inline to avoid a join."""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from wastetrail.functions.text import as_column


def translate(
    code: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``code`` in ``mapping``, returning ``default`` if it is null or unmapped."""
    literal_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    value = F.try_element_at(literal_map, code)
    return value if default is None else F.coalesce(value, F.lit(default))


def map_code_or_fail(
    code: Column | str, mapping: Mapping[str, Any], label: str
) -> Column:
    """Look up ``code``, failing the job with 'unknown <label>' if it is null or unmapped."""
    error = F.raise_error(F.format_string(f"unknown {label}: %s", code))
    return F.coalesce(translate(code, mapping), error)


def max_code_score(codes: Column | str, scores: Mapping[str, int]) -> Column:
    """Return the highest score among the single-character codes in a string, or 0 if none match."""
    codes = as_column(codes)
    score_cases = []
    for score in sorted(set(scores.values()), reverse=True):
        characters = "".join(code for code in scores if scores[code] == score)
        score_cases.append(F.when(codes.rlike(f"[{re.escape(characters)}]"), score))
    return F.coalesce(*score_cases, F.lit(0))
