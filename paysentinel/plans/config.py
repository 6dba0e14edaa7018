"""The checker configuration table: validation and compilation.

Each ``checker_config`` row names a checker, its kind and JSON parameters.
Rows are validated on the driver before anything runs (the table is a small,
fixed configuration, not data), and rejected rows are reported with a
reason instead of silently matching nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field as dc_field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentinel.functions.predicates import PredicateError, from_spec
from paysentinel.operators.detectors import DETECTOR_KINDS

DETECTOR_PARAMS = {
    "velocity": ("time_window_minutes", "threshold"),
    "merchant_repetition": ("time_window_hours", "threshold"),
    "merchant_shift": ("time_window_minutes", "threshold"),
    "median_anomaly": ("multiplier",),
    "nighttime": ("start_hour", "end_hour", "min_amount"),
    "unusual_merchant": ("multiplier",),
}
ROW_KINDS = ("predicate", "sql_condition")
MODEL_KINDS = ("model",)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("checker_order", T.IntegerType()),
        T.StructField("checker_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("problem", T.StringType()),
    ]
)


@dataclass
class CheckerSpec:
    checker_order: int
    checker_name: str
    kind: str
    params: dict
    reason: str | None
    confidence: float
    enabled: bool
    condition: Column | None = None
    problems: list[str] = dc_field(default_factory=list)

    @property
    def valid(self) -> bool:
        return not self.problems


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _reads_as(value, kind: T.DataType) -> bool:
    """Whether a predicate's value can be compared with a column of this type."""
    try:
        if isinstance(kind, T.NumericType):
            return not isinstance(value, bool) and float(value) is not None
        if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
            return datetime.fromisoformat(value) is not None
    except (TypeError, ValueError):
        return False
    return isinstance(value, str)


def value_problems(node: dict, schema: T.StructType) -> Iterator[str]:
    """Leaves of a well-formed predicate tree whose value does not suit their column."""
    if "field" in node:
        if node["op"] != "contains" and not _reads_as(node["value"], schema[node["field"]].dataType):
            yield f"value {node['value']!r} does not suit {node['field']}"
    elif "not" in node:
        yield from value_problems(node["not"], schema)
    else:
        for child in node.get("and", node.get("or")):
            yield from value_problems(child, schema)


def validate(spec: CheckerSpec, probe: DataFrame) -> CheckerSpec:
    """Fill ``spec.problems``; compile the condition of row checkers."""
    kind = spec.kind
    if kind in ("predicate",):
        try:
            spec.condition = from_spec(spec.params)
            probe.filter(spec.condition).schema
            spec.problems.extend(value_problems(spec.params, probe.schema))
        except PredicateError as exc:
            spec.problems.append(str(exc))
        except Exception as exc:  # analysis errors, e.g. a type mismatch
            spec.problems.append(f"predicate does not analyse: {type(exc).__name__}")
        if spec.reason is None:
            spec.problems.append("predicate checkers need a fixed reason")
    elif kind == "sql_condition":
        text = spec.params.get("condition") if isinstance(spec.params, dict) else None
        if not isinstance(text, str) or not text.strip():
            spec.problems.append("sql_condition needs a 'condition' text")
        else:
            try:
                spec.condition = F.expr(text)
                probe.filter(spec.condition).schema
            except Exception as exc:
                spec.problems.append(f"condition does not analyse: {type(exc).__name__}")
        if spec.reason is None:
            spec.problems.append("sql_condition checkers need a fixed reason")
    elif kind in DETECTOR_PARAMS:
        names = DETECTOR_PARAMS[kind]
        spec.problems += [f"parameter {key} is missing" for key in names if key not in spec.params]
        spec.problems += [f"unknown parameter {key}" for key in spec.params if key not in names]
        spec.problems += [
            f"parameter {key} must be a number" for key in names if key in spec.params and not _is_number(spec.params[key])
        ]
    elif kind in MODEL_KINDS:
        pass
    else:
        spec.problems.append(f"unknown kind {kind!r}")
    if not _is_number(spec.confidence):
        spec.problems.append("confidence must be a number")
    return spec


def load_specs(config: DataFrame, probe: DataFrame) -> list[CheckerSpec]:
    """Read and validate every configuration row, in run order."""
    specs = []
    for row in config.orderBy("checker_order").collect():
        problems = []
        try:
            params = json.loads(row["params"])
            if not isinstance(params, dict):
                raise ValueError
        except (TypeError, ValueError):
            params, problems = {}, ["params are not a JSON object"]
        spec = CheckerSpec(
            checker_order=int(row["checker_order"]),
            checker_name=row["checker_name"],
            kind=row["kind"],
            params=params,
            reason=row["reason"],
            confidence=row["confidence"],
            enabled=bool(row["enabled"]),
            problems=problems,
        )
        specs.append(validate(spec, probe) if not problems else spec)
    return specs


def rejected_rows(spark: SparkSession, specs: list[CheckerSpec]) -> DataFrame:
    """Side output: configuration rows that were rejected, with the reason."""
    rows = [
        (s.checker_order, s.checker_name, s.kind, "; ".join(s.problems)) for s in specs if not s.valid
    ]
    return spark.createDataFrame(rows, REJECTED_SCHEMA)


def detector_settings(spec: CheckerSpec) -> dict:
    return {k: v for k, v in spec.params.items() if k in DETECTOR_PARAMS[spec.kind]}


def detector_for(spec: CheckerSpec):
    return DETECTOR_KINDS[spec.kind]
