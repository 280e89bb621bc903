"""Failure code paths and the error columns of payment, refund and withdrawal facts.

A failure is ``{code, reason, sub: {code, sub: {...}}}`` nested to any depth. The
top level is typed; ``sub`` is raw JSON text. The code path reads one level per
element of a generated index array with a JSON path whose depth grows with the
index, entirely with JVM-side expressions, so no depth limit is imposed and no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_SEPARATOR = ":"
TIMEOUT_CODE = "operation_timeout"
UNKNOWN_ERROR = "unknown error"


def _code_at_depth(sub: Column, i: Column) -> Column:
    path = F.concat(F.lit("$"), F.repeat(F.lit(".sub"), i), F.lit(".code"))
    return F.call_function("get_json_object", sub, path)


def failure_codes(failure: Column) -> Column:
    """Codes from the outermost failure inward, ending before the first null code."""
    sub = failure["sub"]
    # Upper bound on the levels below the top: occurrences of the key "sub" in the text.
    levels = F.size(F.split(F.coalesce(sub, F.lit("")), '"sub"'))
    deeper = F.transform(F.sequence(F.lit(0), F.greatest(levels - 1, F.lit(0))), lambda i: _code_at_depth(sub, i))
    codes = F.when(sub.isNull(), F.array(failure["code"])).otherwise(F.concat(F.array(failure["code"]), deeper))
    first_null = F.array_position(F.transform(codes, lambda c: c.isNull()), True)
    kept = (
        F.when(first_null == 0, codes)
        .when(first_null == 1, F.array().cast("array<string>"))
        .otherwise(F.slice(codes, F.lit(1), (first_null - 1).cast("int")))
    )
    return F.when(failure.isNotNull(), kept)


def failure_code_path(failure: Column, sep: str = CODE_SEPARATOR) -> Column:
    """Codes joined with ``sep``, outermost first, never cut short; null for a null failure."""
    return F.array_join(failure_codes(failure), sep)


def failure_depth(failure: Column) -> Column:
    """Number of codes in the failure's code path."""
    return F.size(failure_codes(failure)).cast("int")


def invoice_error(status: Column) -> Column:
    """Error of a payment or refund status change: null unless the status is failed.

    A failure gives (code path, reason); a timeout gives ('operation_timeout', null);
    a failed status with neither gives ('unknown error', null).
    """
    failed = status["failed"]
    failure = failed["failure"]["failure"]
    timeout = failed["failure"]["operation_timeout"]
    code = (
        F.when(failure.isNotNull(), failure_code_path(failure))
        .when(timeout.isNotNull(), F.lit(TIMEOUT_CODE))
        .otherwise(F.lit(UNKNOWN_ERROR))
    )
    reason = F.when(failure.isNotNull(), failure["reason"])
    return F.when(
        failed.isNotNull(),
        F.struct(code.alias("error_code"), reason.cast("string").alias("error_reason")),
    )


def withdrawal_error(status: Column) -> Column:
    """Error of a withdrawal status: null unless failed; there is no timeout case."""
    failed = status["failed"]
    failure = failed["failure"]
    code = F.when(failure.isNotNull(), failure_code_path(failure)).otherwise(F.lit(UNKNOWN_ERROR))
    reason = F.when(failure.isNotNull(), failure["reason"])
    return F.when(
        failed.isNotNull(),
        F.struct(code.alias("error_code"), reason.cast("string").alias("error_reason")),
    )
