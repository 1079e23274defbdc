"""The six definitions of "on time" used by the flight reports.

Every policy compares a delay with a threshold of 0 minutes. A policy yields a pair
of expressions: ``counted`` (whether the flight enters the denominator) and
``flag`` (1 on time, 0 late). Batch reports default to the ``*_batch`` policies and
running reports to the ``*_stream`` ones; both accept any policy.

========================  ==================================  ================================
policy                    counted                             on time when
========================  ==================================  ================================
arrival_batch             every row                           not cancelled = 1 and not
                                                              arr_delay > 0 (NULLs are fine)
arrival_stream            cancelled = 0 and airline_id set    arr_delay <= 0 (NULL is late)
carrier_batch             cancelled = 0                       not carrier_delay > 0
carrier_stream            cancelled = 0, carrier_delay set    carrier_delay <= 0
departure_batch           every row                           dep_delay_minutes <= 0
departure_stream          dep_delay_minutes set               dep_delay_minutes <= 0
========================  ==================================  ================================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.codes import present

POLICIES = (
    "arrival_batch",
    "arrival_stream",
    "carrier_batch",
    "carrier_stream",
    "departure_batch",
    "departure_stream",
)

THRESHOLD_MINUTES = 0.0


@dataclass(frozen=True)
class OnTimeRule:
    counted: Column
    flag: Column


def _is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def rule(policy: str) -> OnTimeRule:
    """The counted predicate and 0/1 flag of one policy (flag ignores ``counted``)."""
    t = F.lit(THRESHOLD_MINUTES)
    cancelled = F.col("cancelled")
    flew = _is_true(cancelled == 0.0)
    if policy == "arrival_batch":
        late = _is_true(cancelled == 1.0) | _is_true(F.col("arr_delay") > t)
        return OnTimeRule(F.lit(True), F.when(late, 0).otherwise(1))
    if policy == "arrival_stream":
        ok = _is_true(F.col("arr_delay") <= t)
        return OnTimeRule(flew & present("airline_id"), F.when(ok, 1).otherwise(0))
    if policy == "carrier_batch":
        late = _is_true(F.col("carrier_delay") > t)
        return OnTimeRule(flew, F.when(late, 0).otherwise(1))
    if policy == "carrier_stream":
        ok = _is_true(F.col("carrier_delay") <= t)
        return OnTimeRule(flew & F.col("carrier_delay").isNotNull(), F.when(ok, 1).otherwise(0))
    if policy == "departure_batch":
        ok = _is_true(F.col("dep_delay_minutes") <= t)
        return OnTimeRule(F.lit(True), F.when(ok, 1).otherwise(0))
    if policy == "departure_stream":
        ok = _is_true(F.col("dep_delay_minutes") <= t)
        return OnTimeRule(F.col("dep_delay_minutes").isNotNull(), F.when(ok, 1).otherwise(0))
    raise ValueError(f"unknown on-time policy {policy!r}; expected one of {POLICIES}")


def flag_or_null(policy: str) -> Column:
    """1 on time, 0 late, NULL when the policy does not count the flight."""
    r = rule(policy)
    return F.when(r.counted, r.flag).cast("int")
