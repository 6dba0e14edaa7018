"""paysentinel: payment monitoring as Spark DataFrame transforms.

Checkers (row rules, aggregate conditions, behavioural detectors and model
review) each turn a transactions DataFrame into a long "hits" DataFrame with
one row per (checker, group, payment).  Everything is lazy; Catalyst and AQE
choose the physical plan.
"""

from paysentinel.schema import HIT_COLUMNS, RUN_HIT_COLUMNS, TXN_COLUMNS

__all__ = ["HIT_COLUMNS", "RUN_HIT_COLUMNS", "TXN_COLUMNS"]
