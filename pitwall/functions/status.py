"""The three definitions of "did not finish" (DNF) used across the tables, each as a 0/1 flag.

They intentionally differ on edge cases: each table keeps the definition its models were trained on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.numeric import to_indicator
from pitwall.functions.text import number

# Status substring that identifies a finisher. Lapped cars ("+1 Lap") don't match it.
FINISHED = "Finished"


def dnf_unless_finished(status: str, finished_keyword: str = FINISHED) -> Column:
    """Flag a DNF unless the status contains ``finished_keyword`` (case-insensitive). A null status is a DNF."""
    return 1 - to_indicator(F.lower(status).contains(finished_keyword.lower()))


def dnf_if_known(status: str) -> Column:
    """Flag a DNF unless the status contains ``FINISHED`` (case-sensitive). A null status returns null."""
    return (~F.col(status).contains(FINISHED)).cast("int")


def dnf_if_unclassified(finish_position: str) -> Column:
    """Flag a DNF unless the finishing position is numeric."""
    return to_indicator(number(finish_position).isNull())
