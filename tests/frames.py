"""Helpers for converting between Python values and DataFrames."""

from collections import Counter

from edgemate.plans.literals import create_report_table

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1


def table(spark, rows, schema="u bigint, v bigint"):
    return create_report_table(spark, list(rows), schema)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def collect_pairs(df):
    return sorted(collect_rows(df.select("u", "v")))


def as_multiset(rows):
    """Return the rows as a multiset for order-insensitive comparison, with floats rounded."""
    return Counter(
        tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows
    )


def group_by_first_column(rows):
    """Group rows into ``{first column: [tuples of the remaining columns]}``."""
    groups = {}
    for key, *rest in rows:
        groups.setdefault(key, []).append(tuple(rest))
    return groups
