"""Comparison of result rows whose numbers may differ by rounding."""

import math


def _plain(value):
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return None if isinstance(value, float) and math.isnan(value) else value


def same(a, b) -> bool:
    """Equal, but for numbers, which may differ by one part in 10^9 or by 10^-12."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same, a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _order(row):
    """Rows are sorted by all but their fractional numbers first."""
    exact = [repr(v) for v in row if not isinstance(v, float)]
    return exact, [f"{v:.6g}" for v in row if isinstance(v, float)]


def differences(got, expected) -> list:
    """Pairs of rows that differ, whatever the order of the rows."""
    got, expected = (sorted(map(_plain, map(tuple, rows)), key=_order) for rows in (got, expected))
    pairs = [(a, b) for a, b in zip(got, expected) if not same(a, b)]
    return pairs or [("number of rows", len(got), len(expected))] * (len(got) != len(expected))
