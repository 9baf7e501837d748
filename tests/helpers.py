import math

import pandas as pd


def rows_equal(left: pd.DataFrame, right: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> list[str]:
    """Differences between two tables compared by key, doubles within tol."""
    problems = []
    if sorted(left.columns) != sorted(right.columns):
        return [f"columns differ: {sorted(left.columns)} vs {sorted(right.columns)}"]
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    a = left.sort_values(keys, na_position="first").reset_index(drop=True)
    b = right[left.columns].sort_values(keys, na_position="first").reset_index(drop=True)
    for i in range(min(len(a), len(b))):
        for c in left.columns:
            x, y = a.at[i, c], b.at[i, c]
            if _missing(x) and _missing(y):
                continue
            if _missing(x) != _missing(y):
                problems.append(f"row {i} {c}: {x!r} vs {y!r}")
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                    problems.append(f"row {i} {c}: {x!r} vs {y!r}")
            elif str(x) != str(y):
                problems.append(f"row {i} {c}: {x!r} vs {y!r}")
        if len(problems) > 20:
            break
    return problems


def _missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False
