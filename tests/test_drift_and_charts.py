"""Feature drift and target charts against plain-Python versions, on stored tables and on small made-up rows."""

import math
import re
from collections import Counter, defaultdict

import pytest

from mesura.operators.target_charts import target_charts
from mesura.plans.registry_jobs import registered_target_charts
from mesura.sources.tables import read_table, registry_entries, table_exists


def clean(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def number(text):
    text = (text or "").replace(",", ".").strip(" ")
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) and math.isfinite(float(text)):
        return float(text)


def distance(old, new):
    if not old or not new:
        return None
    a, b = Counter(old), Counter(new)
    if isinstance(old[0], str):
        return sum(abs(a[v] / len(old) - b[v] / len(new)) for v in {*a, *b}) / 2
    most = left = right = 0
    for v in sorted({*a, *b}):
        left, right = left + a[v], right + b[v]
        most = max(most, abs(left / len(old) - right / len(new)))
    return most


def charts(rows, target, axes):
    """Rows of all charts for dicts without NaN."""
    def places(values, parts):
        low, high = min(values), max(values)
        return [1 if low == high else min(parts, 1 + math.floor(parts * (v - low) / (high - low))) for v in values]

    rows = [r for r in rows if r[target] is not None]
    ys = [r[target] for r in rows]
    many = 0 if any(isinstance(y, str) for y in ys) else len(set(ys))
    found = {}
    if many > 10:
        counts = Counter(places([float(y) for y in ys], 18))
        found |= {("objetivo", i, None, None): (counts[i], None) for i in range(1, 19)}
    else:
        found |= {("objetivo", None, None, str(y)): (n, None) for y, n in Counter(ys).items()}
    rows = [r for r in rows if len(axes) == 2 and None not in (r[axes[0]], r[axes[1]])]
    cells = defaultdict(list)
    if rows:
        for r, x, y in zip(rows, *(places([float(r[a]) for r in rows], 20) for a in axes)):
            cells["dispersion", x, y, None if many > 12 else str(r[target])].append(r[target])
    return found | {k: (len(v), sum(v) / len(v) if many > 12 else None) for k, v in cells.items()}


def compare(got, want):
    got = {(r.grafico, r.celda_x, r.celda_y, r.clase): (r.conteo, r.media) for r in got}
    assert got.keys() == want.keys()
    for key, (n, mean) in want.items():
        assert got[key][0] == n and (got[key][1] is None if mean is None else got[key][1] == pytest.approx(mean))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_target_charts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = defaultdict(list)
    for r in registered_target_charts(spark, folder).collect():
        got[r.dataset].append(r)
    present = [s for s in registry_entries(spark, folder) if table_exists(spark, folder, s.name)]
    assert got.keys() == {s.name for s in present}
    for spec in present:
        table = read_table(spark, folder, spec.name)
        kinds = dict(table.dtypes)
        axes = [f for f in spec.features if f in kinds and kinds[f] in ("double", "bigint")][:2]
        compare(got[spec.name], charts([{k: clean(v) for k, v in r.asDict().items()} for r in table.collect()], spec.target, axes))


@pytest.mark.parametrize("values", [[], [None], [3, 3, 4], list(range(11)), list(range(12)) * 2, list(range(13))])
def test_numeric_targets(spark, values):
    rows = [{"y": v, "a": i % 3 * 1.5, "b": 7} for i, v in enumerate(values)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "y long, a double, b long")
    compare(target_charts(df, "y", ["a", "b"]).collect(), charts(rows, "y", ["a", "b"]))
