"""DuckDB SQL versions of the series queries, run against the ``series_points`` view."""


def smoothing_sql(relation: str, series_col: str, order_col: str, steps: int) -> str:
    """Build a subquery that applies a centered three-point moving average to ``smoothed``, ``steps`` times."""
    for _ in range(steps):
        relation = f"""(
            SELECT * REPLACE (
                (coalesce(lag(smoothed) OVER line, 0) + smoothed + coalesce(lead(smoothed) OVER line, 0))
                / count(*) OVER (line ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smoothed
            )
            FROM {relation} WINDOW line AS (PARTITION BY {series_col} ORDER BY {order_col})
        )"""
    return relation


_POINTS = (
    "(SELECT DISTINCT *, kelvin AS smoothed FROM series_points WHERE isfinite(kelvin))"
)

SPREADS = """
SELECT series_id, count(usable) AS points, count(*) - count(usable) AS skipped, min(usable) AS low,
       max(usable) AS high, high - low AS spread, spread < 0.001 AS flat
FROM (SELECT DISTINCT series_id, pos, if(isfinite(kelvin), kelvin, NULL) AS usable FROM series_points)
GROUP BY series_id"""

SMOOTHED_ONCE = f"SELECT series_id, pos, smoothed FROM {smoothing_sql(_POINTS, 'series_id', 'pos', 1)}"

OUTLIERS = f"SELECT * FROM {smoothing_sql(_POINTS, 'series_id', 'pos', 10)} WHERE abs(kelvin - smoothed) > 3"
