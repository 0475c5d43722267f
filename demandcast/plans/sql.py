"""Shared pieces of the DuckDB statements that restate the jobs.

The statements read the tables as views named after them. The text below
restates the land-once rule and the strict cell parsing in SQL.
"""

# Strict parse of one raw text cell: ISO day that exists, or signed ASCII integer within 32 bits.
def parse_date_sql(cell: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({cell}, ' '), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN try_cast(trim({cell}, ' ') AS DATE) END"
    )


def parse_int_sql(cell: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({cell}, ' '), '^[+-]?[0-9]+$') "
        f"THEN try_cast(trim({cell}, ' ') AS INTEGER) END"
    )


PARSED_COLUMNS_SQL = (
    f"file_name, line_no, landed_at, {parse_date_sql('\"date\"')} AS \"date\", "
    f"{parse_int_sql('store')} AS store, {parse_int_sql('item')} AS item, {parse_int_sql('sales')} AS sales"
)

# Land-once lines, parsed lines, daily history and complete history as CTEs.
HISTORY_CTES_SQL = f"""
WITH chosen AS (
    SELECT file_name, landed_at
    FROM landing_log
    WHERE dataset = 'train' AND complete
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at, delivery_id) = 1
),
lines AS (
    SELECT DISTINCT ON (f.file_name, f.line_no) f.*
    FROM sales_feed f JOIN chosen c ON f.file_name = c.file_name AND f.landed_at = c.landed_at
),
parsed AS (
    SELECT {PARSED_COLUMNS_SQL} FROM lines
),
daily AS (
    SELECT store, item, "date" AS ds, CAST(SUM(sales) AS BIGINT) AS y
    FROM parsed GROUP BY store, item, "date"
),
complete AS (
    SELECT * FROM daily
    WHERE store IS NOT NULL AND item IS NOT NULL AND ds IS NOT NULL AND y IS NOT NULL
)
"""

# Distinct archived forecast rows, and the in-sample evaluation in double.
ARCHIVE_CTES_SQL = """
WITH fa AS (
    SELECT DISTINCT * FROM forecast_archive
),
evaluation AS (
    SELECT training_date, store, item,
           AVG(ABS(CAST(y AS DOUBLE) - CAST(yhat AS DOUBLE))) AS mae,
           AVG((CAST(y AS DOUBLE) - CAST(yhat AS DOUBLE)) * (CAST(y AS DOUBLE) - CAST(yhat AS DOUBLE))) AS mse,
           SQRT(AVG((CAST(y AS DOUBLE) - CAST(yhat AS DOUBLE)) * (CAST(y AS DOUBLE) - CAST(yhat AS DOUBLE)))) AS rmse
    FROM fa
    WHERE ds < DATE '2018-01-01' AND y IS NOT NULL AND yhat IS NOT NULL
    GROUP BY training_date, store, item
)
"""

# The current model per series: latest training_date, then saved_at, then model_id.
CURRENT_MODELS_CTE_SQL = """
current_models AS (
    SELECT * FROM model_registry
    QUALIFY row_number() OVER (
        PARTITION BY store, item ORDER BY training_date DESC, saved_at DESC, model_id DESC) = 1
)
"""


def _num(value: float) -> str:
    """A double literal that DuckDB reads exactly (plain literals become decimals)."""
    return f"'{value!r}'::DOUBLE"


def forecast_sql(day: str, weekly_order: int = 3, yearly_order: int = 10) -> dict[str, str]:
    """The forecast formula over model columns in SQL: yhat, yhat_lower, yhat_upper and the parts.

    ``day`` is the SQL expression of the forecast day.
    """
    import math

    t = f"(CAST(({day}) - start_ds AS DOUBLE) / CAST(end_ds - start_ds AS DOUBLE))"
    u = f"CAST(({day}) - DATE '1970-01-01' AS DOUBLE)"
    hinge = f"COALESCE(list_sum(list_transform(range(1, len(changepoints) + 1), lambda i: delta[i] * greatest({t} - changepoints[i], 0.0))), 0.0)"
    g = f"(m + k * {t} + {hinge})"

    def fourier(coef: str, period: float, order: int) -> str:
        terms = []
        for n in range(1, order + 1):
            angle = f"({_num(2.0 * math.pi * n)} * {u} / {_num(period)})"
            terms.append(
                f"COALESCE({coef}[{2 * n - 1}], 0.0) * sin({angle}) + COALESCE({coef}[{2 * n}], 0.0) * cos({angle})"
            )
        return "(0.0 + " + " + ".join(terms) + ")"

    weekly = fourier("beta_weekly", 7.0, weekly_order)
    yearly = fourier("beta_yearly", 365.25, yearly_order)
    s = f"({weekly} + {yearly})"
    yhat = f"(y_scale * {g} * (1.0 + {s}))"
    n_cp = "CAST(len(changepoints) AS DOUBLE)"
    lam = f"(CASE WHEN len(changepoints) > 0 THEN COALESCE(list_sum(list_transform(delta, lambda d: abs(d))), 0.0) / {n_cp} ELSE 0.0 END)"
    h = f"greatest({t} - 1.0, 0.0)"
    var = f"(sigma * sigma + (1.0 + {s}) * (1.0 + {s}) * (2.0 * {n_cp} * {lam} * {lam} * {h} * {h} * {h} / 3.0))"
    half = f"({_num(1.959964)} * y_scale * sqrt({var}))"
    return {
        "trend": f"(y_scale * {g})",
        "weekly": weekly,
        "yearly": yearly,
        "yhat": yhat,
        "yhat_lower": f"({yhat} - {half})",
        "yhat_upper": f"({yhat} + {half})",
    }


def parsed_requests_sql() -> str:
    """Typed request fields, every row kept."""
    return (
        f"SELECT request_id, received_at, {parse_date_sql('\"date\"')} AS ds, "
        f"{parse_int_sql('store')} AS store, {parse_int_sql('item')} AS item FROM prediction_requests"
    )
