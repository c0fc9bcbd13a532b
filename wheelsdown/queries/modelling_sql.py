"""DuckDB SQL equivalents of the ``wheelsdown.queries.modelling`` queries that do not require a fitted model."""

from wheelsdown.queries.exploration_sql import SPLIT_FLIGHTS

CLASS_WEIGHTS = """
WITH train AS (FROM flights WHERE fl_month IN (1, 2, 3))
SELECT arr_del15, count(*) AS n_flights, (SELECT count(*) FROM train) / (2 * count(*)) AS balanced_weight,
       if(arr_del15 = 0, 1, (SELECT count(*) FROM train WHERE arr_del15 = 0) / count(*)) AS boosting_weight
FROM train
GROUP BY arr_del15
"""

MAJORITY_BASELINE = f"""
WITH {SPLIT_FLIGHTS},
predicted AS (
    SELECT split_name, arr_del15 AS y,
           (SELECT (avg(arr_del15) > 0.5)::INT FROM split_flights WHERE split_name = 'train') AS guess
    FROM split_flights
    WHERE split_name <> 'train'
)
SELECT split_name, guess AS majority_class, count(*) AS n_flights, avg((y = guess)::INT) AS accuracy,
       CASE WHEN min(y) < max(y) THEN 0.5::DOUBLE END AS roc_auc, nullif(avg(y), 0) AS avg_precision,
       coalesce(sum(y * guess) / nullif(sum(guess), 0), 0) AS precision,
       coalesce(sum(y * guess) / nullif(sum(y), 0), 0) AS recall,
       coalesce(2 * sum(y * guess) / nullif(sum(y + guess), 0), 0) AS f1, avg((y - guess) ** 2) AS brier
FROM predicted
WHERE guess IS NOT NULL
GROUP BY split_name, guess
"""
