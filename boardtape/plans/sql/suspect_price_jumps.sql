-- Bars that open eight times above the last close, and the targets of the ten before.
SELECT ticker, date, open / lag(close) OVER series AS jump,
       count(target) OVER (series ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS labels_affected,
       max(target) OVER (series ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS max_target
FROM {{bar_metrics}}
LEFT JOIN {{target_view}} USING (ticker, date)
WINDOW series AS (PARTITION BY ticker ORDER BY date)
QUALIFY lag(close) OVER series > 0 AND open >= 8 * lag(close) OVER series
