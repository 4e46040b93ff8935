SELECT metric_id, metric, count(*) AS rows
FROM metric_facts
WHERE metric_id IN (SELECT metric_id FROM metric_facts WHERE metric IS NOT NULL
                    GROUP BY metric_id HAVING count(DISTINCT metric) >= 2)
GROUP BY metric_id, metric
