SELECT threshold_pct::INT AS threshold_pct,
    count(*) FILTER (label = 1 AND probability >= threshold_pct / 100) AS true_positives,
    count(*) FILTER (label = 0 AND probability >= threshold_pct / 100) AS false_positives,
    count(*) FILTER (label = 1) - true_positives AS false_negatives,
    count(*) FILTER (label = 0) - false_positives AS true_negatives,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision,
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM (SELECT *, unnest(generate_series(0, 100)) AS threshold_pct FROM ${score_all_functions})
GROUP BY threshold_pct
