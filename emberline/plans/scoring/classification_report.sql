WITH scores AS MATERIALIZED (
    SELECT label, will_be_invoked::INT AS decision FROM ${score_all_functions}
), classes AS (
    SELECT entry,
        (SELECT count(*) FROM scores WHERE label = class) AS support,
        (SELECT count(*) FROM scores WHERE decision = class) AS chosen,
        (SELECT count(*) FROM scores WHERE label = class AND decision = class) AS hits
    FROM (VALUES ('Not invoked (0)', 0), ('Invoked (1)', 1)) AS named(entry, class)
), rates AS (
    SELECT *, coalesce(hits / nullif(chosen, 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        coalesce(support / nullif(sum(support) OVER (), 0), 0) AS share
    FROM classes
)
SELECT entry, p AS precision, r AS recall, f AS f1, support FROM rates
UNION ALL
SELECT 'accuracy', sum(share * r), sum(share * r), sum(share * r), sum(support)::BIGINT FROM rates
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM rates
UNION ALL
SELECT 'weighted avg', sum(share * p), sum(share * r), sum(share * f), sum(support)::BIGINT
FROM rates
