WITH RECURSIVE uses AS (
    SELECT DISTINCT hashapp, hashfunction FROM daily_invocations WHERE hashapp IS NOT NULL
), shared AS (
    SELECT hashapp, min(hashapp) OVER same_function AS hub
    FROM uses
    WHERE hashfunction IS NOT NULL
    WINDOW same_function AS (PARTITION BY hashfunction)
    QUALIFY count(*) OVER same_function > 1
), links AS (
    SELECT hashapp AS source, hub AS target FROM shared UNION SELECT hub, hashapp FROM shared
), reach(hashapp, origin) AS (
    SELECT hashapp, hashapp FROM uses
    UNION
    SELECT target, origin FROM reach JOIN links ON source = hashapp WHERE origin < target
), members AS (
    SELECT hashapp, min(origin) AS group_id FROM reach GROUP BY hashapp
)
SELECT hashapp, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM shared WHERE shared.hashapp = members.hashapp) AS n_shared_functions
FROM members
