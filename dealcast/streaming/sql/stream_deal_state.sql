WITH changes AS (
    SELECT DISTINCT * FROM stage_changes WHERE stage IS NOT NULL AND changed_on IS NOT NULL
)
SELECT opportunity_name, list(stage ORDER BY changed_on, change_id)[-1] AS stage,
    list(stage ORDER BY changed_on, change_id)[-2] AS previous_stage, max(changed_on) AS changed_on,
    min(changed_on) FILTER (stage IN ('Won', 'Lost')) AS first_closed_on, count(*) AS changes
FROM changes
GROUP BY opportunity_name
