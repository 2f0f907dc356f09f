-- uses: stage_transition_matrix
WITH RECURSIVE walk AS (
    SELECT DISTINCT tier, from_stage AS stage, 0 AS step, from_stage AS reached, 1::DOUBLE AS chance
    FROM stage_transition_matrix
    UNION ALL
    SELECT w.tier, w.stage, w.step + 1, coalesce(m.to_stage, w.reached),
        sum(w.chance * coalesce(m.share, 1))
    FROM walk w
    LEFT JOIN stage_transition_matrix m ON m.tier = w.tier AND m.from_stage = w.reached
    WHERE w.step < 52
    GROUP BY ALL
)
SELECT tier, stage,
    sum(if(step = 52 AND reached = 'Won', chance, 0)) AS win_chance,
    sum(if(step = 52 AND reached = 'Lost', chance, 0)) AS loss_chance,
    sum(if(step < 52 AND reached NOT IN ('Won', 'Lost'), chance, 0)) AS open_weeks
FROM walk
GROUP BY tier, stage
