SELECT * FROM snapshot_lines
WHERE NOT coalesce(stage IN ('Won', 'Lost') AND stage = last_stage, false)
