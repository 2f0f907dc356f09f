-- uses: training_rows
SELECT snapshot_id, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
        AS class_weight
FROM training_rows
