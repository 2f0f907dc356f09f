-- uses: snapshot_features, training_rows
SELECT snapshot_id, feature, feature_value
FROM snapshot_features SEMI JOIN training_rows USING (snapshot_id)
WHERE kind <> 'indicator'
UNION ALL
SELECT snapshot_id, 'outcome_class', 1
FROM training_rows
WHERE label > (SELECT min(label) FROM training_rows)
