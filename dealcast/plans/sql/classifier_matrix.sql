-- uses: snapshot_features, training_rows
SELECT snapshot_id, feature, feature_value
FROM snapshot_features SEMI JOIN training_rows USING (snapshot_id)
WHERE kind <> 'code'
