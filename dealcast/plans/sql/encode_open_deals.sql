-- uses: snapshot_features, opportunity_snapshots
SELECT snapshot_id, feature, feature_value
FROM snapshot_features
JOIN opportunity_snapshots USING (snapshot_id)
JOIN stage_catalog USING (stage)
WHERE kind <> 'code' AND stage_simple = 'Open'
    AND upload_date = (SELECT max(upload_date) FROM snapshot_lines)
