WITH states AS (
    SELECT opportunity_name, upload_date, dense_rank() OVER (ORDER BY upload_date) AS upload_no,
        sum(coalesce(volume, 0)) FILTER (stage IS NULL OR stage NOT IN ('Won', 'Lost')) AS held,
        CASE WHEN bool_or(stage = 'Won') THEN 'won' WHEN bool_or(stage = 'Lost') THEN 'lost' END
            AS ending
    FROM snapshot_lines GROUP BY opportunity_name, upload_date
), steps AS (
    SELECT coalesce(b.upload_no, a.upload_no + 1) AS upload_no, a.held AS earlier, b.held AS later,
        b.ending
    FROM states a
    FULL JOIN states b ON a.opportunity_name = b.opportunity_name AND a.upload_no + 1 = b.upload_no
)
SELECT upload_date, coalesce(sum(earlier), 0) AS opening,
    coalesce(sum(later) FILTER (earlier IS NULL), 0) AS added,
    coalesce(sum(later - earlier), 0) AS resized,
    coalesce(sum(earlier) FILTER (later IS NULL AND ending = 'won'), 0) AS won,
    coalesce(sum(earlier) FILTER (later IS NULL AND ending = 'lost'), 0) AS lost,
    coalesce(sum(earlier) FILTER (later IS NULL AND ending IS NULL), 0) AS missing,
    coalesce(sum(later), 0) AS closing
FROM steps JOIN (SELECT DISTINCT upload_no, upload_date FROM states) USING (upload_no)
GROUP BY upload_date
