-- For each member of `links (member, token)`, the least member that shared tokens lead to.
WITH RECURSIVE reached (member, least_member) USING KEY (member) AS (
    SELECT DISTINCT member, member FROM links
    UNION ALL
    SELECT member, min(offer)
    FROM (
        SELECT token, min(least_member) AS offer FROM reached JOIN links USING (member) GROUP BY ALL
    )
    JOIN links USING (token)
    JOIN recurring.reached AS known USING (member)
    WHERE offer < known.least_member
    GROUP BY member
)
SELECT * FROM reached
