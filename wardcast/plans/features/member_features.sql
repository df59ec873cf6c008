WITH banded AS (
    SELECT memberid, sex, ageatfirstclaim,
           coalesce(10 * list_position(age_labels, ageatfirstclaim) - 5, 0) AS midpoint
    FROM members, ${label_lists}
)
SELECT
    memberid,
    (midpoint = 5)::INTEGER AS age5,
    (midpoint = 15)::INTEGER AS age15,
    (midpoint = 25)::INTEGER AS age25,
    (midpoint = 35)::INTEGER AS age35,
    (midpoint = 45)::INTEGER AS age45,
    (midpoint = 55)::INTEGER AS age55,
    (midpoint = 65)::INTEGER AS age65,
    (midpoint = 75)::INTEGER AS age75,
    (midpoint = 85)::INTEGER AS age85,
    (ageatfirstclaim IS NULL)::INTEGER AS agemiss,
    (sex IS NOT DISTINCT FROM 'M')::INTEGER AS sexmale,
    (sex IS NOT DISTINCT FROM 'F')::INTEGER AS sexfemale,
    (sex IS NULL)::INTEGER AS sexmiss
FROM banded
