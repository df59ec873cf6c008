SELECT * FROM claims
UNION ALL
SELECT * EXCLUDE (claim_id, revision, message_id) FROM ${claim_feed_upsert}
