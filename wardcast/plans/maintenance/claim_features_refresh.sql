WITH claims AS ${claims_with_feed}
SELECT * FROM ${claim_features}
