SELECT * FROM ${claim_features}
