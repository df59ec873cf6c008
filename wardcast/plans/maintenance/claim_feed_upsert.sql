SELECT claim_id, revision, message_id,
       * EXCLUDE (claim_id, revision, message_id, voided, sent_at, received_at)
FROM claim_feed
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY revision DESC, message_id DESC) = 1
    AND NOT voided
