SELECT
    status_id,
    hashtag,
    arrived_at,
    make_timestamp(min(epoch_us(noticed_at))) AS noticed_at,
    smiles
FROM uses
JOIN deletions USING (status_id)
WHERE smiles > 0 AND abs(epoch_us(noticed_at) - epoch_us(arrived_at)) <= 3600_000_000
GROUP BY status_id, hashtag, arrived_at, smiles
