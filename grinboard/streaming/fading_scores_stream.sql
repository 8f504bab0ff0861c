WITH aged AS (
    SELECT *, (SELECT epoch_us(max(arrived_at)) FROM deliveries) - epoch_us(arrived_at) AS age
    FROM uses
    WHERE smiles > 0
)

SELECT hashtag, max(arrived_at) AS last_at, sum(smiles * pow(0.5, age / 3600e6)) AS score
FROM aged
GROUP BY hashtag
