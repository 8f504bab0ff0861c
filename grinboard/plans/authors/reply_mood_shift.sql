SELECT
    parent.hashtag,
    count(*) FILTER (parent.smiles > 0) AS replies_to_smiling,
    count(*) FILTER (parent.smiles = 0) AS replies_to_plain,
    avg((reply.smiles > 0)::INT) FILTER (parent.smiles > 0) AS rate_after_smiling,
    avg((reply.smiles > 0)::INT) FILTER (parent.smiles = 0) AS rate_after_plain
FROM counted AS reply
JOIN uses AS parent ON reply.reply_to_id = parent.status_id AND reply.author_id <> parent.author_id
GROUP BY parent.hashtag
