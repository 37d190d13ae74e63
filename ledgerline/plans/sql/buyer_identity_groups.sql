WITH RECURSIVE buyers AS (SELECT DISTINCT purchase_id, buyer_id FROM purchase WHERE buyer_id >= 1),
links AS (
    SELECT DISTINCT a.buyer_id, b.buyer_id AS partner
    FROM buyers a JOIN buyers b ON a.purchase_id = b.purchase_id AND a.buyer_id != b.buyer_id
),
reached(buyer_id, origin) AS (
    SELECT buyer_id, buyer_id FROM links GROUP BY buyer_id HAVING buyer_id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (buyer_id) WHERE partner > origin
),
grouped AS (SELECT buyer_id, min(origin) AS group_id FROM reached GROUP BY buyer_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
