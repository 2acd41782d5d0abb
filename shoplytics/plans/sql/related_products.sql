-- The ten products whose sessions overlap most with each product's.
WITH seen AS (
    SELECT DISTINCT session_id, click_product_id AS p FROM user_visit_action WHERE click_product_id >= 0
), sizes AS (
    SELECT p, count(*) AS n FROM seen GROUP BY p
), shared AS (
    SELECT a.p, b.p AS q, count(*) AS both_n FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.p <> b.p GROUP BY a.p, b.p
), scored AS (
    SELECT shared.p, q, both_n, both_n / (x.n + y.n - both_n) AS similarity
    FROM shared JOIN sizes x ON x.p = shared.p JOIN sizes y ON y.p = q
)
SELECT p AS product_id, CAST(row_number() OVER w AS INTEGER) AS rank, q AS related_product_id, both_n AS shared_sessions, similarity
FROM scored WINDOW w AS (PARTITION BY p ORDER BY similarity DESC, both_n DESC, q)
QUALIFY row_number() OVER w <= 10
