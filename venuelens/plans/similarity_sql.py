"""Unoptimised DuckDB SQL equivalents of the item-based collaborative filtering jobs."""

from venuelens.plans.common_sql import HOLDOUT, USER_RATINGS

COSINES = """
cosines AS (
    SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS n_common,
           sum(a.rating * b.rating) / nullif(sqrt(sum(a.rating ** 2)) * sqrt(sum(b.rating ** 2)), 0) AS cosine,
           round(cosine, 6) AS similarity
    FROM user_ratings a JOIN user_ratings b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id HAVING count(*) >= 3
)"""

ITEM_SIMILARITY = f"""
WITH {USER_RATINGS}, {COSINES}
SELECT business_id AS business_a, neighbour_id AS business_b, n_common, cosine AS similarity
FROM cosines WHERE business_id < neighbour_id
"""

SIMILAR_BUSINESSES = f"""
WITH {USER_RATINGS}, {COSINES}
SELECT c.business_id, neighbour_id,
       row_number() OVER (PARTITION BY c.business_id ORDER BY similarity DESC, n_common DESC, neighbour_id)::INT AS rn,
       n.name AS neighbour_name, n_common, similarity
FROM cosines c JOIN businesses b ON b.business_id = c.business_id JOIN businesses n ON n.business_id = neighbour_id
WHERE b.state = n.state AND similarity IS NOT NULL QUALIFY rn <= 20
"""

ITEM_BASED_PREDICTIONS = f"""
WITH {HOLDOUT},
user_ratings AS (SELECT user_id, business_id, avg(stars) AS rating FROM training GROUP BY ALL), {COSINES},
means AS (SELECT business_id, avg(rating) AS mean FROM user_ratings GROUP BY ALL),
votes AS (
    SELECT t.review_id, similarity, r.rating - m.mean AS above_mean
    FROM test t JOIN user_ratings r ON r.user_id = t.user_id JOIN means m ON m.business_id = r.business_id
    JOIN cosines c ON c.business_id = t.business_id AND c.neighbour_id = r.business_id AND similarity > 0
)
SELECT review_id, stars, count(similarity)::INT AS n_neighbours,
       mean + coalesce(sum(similarity * above_mean) / sum(similarity), 0) AS prediction
FROM test JOIN means USING (business_id) LEFT JOIN votes USING (review_id) GROUP BY review_id, stars, mean
"""

ITEM_BASED_RECOMMENDATIONS = f"""
WITH {USER_RATINGS}, {COSINES},
closest AS (
    SELECT * FROM cosines WHERE similarity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, n_common DESC, neighbour_id) <= 20
),
candidates AS (
    SELECT user_id, neighbour_id AS business_id, count(*)::INT AS n_sources, round(sum(similarity * rating), 9) AS score
    FROM user_ratings JOIN closest USING (business_id) GROUP BY user_id, neighbour_id
)
SELECT user_id, business_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id)::INT AS rn,
       n_sources, score
FROM candidates ANTI JOIN user_ratings USING (user_id, business_id) QUALIFY rn <= 20
"""
