"""DuckDB SQL query for the users sampled for a trial scoring run."""

from venuelens.plans.common_sql import RATINGS

SAMPLED_USERS = f"""
WITH {RATINGS}
SELECT user_id, name, member_since, count(*) AS n_ratings, count(DISTINCT business_id) AS n_businesses
FROM ratings LEFT JOIN users USING (user_id) GROUP BY ALL ORDER BY user_id LIMIT 10
"""
