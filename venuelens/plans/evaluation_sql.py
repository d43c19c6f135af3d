"""DuckDB SQL equivalent of the baseline predictions job."""

from venuelens.plans.common_sql import HOLDOUT

BASELINE_PREDICTIONS = f"""
WITH {HOLDOUT},
means AS (
    SELECT *, (SELECT avg(stars) FROM training) AS overall,
           (SELECT avg(stars) FROM training WHERE training.user_id = test.user_id) AS of_user,
           (SELECT avg(stars) FROM training WHERE training.business_id = test.business_id) AS of_business
    FROM test
)
SELECT review_id, user_id, business_id, stars,
       coalesce(of_user, overall) + coalesce(of_business, overall) - overall AS prediction,
       of_user IS NULL OR of_business IS NULL AS cold_start
FROM means
"""
