"""DuckDB SQL equivalents of the CSV load jobs."""

from venuelens.plans.common_sql import CSV_RECORDS, csv_decimal, csv_int, csv_text

_ID_COLUMNS = ("review_id", "user_id", "business_id")
_TEXT_COLUMNS = (
    *_ID_COLUMNS,
    "date",
    "name",
    "state",
    "full_address",
    "city",
    "member_since",
    "open",
)
_INTEGER_COLUMNS = (
    "votes_cool",
    "votes_funny",
    "votes_useful",
    "review_count",
    "day",
    "hour",
)

VALIDATED_RECORDS = f"""{CSV_RECORDS},
typed AS (
    SELECT *, {", ".join(f'{csv_text(name)} AS "{name}"' for name in _TEXT_COLUMNS)},
           {", ".join(f'{csv_int(name)} AS "{name}"' for name in _INTEGER_COLUMNS)},
           {csv_int("stars")} AS whole_stars, {csv_decimal("stars")} AS stars,
           {csv_decimal("latitude")} AS latitude, {csv_decimal("longitude")} AS longitude,
           try_cast(trunc({csv_decimal("checkin")}) AS INT) AS checkin
    FROM records WHERE dataset IN ('review', 'business', 'user', 'checkin')
),
checked AS (
    SELECT *, CASE
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'shape'
        WHEN CASE dataset WHEN 'review' THEN review_id || user_id || business_id
                          WHEN 'user' THEN user_id ELSE business_id END IS NULL THEN 'key'
        WHEN CASE dataset WHEN 'review' THEN whole_stars::DOUBLE + votes_cool + votes_funny + votes_useful
                          WHEN 'business' THEN latitude + longitude + stars + review_count
                          WHEN 'checkin' THEN checkin::DOUBLE + day + hour ELSE 0 END IS NULL THEN 'number'
    END AS reason
    FROM typed
)"""

LOADED_REVIEWS = f"""
WITH {VALIDATED_RECORDS}
SELECT DISTINCT ON (review_id) review_id, user_id, business_id, whole_stars AS stars, date AS review_date,
       votes_cool, votes_funny, votes_useful
FROM checked WHERE dataset = 'review' AND reason IS NULL ORDER BY line_id DESC
"""

LOADED_BUSINESSES = f"""
WITH {VALIDATED_RECORDS}
SELECT DISTINCT ON (business_id) business_id, name, review_count, state, full_address,
       CASE lower(open) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_open, city, latitude, longitude, stars
FROM checked WHERE dataset = 'business' AND reason IS NULL ORDER BY line_id DESC
"""

LOADED_USERS = f"""
WITH {VALIDATED_RECORDS}
SELECT DISTINCT ON (user_id) user_id, name, member_since, 'demo' AS account_kind
FROM checked WHERE dataset = 'user' AND reason IS NULL ORDER BY line_id DESC
"""

LOADED_CHECKINS = f"""
WITH {VALIDATED_RECORDS}
SELECT line_id, md5(length(line_id::VARCHAR) || ':' || line_id) AS id, business_id, day, hour, checkin
FROM checked WHERE dataset = 'checkin' AND reason IS NULL
"""

QUARANTINED_RECORDS = f"""
WITH {VALIDATED_RECORDS}
SELECT line_id, dataset, file_name, reason, line FROM checked WHERE reason IS NOT NULL
"""

REVIEWS_WITH_DELIVERIES = f"""
WITH delivered AS ({LOADED_REVIEWS})
SELECT *, if(review_id IN (SELECT review_id FROM reviews), 'updated', 'inserted') AS origin FROM delivered
UNION ALL
SELECT DISTINCT * EXCLUDE (loaded_at), 'kept' FROM reviews ANTI JOIN delivered USING (review_id)
"""

BUSINESSES_WITH_DELIVERIES = f"""
WITH delivered AS ({LOADED_BUSINESSES})
SELECT *, 'kept' AS origin FROM businesses ANTI JOIN delivered USING (business_id)
UNION ALL BY NAME
SELECT *, if(business_id IN (SELECT business_id FROM businesses), 'updated', 'inserted') AS origin FROM delivered
"""
