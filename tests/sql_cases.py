"""Map each job that can be expressed in SQL to its reference query."""

from venuelens.plans import (
    loads,
    ratings,
)
from venuelens.streaming import (
    alerts,
    alerts_sql,
    changes,
    changes_sql,
    ingest,
    ingest_sql,
    monitors,
    monitors_sql,
)

STREAMING_JOBS = {
    alerts.proximity_alerts_stream: alerts_sql.PROXIMITY_ALERTS,
    alerts.latest_alert_stream: alerts_sql.LATEST_ALERTS,
    alerts.recommendation_alerts_stream: alerts_sql.RECOMMENDATION_ALERTS,
    changes.alert_changes_stream: changes_sql.ALERT_CHANGES,
    ingest.ingest_reviews_stream: ingest_sql.INGESTED_REVIEWS,
    ingest.ingest_checkins_stream: ingest_sql.INGESTED_CHECKINS,
    ingest.json_columns_stream: ingest_sql.KNOWN_COLUMNS,
    monitors.ping_density_stream: monitors_sql.PING_DENSITY,
    monitors.score_error_stream: monitors_sql.DAILY_SCORE_ERRORS,
    monitors.request_outcomes_stream: monitors_sql.REQUEST_OUTCOMES,
}
